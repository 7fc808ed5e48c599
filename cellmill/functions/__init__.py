"""Column expressions that run in the JVM, and the array helpers of the few NumPy kernels."""
