"""Job definitions: functions that take ``(spark, data_dir)``, read the input tables and return a result.

Jobs that also write files accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB SQL reference queries for the matching
job module, which the tests use to verify the job output.
"""
