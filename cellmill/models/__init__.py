"""Statistical models for cell-by-gene matrices: cell calling, projection, clustering and cell typing."""
