"""Catalog tables with safe append, overwrite and merge operations on plain Parquet."""
