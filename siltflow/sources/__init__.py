"""Data sources: landing folders, Parquet files and catalog tables."""
