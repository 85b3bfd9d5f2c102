"""Table storage: Parquet folders with atomic commits, so readers never see partial writes."""
