"""Storage layer: Parquet tables with atomic commits, written by one run at a time."""
