"""I/O for Parquet tables, blue-green releases, source CSV files and scratch space."""
