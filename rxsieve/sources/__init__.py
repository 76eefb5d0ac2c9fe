"""Data I/O: declared schemas, Parquet and CSV tables, the claim feed and job outputs."""
