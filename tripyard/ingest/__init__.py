"""Jobs that ingest monthly files into landing tables, a Parquet data lake or a database."""
