"""Table schemas, Parquet tables and CSV ingestion."""
