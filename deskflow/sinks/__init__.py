"""Writers for Parquet datasets, batch-committed tables, databases and reports."""
