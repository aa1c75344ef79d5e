"""Input schemas and readers for Parquet files, databases and workbooks."""
