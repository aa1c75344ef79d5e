"""Output sinks for Parquet reports, the refresh marker and tables updated in place."""
