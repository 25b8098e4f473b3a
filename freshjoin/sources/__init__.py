"""Data sources and sinks: Parquet tables, change feeds, the catalog and data generators."""
