"""Data sources and sinks: Parquet directories, the catalog and relational databases."""
