"""External sources and sinks: ZIP archives, extract files, databases and Parquet datasets."""
