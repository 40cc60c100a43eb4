"""Feed sources and sinks: CSV folders, packaged files, raw Parquet and the store."""
