"""Reading and writing the zones: table folders, raw CSV, partitioned Parquet, the catalog."""
