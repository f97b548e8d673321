"""Writers: partitioned Parquet tables with day replacement and keyed merges, and a JDBC store."""
