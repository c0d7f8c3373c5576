"""Data I/O: explicit schemas, Parquet, CSV, the catalog, JDBC and scratch storage."""
