"""Data sources and sinks: Parquet exports, stored tables, CSV, JSON, the catalog and JDBC."""
