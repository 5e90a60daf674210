"""Table sinks for Parquet folders and JDBC databases. All writes are idempotent."""
