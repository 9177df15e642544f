"""Writers: text, JSON lines, day-partitioned Parquet and JDBC, including
idempotent replacement of one day."""
