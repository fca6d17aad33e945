"""Writers for JSON lines, Parquet tables and Kafka topics."""
