"""Writers: JSON lines, Parquet and JSON from one computation, keyed tables kept as versions."""
