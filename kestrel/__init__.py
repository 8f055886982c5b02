"""kestrel: rating reports, warehouse queries, keyed tables, change feeds, streaming
ingest and column encryption written as Spark DataFrame and Structured Streaming jobs."""
