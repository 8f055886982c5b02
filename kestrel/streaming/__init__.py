"""Structured Streaming jobs over landed files: routing, keyed upserts, ticks, reports, indexing."""
