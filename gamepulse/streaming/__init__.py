"""Structured Streaming forms of the ingest and upkeep jobs."""
