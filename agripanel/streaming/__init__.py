"""Incremental ingestion of saved report pages with Structured Streaming."""
