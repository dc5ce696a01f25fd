"""Incremental processing with Structured Streaming: ingestion, deduplication and upserts."""
