"""Incremental ingestion: upserts by review_id and Structured Streaming over landing files."""
