"""Structured Streaming jobs for ingestion, deduplication, merging and monitoring."""
