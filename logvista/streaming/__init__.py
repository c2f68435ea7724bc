"""Structured Streaming jobs: continuous ingestion, enrichment and screening."""
