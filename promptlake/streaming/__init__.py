"""Structured Streaming jobs: export ingestion and search request handling."""
