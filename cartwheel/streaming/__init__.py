"""Structured Streaming jobs: continuous ingest, message-driven deduplication and message windows."""
