"""Structured Streaming versions of the ingestion and scoring jobs."""
