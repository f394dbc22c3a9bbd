"""Structured Streaming jobs for scoring, ingestion and monitoring."""
