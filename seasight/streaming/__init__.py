"""Structured Streaming jobs: landing-file ingestion and continuously maintained results."""
