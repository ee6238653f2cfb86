"""Structured Streaming ingestion of the click and view message log."""
