"""Structured Streaming versions of the ingest and fact loads."""
