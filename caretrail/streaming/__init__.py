"""Structured Streaming ingestion and continuously maintained reports."""
