"""Structured Streaming versions of the landing, cleaning and indicator jobs."""
