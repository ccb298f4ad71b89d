"""Structured Streaming versions of the cleaning jobs."""
