"""Incremental loads and a continuously updated comparison (Structured Streaming)."""
