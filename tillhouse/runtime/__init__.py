"""Shared Spark runtime utilities: sessions, scratch storage, concurrency and inline tables."""
