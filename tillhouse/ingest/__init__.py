"""Exactly-once ingestion of landed data into the lake and from there into the warehouse."""
