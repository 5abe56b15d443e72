"""Tillhouse: a PySpark retail data warehouse, from raw JSON to validated marts and reports."""

__version__ = "0.1.0"
