"""Readers for source data: JSON records, API pages, CSV files and tables."""
