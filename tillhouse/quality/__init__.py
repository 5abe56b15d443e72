"""Data quality checks. Each check returns its violations, so an empty result means it passed."""
