"""Data quality checks that surface silent data loss and errors in cleaning and tagging."""
