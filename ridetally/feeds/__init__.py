"""Fetch, extract and transform the source feeds into one cleaned, long-format table."""
