"""Normalize logs from other engines to the main query log schema."""
