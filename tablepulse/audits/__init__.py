"""Audits of input data quality, model completeness and user access."""
