"""Spark jobs for table-usage analytics over a query log."""

from tablepulse.settings import LoginRules, NoiseRules, Settings

__all__ = ["LoginRules", "NoiseRules", "Settings"]
