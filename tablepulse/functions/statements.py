"""Query text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim

# Applied in this order: string literals, numbers, whitespace, value lists.
_NORMALIZATION_RULES = (
    (r"'[^']*+'", "?"),
    (r"[0-9]+", "?"),
    (r"[ \t\r\n]{2,}|[\t\r\n]", " "),
    (r"\?[?, ]*\?", "?"),
)


def normalize_statement(text_col: str = "query_text") -> Column:
    """Normalize the full statement and mask its literals so repeated queries compare equal."""
    normalized = lower(text_col)
    for regex, replacement in _NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, regex, replacement)
    return trim(normalized)
