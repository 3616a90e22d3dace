"""Column expressions for document tables, which may contain null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, when, xxhash64


def text_or_empty(text_column: str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(F.col(text_column).cast("string")), lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and a text checksum, so null or duplicate ids join correctly."""
    fields = {
        "id": F.col(id_column),
        "checksum": xxhash64(F.col(text_column).cast("string")),
    }
    # The fields become nullable after a write/read round trip, so make them nullable here too.
    # Otherwise the join casts the key and a subsequent groupBy shuffles the text a second time.
    nullable_fields = (
        when(col.isNotNull(), col).alias(name) for name, col in fields.items()
    )
    return struct(*nullable_fields).alias("key")
