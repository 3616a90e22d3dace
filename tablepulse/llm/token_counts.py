"""Token counting with a persistent cache, so that each text is encoded only once per tokenizer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from tablepulse.llm.batches import with_arrow_columns
from tablepulse.llm.documents import row_key, text_or_empty
from tablepulse.llm.tokenizer import Tokenizer
from tablepulse.sources.files import Location
from tablepulse.sources.layers import LayeredTable
from tablepulse.sources.scratch import materialize, materialize_with_count
from tablepulse.sources.store import StoredTable

_CACHE_SCHEMA = "tokenizer string, content binary, n_tokens bigint"


def open_token_cache(folder: Location) -> StoredTable:
    """Open the cache in a folder, which need not exist yet. Appends are compacted automatically."""
    return LayeredTable(folder, key=["tokenizer", "content"])


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: StoredTable,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with the ``n_bytes`` (UTF-8) and ``n_tokens`` of its full text.

    ``cache`` is keyed by tokenizer version and the digest of the normalized text. One text is
    encoded per missing digest, and the new counts are appended atomically, so an interrupted run
    leaves the cache unchanged.

    Null text is treated as empty. Rows with a null or duplicate id each get the counts of their own
    text. Empty input returns no rows and does not modify the cache.
    """
    texts = docs.select(
        row_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    digests = materialize(
        texts.select(
            "key",
            octet_length("text").cast("bigint").alias("n_bytes"),
            unhex(sha2(_normalize_text(col("text"), tokenizer), 256)).alias("content"),
        )
    )
    unique_digests = digests.groupBy("content").agg(F.min("key").alias("key"))
    cache_misses, miss_count = materialize_with_count(
        unique_digests.join(
            _read_cached_counts(cache, tokenizer), "content", "left_anti"
        )
    )
    if miss_count:
        new_counts = with_arrow_columns(
            texts.join(cache_misses, "key").dropDuplicates(["key"]),
            lambda batch: [tokenizer.encode(batch).value_lengths()],
            "n_tokens bigint",
            "text",
        )
        version = lit(tokenizer.version).alias("tokenizer")
        cache.append(new_counts.select(version, "content", "n_tokens"))
    return digests.join(_read_cached_counts(cache, tokenizer), "content").select(
        col("key.id").alias(id_column), "n_bytes", "n_tokens"
    )


def _normalize_text(text: Column, tokenizer: Tokenizer) -> Column:
    """Collapse and trim whitespace if the tokenizer ignores it, preserving the token count."""
    if not tokenizer.by_word:
        return text
    return trim(regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def _read_cached_counts(cache: StoredTable, tokenizer: Tokenizer) -> DataFrame:
    cached_counts = cache.read_if_present()
    if cached_counts is None:
        cached_counts = cache.location.spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    return cached_counts.where(col("tokenizer") == tokenizer.version).drop("tokenizer")
