"""Pack documents into training sequences so that similar documents share a context window.

Each document's token counts are feature-hashed and randomly projected to a few dimensions. Sorting
by the Hilbert key of that point places similar documents close together, and the resulting token
stream is split into sequences. No pairwise document comparison is needed.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from tablepulse.llm.batches import to_numpy, with_arrow_columns
from tablepulse.llm.documents import row_key, text_or_empty
from tablepulse.llm.hilbert import hilbert_keys
from tablepulse.llm.tokenizer import Tokenizer
from tablepulse.operators.ranking import with_running_totals
from tablepulse.sources.scratch import materialize

_HASH_BITS = 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PIECES_SCHEMA = (
    "pieces array<struct<start: bigint, length: bigint, sequence_id: bigint, offset: bigint,"
    " ids: binary>>"
)


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk.

    Each document is tokenized and terminated with ``end_id``. A chunk has the document's id,
    ``doc_tokens`` and ``curve_key``; its ``start`` and ``length`` within the document; its
    zero-based ``sequence_id`` and ``offset`` in that sequence; and its ``ids`` as little-endian
    uint32. All sequences but the last are full, and the result is independent of partitioning.

    A null or empty text becomes just ``end_id``, and a long text spans several sequences. Every row
    is packed, including those with a null or duplicate id. Equal keys are ordered by id, so copies
    spread across range partitions like other rows. An empty table returns no chunks.
    """
    encoded_df = with_arrow_columns(
        docs.select(
            row_key(id_column, text_column), text_or_empty(text_column).alias("text")
        ),
        partial(_encode, tokenizer, end_id, dimensions),
        "doc_tokens bigint, curve_key bigint, tokens binary",
        "text",
    )
    encoded_df = materialize(
        encoded_df.drop("text").withColumn("row", monotonically_increasing_id())
    )
    # Sort without the tokens so they are shuffled only once, in the join with their offsets.
    end_offsets_df = with_running_totals(
        encoded_df.drop("tokens"),
        [],
        ["curve_key", "key", "row"],
        {"end": col("doc_tokens")},
    )
    joined_df = encoded_df.join(end_offsets_df.select("row", "end"), "row")
    chunked_df = with_arrow_columns(
        joined_df,
        partial(_split_at_sequence_boundaries, sequence_length),
        _PIECES_SCHEMA,
        "tokens",
        "doc_tokens",
        "end",
    )
    return chunked_df.select(
        col("key.id").alias(id_column), "doc_tokens", "curve_key", inline("pieces")
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int = 0, sequence_length: int = 2048
) -> DataFrame:
    """Return the ``length``, chunk ``offsets`` and concatenated ``ids`` of each ``sequence_id``.

    The ids are padded to ``sequence_length``, unless their count is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("length") == 1, 0).otherwise(
        sequence_length - col("length")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "length", offsets, concat(ids, padding).alias("ids")
    )


def _encode(
    tokenizer: Tokenizer, end_id: int, dimensions: int, texts: pa.Array
) -> tuple:
    """Return each text's token count, curve key and token ids, stored as uint16 if they fit."""
    token_lists = tokenizer.encode(texts)
    bounds = to_numpy(token_lists.offsets)
    ids = np.insert(to_numpy(token_lists.values), bounds[1:], end_id).astype(np.uint32)
    bounds = bounds + np.arange(len(bounds))
    compact_ids = ids.astype("<u2" if ids.max() < 2**16 else "<u4")
    tokens = [compact_ids[start:end].tobytes() for start, end in pairwise(bounds)]
    return np.diff(bounds), _compute_curve_keys(ids, bounds, dimensions), tokens


def _compute_curve_keys(
    ids: np.ndarray, bounds: np.ndarray, dimensions: int
) -> np.ndarray:
    projection = np.random.default_rng(0).standard_normal((2**_HASH_BITS, dimensions))
    buckets = (ids * _HASH_MULTIPLIER) >> (32 - _HASH_BITS)
    # Square roots of relative frequencies downweight frequent tokens and give unit-norm vectors.
    points = [
        np.sqrt(
            np.bincount(buckets[start:end], minlength=len(projection)) / (end - start)
        )
        @ projection
        for start, end in pairwise(bounds)
    ]
    bits = min(16, 63 // dimensions)
    grid = (np.tanh(points) + 1) / 2 * (2**bits - 1)
    return hilbert_keys(grid.astype(np.int64), bits)


def _split_at_sequence_boundaries(
    sequence_length: int, tokens: pa.Array, counts: pa.Array, ends: pa.Array
) -> list:
    """Split each document into chunks, given its end offset in the global token stream."""
    chunks_per_doc = []
    for token_bytes, count, end in zip(
        to_numpy(tokens), counts.to_pylist(), ends.to_pylist()
    ):
        ids = np.frombuffer(token_bytes, f"<u{len(token_bytes) // count}").astype("<u4")
        chunks, start = [], 0
        while start < count:
            sequence_id, offset = divmod(end - count + start, sequence_length)
            chunk = ids[start : start + sequence_length - offset]
            chunks.append((start, len(chunk), sequence_id, offset, chunk.tobytes()))
            start += len(chunk)
        chunks_per_doc.append(chunks)
    return [chunks_per_doc]
