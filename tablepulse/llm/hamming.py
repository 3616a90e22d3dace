"""Exact nearest neighbor search on binary codes using multi-index hashing (Norouzi et al., 2012).

Each code is split into ``m`` segments, with one hash table per segment. Two codes that differ by
more than ``r`` bits in every segment have a Hamming distance of at least ``m * (r + 1)``, so
probing all segments up to radius ``r`` finds every code below that bound. The radius increases by
one per pass over the shards, and a query completes once its k-th best distance is below the bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    forall,
    lit,
    monotonically_increasing_id,
)

from tablepulse.llm.batches import to_matrix, to_numpy, with_arrow_columns
from tablepulse.llm.pieces import offsets, concat_ranges
from tablepulse.llm.search import (
    get_top_k_matches,
    search_cells,
    get_valid_vectors,
    get_most_common_dimension,
)
from tablepulse.operators.ranking import top_per_group
from tablepulse.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_SEGMENT_BITS = range(4, 23)
_PROBE_BATCH_SIZE = 2**19


def compute_sign_codes(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the id and binary ``code`` of each valid vector with the most common dimension.

    A code is an array of 64-bit words with a bit set for each positive component. See
    :func:`get_valid_vectors` for which rows are filtered out.
    """
    dimensions, _ = get_most_common_dimension(
        get_valid_vectors(df, id_column, vector_column)
    )
    vectors = get_valid_vectors(df, id_column, vector_column, dimensions)
    encoded = with_arrow_columns(
        vectors, _pack_sign_bits, "code array<bigint>", "vector"
    )
    return encoded.select(col("id").alias(id_column), "code")


def find_nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_size: int = 2**20,
    block_size: int = 2**16,
    id_column: str = "vec_id",
    code_column: str = "code",
) -> DataFrame:
    """Find the exact ``k`` nearest neighbors of each query by Hamming distance.

    Returns ``query_id``, ``rank``, the id column and ``distance``. Ties are broken by ascending id,
    and self-matches (same id) are excluded. A query with fewer than ``k`` candidates returns all
    of them, or no rows if there are none. Rows with a null id, code or word are ignored, and
    duplicate ids keep only their smallest code. Codes of different lengths raise ``ValueError``.
    Each task holds at most about ``shard_size`` distinct codes and ``block_size`` queries.
    """
    # Among rows with the same code, only the k + 1 smallest ids can appear in any result.
    ids = top_per_group(
        _get_valid_codes(corpus, id_column, code_column), ["code"], ["id"], k + 1
    )
    codes, n_codes, code_lengths = _assign_code_ids(
        ids.groupBy("code").agg(collect_list("id").alias("members"))
    )
    queries = materialize(_get_valid_codes(queries, id_column, code_column))
    query_codes, n_queries, query_lengths = _assign_code_ids(
        queries.select("code").distinct()
    )
    if len({*code_lengths, *query_lengths}) > 1:
        raise ValueError("all codes must have the same length")

    # Search for k + 1 neighbors because one of them may be the query itself.
    matches = _search(
        codes,
        n_codes,
        query_codes,
        n_queries,
        k + 1,
        shard_size,
        block_size,
        max([1, *code_lengths]),
    )
    query_id_map = queries.toDF("own", "code").join(
        query_codes.toDF("code", "query_id"), "code"
    )
    neighbors = query_id_map.join(matches, "query_id").where("own != id")
    return get_top_k_matches(neighbors.withColumn("query_id", col("own")), k).select(
        "query_id", "rank", col("id").alias(id_column), col("distance").cast("int")
    )


def _get_valid_codes(df: DataFrame, id_column: str, code_column: str) -> DataFrame:
    codes = df.select(
        col(id_column).cast("bigint"), col(code_column).cast("array<bigint>")
    )
    is_valid = forall("code", lambda word: word.isNotNull()) & (array_size("code") > 0)
    valid_codes = codes.toDF("id", "code").where(col("id").isNotNull() & is_valid)
    return valid_codes.groupBy("id").agg(F.min("code").alias("code"))


def _assign_code_ids(codes: DataFrame) -> tuple[DataFrame, int, list[int]]:
    """Add a surrogate ``id`` to distinct codes and return them with their count and lengths."""
    materialized, metrics = materialize_with_metrics(
        codes.withColumn("id", monotonically_increasing_id()),
        count=count("*"),
        lengths=collect_set(array_size("code")),
    )
    return materialized, metrics["count"], list(metrics["lengths"])


def _search(
    codes: DataFrame,
    n_codes: int,
    queries: DataFrame,
    n_pending: int,
    k: int,
    shard_size: int,
    block_size: int,
    n_words: int,
) -> DataFrame:
    """Return the ``k`` nearest member ids across all codes for each query code."""
    n_shards = max(math.ceil(n_codes / shard_size), 1)
    # Size the segments for a hash table load factor of about 1, which performs best.
    segment_bits = np.clip(
        round(math.log2(max(n_codes / n_shards, 1))),
        _SEGMENT_BITS[0],
        _SEGMENT_BITS[-1],
    )
    per_word = math.ceil(64 / segment_bits)
    queries = queries.withColumn("limit", lit(64.0 * n_words))
    partial_results, final_results = [], []
    for radius in range(64 // per_word + 1):
        # Use idle cores by shrinking query blocks; smaller shards would need more probes in total.
        cores_per_shard = codes.sparkSession.sparkContext.defaultParallelism // n_shards
        n_blocks = max(
            math.ceil(n_pending / block_size), min(cores_per_shard, n_pending), 1
        )
        layout = {"partition": lit(0), "shards": lit(n_shards), "blocks": lit(n_blocks)}
        probe_fn = partial(_probe, per_word, radius, k)
        matches = search_cells(
            codes.withColumns(layout), queries.withColumns(layout), probe_fn
        )
        top_k = materialize(
            get_top_k_matches(
                reduce(DataFrame.unionByName, partial_results, matches), k
            )
        )
        limits = (
            top_k.where(col("rank") == k)
            .select("query_id", "distance")
            .toDF("id", "kth")
        )
        queries, n_pending = materialize_with_count(
            queries.join(limits, "id", "left")
            .select("id", "code", coalesce("kth", "limit").alias("limit"))
            .where(col("limit") >= per_word * n_words * (radius + 1))
        )
        top_k = top_k.drop("rank")
        pending_ids = queries.select(col("id").alias("query_id"))
        final_results.append(top_k.join(pending_ids, "query_id", "left_anti"))
        partial_results = [top_k.join(pending_ids, "query_id", "left_semi")]
        if not n_pending:
            break
    return reduce(DataFrame.unionByName, final_results)


def _probe(
    per_word: int, radius: int, k: int, shard: pa.Table, block: pa.Table
) -> tuple:
    """Return each query's top-k ids among codes whose minimum segment distance is ``radius``."""
    codes, queries = (
        to_matrix(table["code"]).view(np.uint64) for table in (shard, block)
    )
    members = shard["members"].combine_chunks()
    counts = to_numpy(members.value_lengths())
    ids = to_numpy(members.flatten())
    member_offsets = offsets(counts)
    limits = to_numpy(block["limit"]).copy()
    bounds = np.linspace(0, 64, per_word + 1).astype(int).tolist()
    segments = [
        (word, *bits)
        for word in range(codes.shape[1])
        for bits in zip(bounds, bounds[1:])
    ]
    top_k = np.empty((3, 0), np.int64)
    for segment_idx, segment in enumerate(segments):
        matches = [top_k]
        for query_idx, code_idx in _iter_segment_matches(
            _bits(codes, *segment), _bits(queries, *segment), segment, radius
        ):
            diff_bits = queries[query_idx] ^ codes[code_idx]
            distance = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
            candidates = np.flatnonzero(distance <= limits[query_idx])
            # Deduplicate: emit a code only at its minimum radius, from the first matching segment.
            for other_idx, bits in enumerate(segments):
                segment_distance = np.bitwise_count(_bits(diff_bits[candidates], *bits))
                candidates = candidates[
                    segment_distance >= radius + (other_idx < segment_idx)
                ]
            pair_idx = np.repeat(candidates, counts[code_idx[candidates]])
            member_ids = ids[
                concat_ranges(
                    member_offsets[code_idx[candidates]], counts[code_idx[candidates]]
                )
            ]
            matches.append(
                _keep_top_k(
                    np.stack([query_idx[pair_idx], distance[pair_idx], member_ids]),
                    k,
                    limits,
                )
            )
        top_k = _keep_top_k(np.hstack(matches), k, limits)
    return to_numpy(block["id"])[top_k[0]], top_k[2], top_k[1].astype(float)


def _iter_segment_matches(
    corpus_keys: np.ndarray, query_keys: np.ndarray, segment: tuple, radius: int
) -> Iterator[tuple]:
    """Yield bounded batches of (query, corpus) indices whose keys differ by ``radius`` bits."""
    _, low, high = segment
    flip_masks = np.flatnonzero(
        np.bitwise_count(np.arange(2 ** (high - low))) == radius
    )
    order = np.argsort(corpus_keys)
    counts = np.bincount(corpus_keys, minlength=2 ** (high - low))
    slot_offsets = offsets(counts)
    queries_per_batch = max(_PROBE_BATCH_SIZE // len(flip_masks), 1)
    for start in range(0, len(query_keys), queries_per_batch):
        slots = (
            query_keys[start : start + queries_per_batch, None] ^ flip_masks
        ).ravel()
        hits = np.flatnonzero(counts[slots])
        batch_ids = np.cumsum(counts[slots[hits]]) // _PROBE_BATCH_SIZE
        for batch_hits in np.split(hits, np.flatnonzero(np.diff(batch_ids)) + 1):
            sizes = counts[slots[batch_hits]]
            code_idx = order[concat_ranges(slot_offsets[slots[batch_hits]], sizes)]
            yield np.repeat(start + batch_hits // len(flip_masks), sizes), code_idx


def _keep_top_k(matches: np.ndarray, k: int, limits: np.ndarray) -> np.ndarray:
    """Keep the top ``k`` matches per query, where each column is (query, distance, id).

    Also tightens ``limits`` in place to each query's k-th best distance.
    """
    matches = matches[:, np.lexsort(matches[::-1])]
    rank = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
    query_idx, kth_distance, _ = matches[:, rank == k - 1]
    limits[query_idx] = np.minimum(limits[query_idx], kth_distance)
    return matches[:, rank < k]


def _bits(codes: np.ndarray, word: int, low: int, high: int) -> np.ndarray:
    return ((codes[:, word] >> low) & (2 ** (high - low) - 1)).astype(np.intp)


def _pack_sign_bits(vectors: pa.Array) -> list:
    is_positive = to_matrix(vectors) > 0
    padded = np.pad(is_positive, [(0, 0), (0, -is_positive.shape[1] % 64)])
    return [list(np.packbits(padded, axis=1, bitorder="little").view("<i8"))]
