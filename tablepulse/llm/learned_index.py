"""Approximate nearest neighbor search using learned partitions.

A :class:`Router` fitted on a bounded sample assigns every vector to its most probable partition.
Each query probes its most probable partitions and ranks the candidates by exact Euclidean
distance. The number of probes needed depends on how clustered the data is, so it is measured.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, xxhash64

from tablepulse.llm.batches import to_matrix, to_numpy, with_arrow_columns
from tablepulse.llm.router import Router
from tablepulse.llm.search import (
    get_top_k_matches,
    search_cells,
    get_valid_vectors,
    get_most_common_dimension,
)
from tablepulse.sources.scratch import materialize

logger = logging.getLogger(__name__)

_SAMPLE_PER_PARTITION = 32
_DISTANCE_BATCH_SIZE = 2**21
# Error bound for a squared distance computed by matrix product, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LearnedIndex:
    """A table's valid vectors with their ``partition``, and the router that assigned it."""

    rows: DataFrame
    router: Router
    dimensions: int
    id_column: str
    vector_column: str
    cell_bytes: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        partitions: int = 64,
        sample_size: int = 8192,
        cell_bytes: int = 32 * 2**20,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> LearnedIndex:
        """Learn up to ``partitions`` from at most ``sample_size`` vectors, and index every row.

        See :func:`get_valid_vectors` for which rows are excluded; the expected dimension is the
        most common one. Duplicate ids keep their minimum vector. An empty table produces an index
        that returns no matches. A search task holds about ``cell_bytes`` each of vectors and
        queries, so oversized partitions are split.
        """
        dimensions, count = get_most_common_dimension(
            get_valid_vectors(df, id_column, vector_column)
        )
        valid_df = get_valid_vectors(df, id_column, vector_column, dimensions)
        # Pre-filter so the input to the sort and limit stays close to the sample size.
        prefiltered_df = valid_df.where(
            pmod(xxhash64("id"), max(count, 1)) < 2 * sample_size
        )
        table = _sample_by_hash(
            prefiltered_df.select("vector").distinct(), "vector", sample_size
        ).toArrow()
        sample = (
            to_matrix(table["vector"])
            if len(table)
            else np.ones((1, max(dimensions, 1)))
        )
        router = Router.fit(
            sample, min(partitions, math.ceil(len(sample) / _SAMPLE_PER_PARTITION))
        )
        routed_df = _route_to_partitions(_deduplicate_by_id(valid_df), router, 1).drop(
            "turn"
        )
        return cls(
            materialize(routed_df),
            router,
            dimensions,
            id_column,
            vector_column,
            cell_bytes,
        )

    def search(self, queries: DataFrame, probes: int, k: int = 10) -> DataFrame:
        """Return the ``k`` nearest neighbors in each query's ``probes`` most probable partitions.

        The columns are ``query_id``, ``rank``, the id and the distance as ``score``. Ties go to
        the smaller id, and the row with the query's own id is excluded. More partitions are probed
        until they hold more than ``k`` rows in total. Invalid queries return no rows.
        """
        probes_df = _route_to_partitions(
            self._usable(queries), self.router, probes, self._sizes(self.rows), k
        )
        return self._nearest(materialize(probes_df), k).select(
            "query_id",
            "rank",
            col("id").alias(self.id_column),
            col("distance").alias("score"),
        )

    def recall_by_probes(
        self, queries: DataFrame, k: int = 10, n_queries: int = 256
    ) -> np.ndarray:
        """Measure recall at 1, 2, ... probes against exhaustive search on ``n_queries`` queries."""
        sample_df = _sample_by_hash(self._usable(queries), "id", n_queries)
        probes_df = materialize(
            _route_to_partitions(sample_df, self.router, self.router.partitions)
        )
        probe_ranks_df = probes_df.select(
            col("id").alias("query_id"), "partition", "turn"
        )
        # The broadcasts are bounded by n_queries * k and n_queries * partitions rows, respectively.
        neighbors_df = self.rows.join(broadcast(self._nearest(probes_df, k)), "id")
        neighbors_df = neighbors_df.join(
            broadcast(probe_ranks_df), ["query_id", "partition"]
        )
        hits = self._sizes(neighbors_df.select(col("turn").alias("partition")))
        return hits.cumsum() / hits.sum() if hits.any() else np.ones(len(hits))

    def probes_for(self, queries: DataFrame, recall: float = 0.95, k: int = 10) -> int:
        """Return the fewest probes whose measured recall on ``queries`` is at least ``recall``."""
        curve = self.recall_by_probes(queries, k)
        probes = int(np.searchsorted(curve, recall)) + 1
        logger.info(
            "%d of %d probes reach recall %.3f", probes, len(curve), curve[probes - 1]
        )
        return probes

    def _usable(self, queries: DataFrame) -> DataFrame:
        valid_df = get_valid_vectors(
            queries, self.id_column, self.vector_column, self.dimensions
        )
        return _deduplicate_by_id(valid_df)

    def _sizes(self, df: DataFrame) -> np.ndarray:
        counts = dict(df.groupBy("partition").count().collect())
        return np.array(
            [counts.get(partition, 0) for partition in range(self.router.partitions)]
        )

    def _nearest(self, probes_df: DataFrame, k: int) -> DataFrame:
        rows_per_cell = max(self.cell_bytes // (8 * max(self.dimensions, 1)), 1)

        def count_splits(df: DataFrame) -> Column:
            return lit(self._sizes(df) // rows_per_cell + 1)[col("partition")]

        split_counts = {
            "shards": count_splits(self.rows),
            "blocks": count_splits(probes_df),
        }
        index_df = self.rows.withColumns(split_counts)
        probes_df = probes_df.withColumns(split_counts)
        return get_top_k_matches(
            search_cells(index_df, probes_df, partial(_rerank, k)), k
        )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_by_hash(df: DataFrame, column: str, sample_size: int) -> DataFrame:
    return df.orderBy(xxhash64(column), column).limit(sample_size)


def _route_to_partitions(
    vectors: DataFrame,
    router: Router,
    probes: int,
    sizes: np.ndarray | None = None,
    k: int = 0,
) -> DataFrame:
    """Return one row per vector and routed ``partition``, with the probe rank as ``turn``."""

    def route_batch(batch: pa.Array) -> list:
        routes = router.route(to_matrix(batch))
        if sizes is None:
            return [list(routes[:, :probes])]
        min_probes = (sizes[routes].cumsum(axis=1) <= k).sum(axis=1) + 1
        return [
            [
                route[: max(probes, required)]
                for route, required in zip(routes, min_probes)
            ]
        ]

    routed_df = with_arrow_columns(vectors, route_batch, "route array<int>", "vector")
    return routed_df.select(
        "id", "vector", posexplode("route").alias("turn", "partition")
    )


def _limit_duplicate_vectors(vectors: np.ndarray, ids: np.ndarray, limit: int) -> tuple:
    """Return vectors and ids, keeping only the ``limit`` smallest ids per distinct vector."""
    vector_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    groups = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, groups))
    indices = order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < limit
    ]
    return vectors[indices], ids[indices]


def _rerank(k: int, shard: pa.Table, block: pa.Table) -> tuple:
    """Shortlist each query's neighbors by matrix product, then rank them by exact distance."""
    # Ties go to the smaller id, so only k copies of a vector matter, plus one that may be the query.
    vectors, ids = _limit_duplicate_vectors(
        to_matrix(shard["vector"]), to_numpy(shard["id"]), k + 1
    )
    queries = to_matrix(block["vector"])
    query_ids = to_numpy(block["id"])
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    kth = min(k, len(ids) - 1)
    batch_size = max(_DISTANCE_BATCH_SIZE // len(ids), 1)
    matches = []
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        for query, query_id, scores in zip(
            queries[batch], query_ids[batch], queries[batch] @ vectors.T
        ):
            scores = sq_norms - 2 * scores
            tolerance = _ROUNDING_TOLERANCE * (sq_norms + query @ query)
            is_pruned = scores - tolerance > np.partition(scores + tolerance, kth)[kth]
            candidates = np.flatnonzero(~is_pruned & (ids != query_id))
            distances = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[candidates], distances))[:k]
            matches.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    return tuple(map(np.concatenate, zip(*matches)))
