"""Shared vector search helpers: vector validation and sharded search in cells of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tablepulse.llm.batches import ship_package
from tablepulse.operators.ranking import top_per_group
from tablepulse.session import shuffle_partitions

_CELL_KEY_COLUMNS = ("partition", "shard", "block")
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "distance": pa.float64()}
)


def get_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, dimensions: int | None = None
) -> DataFrame:
    """Return ``id`` and a double ``vector`` for rows that are valid as corpus or query vectors.

    Drops rows with a null id, and vectors that are null, empty, all zero, of a length other than
    ``dimensions``, or that have a null or non-finite component.
    """
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    if dimensions is not None:
        is_valid &= array_size("vector") == dimensions
    return vectors.where(is_valid)


def get_most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common ``vector`` length (the smallest on a tie) and its row count."""
    length_counts = vectors.groupBy(array_size("vector").alias("length")).count()
    return tuple(length_counts.orderBy(desc("count"), "length").first() or (0, 0))


def search_cells(
    corpus: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], Sequence],
) -> DataFrame:
    """Search all rows in each query's ``partition``, one corpus shard and query block at a time.

    Both inputs must have an ``id`` and agree, per partition, on the number of corpus ``shards``
    and query ``blocks``. This bounds the work per task, however skewed either input is.
    ``search_fn`` maps a shard and a block to the columns ``query_id``, ``id`` and ``distance``.
    """
    ship_package(corpus.sparkSession)
    num_tasks = shuffle_partitions(corpus.sparkSession)

    def hash_bucket(count_column: str) -> Column:
        return pmod(xxhash64("id"), col(count_column).cast("bigint"))

    def explode_buckets(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column).cast("bigint") - 1))

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return _MATCH_SCHEMA.empty_table()
        return pa.table(list(search_fn(shard, block)), schema=_MATCH_SCHEMA)

    shards, blocks = (
        df.drop("shards", "blocks")
        .repartition(num_tasks, *_CELL_KEY_COLUMNS)
        .groupBy(*_CELL_KEY_COLUMNS)
        for df in (
            corpus.withColumn("shard", hash_bucket("shards")).withColumn(
                "block", explode_buckets("blocks")
            ),
            queries.withColumn("block", hash_bucket("blocks")).withColumn(
                "shard", explode_buckets("shards")
            ),
        )
    )
    output_schema = "query_id bigint, id bigint, distance double"
    return shards.cogroup(blocks).applyInArrow(search_cell, output_schema)


def get_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest matches per query with their ``rank``, breaking ties by id."""
    ranked = top_per_group(matches, ["query_id"], ["distance", "id"], k)
    return ranked.withColumn("rank", col("rank").cast("int"))
