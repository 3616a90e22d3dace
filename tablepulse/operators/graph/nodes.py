"""Node ID assignment and relabeling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from tablepulse.operators.joins import lookup_join
from tablepulse.sources.scratch import materialize


def number_nodes(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a ``node`` ID that increases with ``order_by``. IDs have gaps that vary between runs."""
    return materialize(
        df.orderBy(*order_by).withColumn("node", monotonically_increasing_id())
    )


def number_edges(
    edges: DataFrame, nodes: DataFrame, key: str, src: str, dst: str
) -> DataFrame:
    """Replace two columns referencing ``key`` in ``nodes`` with ``src`` and ``dst`` node IDs.

    Forces a sort-merge join. The sorted node keys compress so well that Spark, estimating from
    file size, would otherwise broadcast the entire node table once per endpoint.
    """
    for column, endpoint in ((src, "src"), (dst, "dst")):
        node_ids = nodes.select(col(key).alias(column), col("node").alias(endpoint))
        edges = edges.join(node_ids.hint("merge"), column).drop(column)
    return edges


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its ``label``. An unlabeled ``node`` keeps its ID."""
    for endpoint in ("src", "dst"):
        edges = _apply_labels(edges, endpoint, labels)
    return edges


def compose_labels(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive mappings to get the final ``label`` of each ``node`` in the first one."""
    return reduce(
        lambda acc, mapping: _apply_labels(mapping, "label", acc), reversed(mappings)
    )


def _apply_labels(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(col("node").alias(column), col("label").alias("_label"))
    labeled = lookup_join(df, mapping, [column])
    return labeled.withColumn(column, coalesce("_label", column)).drop("_label")
