"""Community detection by parallel greedy modularity optimization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sqrt, struct, when, xxhash64

from tablepulse.functions.general import sum_columns, total
from tablepulse.operators.graph.nodes import compose_labels, relabel
from tablepulse.operators.joins import lookup_join
from tablepulse.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)


def communities(edges: DataFrame) -> DataFrame:
    """Return a community ``label`` for each ``node``.

    ``edges`` must hold each edge in both directions, as ``src``, ``dst`` and an integer ``weight``.
    At each level, every community picks its highest-scoring neighbor and merges into it if that
    neighbor is larger and proposes no merge of its own. The merged communities become the nodes
    of the next, smaller graph. Only adjacent communities merge, and ties are broken by hash, so
    the result is deterministic for a given graph.

    The algorithm stops when no merge would increase modularity. Until then, the communities in
    the highest-scoring pair always pick each other, so every level makes at least one merge.
    """
    edges, metrics = materialize_with_metrics(edges, weight=total("weight"))
    label_mappings = []
    while True:
        proposals, proposal_count = materialize_with_count(
            _propose_merges(edges, metrics["weight"]), col("partner").isNotNull()
        )
        merge_targets = proposals.where(col("partner").isNull()).select(
            col("node").alias("host")
        )
        proposed_target = coalesce("partner", "node")
        labels = proposals.join(
            merge_targets, proposed_target == col("host"), "left"
        ).select("node", coalesce("host", "node").alias("label"))
        label_mappings.append(labels)
        if not proposal_count:
            return compose_labels(label_mappings)
        contracted = materialize(
            relabel(edges, labels).groupBy("src", "dst").agg(*sum_columns("weight"))
        )
        release(edges)
        edges = contracted


def _propose_merges(edges: DataFrame, total_weight: int) -> DataFrame:
    """Return each ``node`` with its proposed merge ``partner``, or null if it has none."""
    volumes = edges.groupBy("src").agg(F.sum("weight").cast("double").alias("volume"))
    with_volumes = lookup_join(
        lookup_join(edges, volumes, ["src"]), volumes.toDF("dst", "dst_volume"), ["dst"]
    )
    src_volume = col("volume")
    dst_volume = col("dst_volume")
    gain = col("weight") - src_volume * dst_volume / total_weight
    is_dst_larger = (dst_volume > src_volume) | (
        (dst_volume == src_volume) & (xxhash64("dst") > xxhash64("src"))
    )
    candidate = struct(
        # Rank by significance (Noack and Rotta, 2009); raw gain would merge everything into hubs.
        (gain / sqrt(src_volume * dst_volume)).alias("tightness"),
        xxhash64("dst").alias("tie"),
        "dst",
        is_dst_larger.alias("larger"),
    )
    improves_modularity = (col("src") != col("dst")) & (gain > 0)
    best = with_volumes.groupBy("src").agg(
        F.max(when(improves_modularity, candidate)).alias("best")
    )
    partner = when(col("best.larger"), col("best.dst"))
    return best.select(col("src").alias("node"), partner.alias("partner"))
