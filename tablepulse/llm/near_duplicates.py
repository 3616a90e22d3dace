"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification.

Documents with the same shingle set form one node, and nodes whose signatures match on a band share
a bucket. Comparing all pairs in a bucket would be quadratic, so candidates are generated in two
steps that preserve connectivity:

1. Every node is paired with the hub (highest-priority node) of each of its buckets. This resolves
   a group of near duplicates with about one pair per member.
2. A bucket's remaining unconnected nodes are paired by prefix filtering: they must share a shingle
   early enough in rarest-first order for the threshold to be reachable. These pairs are processed
   in growing batches, and pairs already connected by earlier batches are never generated.

Candidates are pruned by sequential signature comparison, and the rest are verified exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tablepulse.functions.general import total
from tablepulse.llm.batches import with_arrow_columns
from tablepulse.llm.documents import row_key, text_or_empty
from tablepulse.llm.minhash import MinHash
from tablepulse.operators.graph import connected_components
from tablepulse.operators.joins import lookup_join
from tablepulse.sources.scratch import materialize, materialize_with_metrics

# Salt the nodes of each shingle across this many join keys to limit skew from frequent shingles.
_NUM_SALTS = 32
# Approximate pairs per node in the first batch. The budget quadruples with each further batch.
_FIRST_PORTION = 16
_SAMPLING_HASH_RANGE = 2**40


def find_near_duplicate_groups(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in a connected component of similar documents, and the row
    with that id is kept. Null texts and texts without words match nothing. Texts are never
    truncated. Rows with a duplicate id are each grouped by their own text; a null id never labels
    a group that has a non-null id. An empty table returns no rows.
    """
    return _assign_groups(docs, scheme, id_column, text_column).select(
        col("key.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Among tied or duplicate rows, only one is kept.
    """
    groups_df = _assign_groups(docs, scheme, id_column, text_column)
    canonical_df = materialize(groups_df.where("key = leader").select("key"))
    keyed_df = docs.select(row_key(id_column, text_column), struct("*").alias("row"))
    return (
        keyed_df.join(canonical_df, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _assign_groups(
    docs: DataFrame, scheme: MinHash, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        row_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    schema = "size bigint, digest binary, signature binary"
    sketches = materialize(
        with_arrow_columns(texts, scheme.sketch, schema, "text").drop("text")
    )
    min_key = F.min(struct(isnull("key.id"), "key"))["key"]
    nodes = materialize(
        sketches.where("size > 0")
        .groupBy("digest", "size", "signature")
        .agg(min_key.alias("key"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = materialize(
        nodes.select("node", "digest", "key").join(
            connected_components(_build_similarity_edges(nodes, texts, scheme)), "node"
        )
    )
    canonical_df = lookup_join(
        components, components.groupBy("label").agg(min_key.alias("leader")), ["label"]
    )
    digest_lookup_df = nodes.join(
        canonical_df.select("node", "leader"), "node", "left"
    ).select("digest", coalesce("leader", "key").alias("leader"))
    canonical_key = coalesce("leader", "key")
    return sketches.join(digest_lookup_df, "digest", "left").select(
        "key",
        canonical_key.alias("leader"),
        col("size").alias("n_shingles"),
        canonical_key["id"].alias("component_id"),
        canonical_key["id"].eqNullSafe(col("key.id")).alias("kept"),
    )


def _build_similarity_edges(
    nodes: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return enough verified (``src``, ``dst``) edges to connect all similar nodes."""
    members_df = _get_bucket_members(nodes, scheme)
    candidates_df = materialize(
        nodes.join(members_df.select("node").distinct(), "node").drop("digest")
    )
    contents = materialize(
        texts.join(candidates_df, "key").dropDuplicates(["key"]).drop("key")
    )

    hubs = members_df.groupBy("bucket").agg(F.max("standing").alias("hub"))
    spokes = materialize(
        lookup_join(members_df, hubs, ["bucket"], "inner").where("standing != hub")
    )
    hub_pairs = spokes.select(
        col("node").alias("src"), col("hub.node").alias("dst"), "hub"
    )
    hub_edges = _confirm(hub_pairs.distinct(), contents, scheme)

    unresolved_df = contents.join(_find_unresolved_nodes(spokes, hub_edges), "node")
    return _link_remaining_clusters(
        _build_prefix_index(unresolved_df, scheme),
        hub_edges.drop("hub"),
        contents,
        scheme,
    )


def _get_bucket_members(nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Return each ``node`` in each shared ``bucket``, with its hub priority as ``standing``.

    Priority grows with the total size of a node's buckets, so a group's original ranks highest.
    """
    buckets_df = nodes.select(
        "node", explode(scheme.buckets("signature")).alias("bucket")
    )
    shared_df = materialize(buckets_df.groupBy("bucket").count().where("count > 1"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    priority = struct(total_bucket_size, "node").alias("standing")
    return materialize(
        buckets_df.join(shared_df, "bucket").select("bucket", "node", priority)
    )


def _find_unresolved_nodes(spokes: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Return each non-hub ``node`` of buckets whose non-hub nodes span multiple clusters.

    A node's cluster (``camp``) is the highest priority among itself and the hubs it is linked to,
    so nodes in the same cluster are already connected.
    """
    priorities_df = spokes.select("node", "standing").union(
        hub_edges.select("src", "hub")
    )
    clusters_df = priorities_df.groupBy("node").agg(F.max("standing").alias("camp"))
    members_df = materialize(spokes.select("bucket", "node").join(clusters_df, "node"))
    buckets_df = members_df.groupBy("bucket").agg(
        (F.min("camp") != F.max("camp")).alias("divided")
    )
    unresolved_df = lookup_join(
        members_df, buckets_df.where("divided"), ["bucket"], "left_semi"
    )
    return unresolved_df.select("node", "camp").distinct()


def _build_prefix_index(nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Return each ``node`` and its cluster (``camp``) with one ``cell`` per shared prefix shingle.

    With shingles ordered from rare to frequent, the overlap of two sets is at most the number
    either has ``left`` from their first common shingle on (Xiao et al., 2008). Nodes in a cell have
    the same shingle, set size and remaining count, so that bound holds for all or none of them.
    """
    hashed_df = with_arrow_columns(
        nodes,
        lambda texts: [
            [hashes.view("int64") for hashes in scheme.shingle_hashes(texts)]
        ],
        "shingles array<bigint>",
        "text",
    )
    hashed_df = materialize(hashed_df.select("node", "camp", "size", "shingles"))
    shingles_df = hashed_df.select(
        "node", "camp", "size", explode("shingles").alias("shingle")
    )
    shared_df = shingles_df.groupBy("shingle").count().where("count > 1")
    remaining = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    cell = struct(
        "shingle", "size", "left", pmod(xxhash64("node"), _NUM_SALTS).alias("salt")
    )
    return (
        lookup_join(shingles_df, shared_df, ["shingle"], "inner")
        .withColumn("left", remaining.cast("bigint"))
        .where(scheme.reaches(col("left"), col("size")))
        .select("node", "camp", cell.alias("cell"))
    )


def _link_remaining_clusters(
    index_df: DataFrame, edges: DataFrame, contents: DataFrame, scheme: MinHash
) -> DataFrame:
    """Extend ``edges`` to connect all clusters in the prefix index that have similar nodes.

    Each iteration samples as many nodes as its pair budget allows and tests all their pairs. Those
    nodes are then removed and the rest are reclustered. The last iteration takes all that remain.
    """
    for iteration in count():
        index_df, index_stats = materialize_with_metrics(
            index_df, nodes=approx_count_distinct("node")
        )
        probes_df, probe_stats = materialize_with_metrics(
            _build_probes(index_df, scheme), pairs=total("members")
        )
        fraction = (
            _FIRST_PORTION
            * 4**iteration
            * (index_stats["nodes"] + 1)
            / (probe_stats["pairs"] + 1)
        )
        src_sampled, dst_sampled = (
            pmod(xxhash64(lit(iteration), column), _SAMPLING_HASH_RANGE)
            < fraction * _SAMPLING_HASH_RANGE
            for column in ("src", "node")
        )
        pairs = probes_df.where(src_sampled).join(index_df, "cell")
        if fraction < 1:
            pairs = pairs.unionByName(
                probes_df.where(~src_sampled).join(index_df.where(dst_sampled), "cell")
            )
        pairs = (
            pairs.where("own < camp").select("src", col("node").alias("dst")).distinct()
        )
        edges = edges.unionByName(_confirm(pairs, contents, scheme))
        if fraction >= 1:
            return edges
        index_df = _reassign_clusters(
            index_df.where(~dst_sampled), connected_components(edges)
        )


def _build_probes(index_df: DataFrame, scheme: MinHash) -> DataFrame:
    """Pair each node (``src``) and its cluster (``own``) with every ``cell`` that may hold a match.

    Only the lower-priority cluster probes, so members of a large cluster never probe each other.
    """
    cells_df = index_df.groupBy("cell").agg(
        F.max("camp").alias("highest"), F.count("*").cast("double").alias("members")
    )
    src_df = index_df.select(
        col("node").alias("src"), col("camp").alias("own"), "cell.*"
    )
    max_overlap = least("left", "cell.left")
    return (
        src_df.join(cells_df, col("shingle") == col("cell.shingle"))
        .where(col("own") < col("highest"))
        .where(
            scheme.reaches(max_overlap, col("size") + col("cell.size") - max_overlap)
        )
        .select("src", "own", "cell", "members")
    )


def _reassign_clusters(index_df: DataFrame, components: DataFrame) -> DataFrame:
    """Set each entry's cluster to its connected component, giving larger ones higher priority."""
    sizes_df = lookup_join(components, components.groupBy("label").count(), ["label"])
    component_size = coalesce("count", lit(1))
    label = coalesce("label", "node")
    cluster = struct(component_size.alias("company"), label.alias("node")).alias("camp")
    return index_df.join(sizes_df, "node", "left").select("node", cluster, "cell")


def _confirm(pairs: DataFrame, contents: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the verified similar pairs, joining texts only for those that pass signature pruning."""
    candidates_df = _filter_pairs(
        pairs, contents.select("node", "signature"), scheme.may_be_similar
    )
    return materialize(
        _filter_pairs(
            candidates_df, contents.select("node", "text"), scheme.are_similar
        )
    )


def _filter_pairs(
    pairs: DataFrame, values: DataFrame, predicate: Callable[..., Sequence]
) -> DataFrame:
    joined_df = pairs.join(values.toDF("src", "first"), "src").join(
        values.toDF("dst", "second"), "dst"
    )
    flagged_df = with_arrow_columns(
        joined_df,
        lambda *arrays: [predicate(*arrays)],
        "passed boolean",
        "first",
        "second",
    )
    return flagged_df.where("passed").select(*pairs.columns)
