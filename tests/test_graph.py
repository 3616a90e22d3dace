"""Compare graph operators with reference implementations on deep, dense and star graphs."""

from itertools import pairwise, permutations
from random import Random

import pytest

from tablepulse.operators import graph
from tablepulse.sources.scratch import materialize
from tests import plain_graphs as plain
from tests.support import FORCE_SHUFFLE_CONF, assert_same_rows, configured


def random_edges(num_nodes, num_samples, seed):
    rng = Random(seed)
    return sorted({tuple(rng.sample(range(num_nodes), 2)) for _ in range(num_samples)})


CHAIN = list(pairwise(range(150)))
SHAPES = {
    "chain and ring": [*CHAIN, *pairwise([*range(200, 260), 200])],
    "chain of cycles": [*CHAIN[:40], *((n + 1, n) for n in range(0, 40, 2))],
    "hub": [*((n, 0) for n in range(1, 40)), *((0, n) for n in range(38, 80))],
    "sparse": random_edges(150, 190, seed=1),
    "dense": random_edges(30, 200, seed=2),
}


@pytest.fixture(params=SHAPES)
def edges(request):
    return SHAPES[request.param]


def make_edges_df(spark, edges):
    return materialize(spark.createDataFrame(edges, "src bigint, dst bigint"))


def test_reachability(spark, edges):
    successors, expected = plain.successors(edges), []
    for start in list(successors):
        distances = plain.distances([start], successors)
        on_cycle = distances.pop(start, None) is not None
        expected.append((start, len(distances), max(distances.values()), on_cycle))
    assert_same_rows(graph.reach(make_edges_df(spark, edges)).collect(), expected)


def test_distances_from_seeds(spark, edges):
    seeds = [3, 17, 200, 999]
    expected = plain.distances(seeds, plain.successors(edges)) | dict.fromkeys(seeds, 0)
    seeds_df = spark.createDataFrame([(seed,) for seed in seeds], "node bigint")
    assert (
        dict(graph.distances_from(seeds_df, make_edges_df(spark, edges)).collect())
        == expected
    )


def test_connected_components(spark, edges):
    labels = graph.connected_components(make_edges_df(spark, edges)).collect()
    assert plain.group_by_label(labels) == set(
        plain.weakly_connected_components(edges).values()
    )


def test_strongly_connected_components(spark, edges):
    expected = plain.strongly_connected_components(edges)
    labels = dict(graph.strong_components(make_edges_df(spark, edges)).collect())
    actual = plain.group_by_label((node, labels.get(node, node)) for node in expected)
    assert actual == set(expected.values())


def test_longest_paths(spark, edges):
    dag_edges = sorted({(min(edge), max(edge)) for edge in edges})
    expected = {
        node: length
        for node, length in plain.longest_path_lengths(dag_edges).items()
        if length
    }
    assert (
        dict(graph.longest_paths(make_edges_df(spark, dag_edges)).collect()) == expected
    )


@pytest.mark.parametrize(
    "edges", [SHAPES["sparse"], CHAIN[:3]], ids=["cyclic", "shallow"]
)
def test_personalized_page_rank(spark, edges):
    personalization = {node: (node + 1) / sum(range(1, 161)) for node in range(160)}
    weights = {edge: 1 + sum(edge) % 4 for edge in edges}
    ranks_df = graph.personalized_page_rank(
        spark.createDataFrame(
            list(personalization.items()), "node bigint, value double"
        ),
        spark.createDataFrame(
            [(*e, w) for e, w in weights.items()], ["src", "dst", "weight"]
        ),
        iterations=7,
        damping=0.8,
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        plain.page_rank(personalization, weights, 7, 0.8), rel=1e-12
    )


def test_community_detection_recovers_loosely_connected_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    weighted_edges = [
        (a, b, 3) for clique in cliques for a, b in permutations(clique, 2)
    ]
    weighted_edges += [
        (*pair, 1)
        for a, b in pairwise(cliques[1:])
        for pair in permutations((a[0], b[1]))
    ]
    weighted_edges = spark.createDataFrame(weighted_edges, ["src", "dst", "weight"])
    labels = graph.communities(weighted_edges).collect()
    assert plain.group_by_label(labels) == set(map(frozenset, cliques))
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert_same_rows(
            graph.communities(weighted_edges.repartition(5)).collect(), labels
        )
