"""Tests for learned-index and Hamming nearest-neighbor search against brute force."""

import math

import numpy as np
import pytest

from tablepulse.llm.hamming import find_nearest_codes, compute_sign_codes
from tablepulse.llm.learned_index import LearnedIndex
from tablepulse.llm.router import partition_graph
from tests.llm.corpus import table, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
    [1.0, 2.0, 3.0],
]


def make_embeddings(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id bigint, embedding array<double>", rows)
    )


def make_codes(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id bigint, code array<bigint>", rows)
    )


def brute_force_neighbors(distances, query_ids, k):
    for query_id, row in zip(query_ids, distances):
        neighbors = sorted(
            (dist, n) for n, dist in enumerate(row.tolist()) if n != query_id
        )
        yield from (
            (query_id, rank, n, dist) for rank, (dist, n) in enumerate(neighbors[:k], 1)
        )


def euclidean_neighbors(vectors, step):
    distances = np.linalg.norm(vectors[::step, None] - vectors, axis=2)
    return list(brute_force_neighbors(distances, range(0, len(vectors), step), 10))


def test_graph_partitions_are_balanced_and_preserve_locality():
    neighbors = (np.arange(700)[:, None] + np.arange(-3, 4)) % 100 + np.arange(700)[
        :, None
    ] // 100 * 100
    partition_ids = partition_graph(neighbors, 7)
    assert list(np.bincount(partition_ids)) == [100] * 7
    assert (partition_ids[neighbors] == partition_ids[:, None]).mean() > 0.85


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] * 4
    vectors += rng.normal(size=vectors.shape)
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = LearnedIndex.build(df, partitions=16, sample_size=1000)
    assert index.rows.count() == len(vectors)
    probes = index.probes_for(df.where("vec_id % 20 = 1"))
    actual = collect_sorted(
        index.search(df.where("vec_id % 20 = 0"), probes), "query_id", "vec_id"
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in euclidean_neighbors(vectors, 20)
    }
    assert probes <= 3
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


@pytest.mark.parametrize("cell_bytes", [2**10, 2**20], ids=["split", "whole"])
def test_probing_all_partitions_is_exact_across_cells_duplicates_and_ties(
    spark, cell_bytes
):
    vectors = np.random.default_rng(13).integers(1, 5, size=(600, 4)) + 1e6
    vectors[::3] = vectors[0]
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = LearnedIndex.build(df, partitions=4, cell_bytes=cell_bytes)
    neighbors_df = index.search(df.where("vec_id % 10 = 0"), probes=4)
    assert_same_rows(neighbors_df.collect(), euclidean_neighbors(vectors, 10))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vector_rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (1, [3.0, -1.0]),
        (None, [3.0, 4.0]),
    ]
    df = make_embeddings(spark, [*valid_vector_rows, *enumerate(INVALID_VECTORS, 2)])
    index = LearnedIndex.build(df)
    neighbors_df = index.search(df, index.probes_for(df))
    assert_same_rows(neighbors_df.collect(), [(0, 1, 1, 5.0), (1, 1, 0, 5.0)])
    codes_df = compute_sign_codes(df)
    assert collect_sorted(codes_df, "vec_id", "code") == [(0, [3]), (0, [3]), (1, [1])]
    assert_same_rows(
        find_nearest_codes(codes_df, codes_df).collect(), [(0, 1, 1, 1), (1, 1, 0, 1)]
    )


@pytest.mark.parametrize("words, k", [(1, 10), (2, 3)])
def test_multi_index_hashing_is_exact_across_shards_blocks_and_ties(spark, words, k):
    rng = np.random.default_rng(14)
    bits = rng.random((900, 64 * words)) < 0.5
    bits[300:600] = bits[300] ^ (rng.random((300, 64 * words)) < 0.04)
    bits[600:] = bits[600]
    bits = rng.permutation(bits)
    df = make_codes(spark, enumerate(np.packbits(bits, axis=1).view(np.int64).tolist()))
    neighbors_df = find_nearest_codes(
        df, df.where("vec_id % 9 = 0"), k, shard_size=200, block_size=20
    )
    distances = (bits[::9, None] != bits).sum(axis=2)
    assert_same_rows(
        neighbors_df.collect(), brute_force_neighbors(distances, range(0, 900, 9), k)
    )


def test_ignores_invalid_codes_and_finds_bitwise_complement(spark):
    df = make_codes(
        spark, [(1, [0]), (1, [0]), (2, [-1]), (None, [0]), (3, None), (4, [None])]
    )
    assert_same_rows(
        find_nearest_codes(df, df).collect(), [(1, 1, 2, 64), (2, 1, 1, 64)]
    )
    with pytest.raises(ValueError, match="same length"):
        find_nearest_codes(df, make_codes(spark, [(9, [0, 0])]))


def test_handles_empty_inputs(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    index = LearnedIndex.build(empty_df)
    assert index.search(single_row_df, index.probes_for(empty_df)).isEmpty()
    assert find_nearest_codes(
        compute_sign_codes(empty_df), compute_sign_codes(single_row_df)
    ).isEmpty()
    assert find_nearest_codes(
        compute_sign_codes(single_row_df), compute_sign_codes(empty_df)
    ).isEmpty()
