"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import re
import string
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tablepulse.llm import near_duplicates
from tablepulse.llm.minhash import MinHash
from tablepulse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    configured,
    collect_sorted,
)

SCHEME = MinHash(threshold=0.85)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture
def candidates(monkeypatch):
    """Record the size of each batch of candidate pairs sent for similarity verification."""
    original_confirm = near_duplicates._confirm
    batch_sizes = []

    def confirm_spy(pairs_df, *args):
        batch_sizes.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return batch_sizes


def shingles(text):
    tokens = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def reference_duplicate_groups(texts, percent):
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and left:
            if 100 * len(left & right) >= percent * len(left | right):
                min_label, max_label = sorted([labels[i], labels[j]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in range(len(texts))
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + 1] = words(rng, rng.randrange(3))
    return edited


@pytest.mark.parametrize("percent", [85, 60])
def test_groups_match_brute_force(spark, percent):
    rng = Random(percent)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two Words", "two\twords", "É", "é"]
    original = words(rng, 120)
    texts += [
        " ".join(apply_random_edits(rng, original, rng.randrange(9)))
        for _ in range(250)
    ]
    revision = words(rng, 100)
    for _ in range(60):
        revision = apply_random_edits(rng, revision, rng.choice([1, 1, 1, 6]))
        texts.append(" ".join(revision))
    shared_prefix = random_text(rng, 60)
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randrange(1, 40))}" for _ in range(80)
    ]
    rng.shuffle(texts)
    with configured(spark, FORCE_SHUFFLE_CONF):
        groups_df = find_near_duplicate_groups(
            make_documents(spark, enumerate(texts)), MinHash(percent / 100)
        )
        assert_same_rows(
            groups_df.collect(), reference_duplicate_groups(texts, percent)
        )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, enumerate(texts)), SCHEME
    )
    assert collect_sorted(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("replaced, groups", [(1, 1), (4, 2001)])
def test_large_cluster_avoids_all_pairs_comparison(spark, candidates, replaced, groups):
    rng = Random(3)
    original = words(rng, 200)
    texts = [" ".join(original)]
    for variant in range(2000):
        positions = set(rng.sample(range(5, 195, 5), replaced))
        texts.append(
            " ".join(
                f"x{variant}" if n in positions else w for n, w in enumerate(original)
            )
        )
    groups_df = find_near_duplicate_groups(
        make_documents(spark, enumerate(reversed(texts))), SCHEME
    )
    assert groups_df.where("kept").count() == groups
    assert sum(candidates) < 25 * len(texts)


def test_chained_cluster_without_original_avoids_all_pairs_comparison(
    spark, candidates
):
    # Two variants are similar only if their replaced words are at most two positions apart.
    def make_variant(doc_id):
        return " ".join(
            f"x{doc_id}" if n == 5 + doc_id % 90 else f"w{n}" for n in range(100)
        )

    docs = make_documents(
        spark, [(doc_id, make_variant(doc_id)) for doc_id in range(3000)]
    )
    assert find_near_duplicate_groups(docs, SCHEME).where("kept").count() == 1
    assert sum(candidates) < 50 * 3000


def test_batching_candidate_pairs_preserves_groups(spark, candidates, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FIRST_PORTION", 8)
    rng = Random(17)
    edit_positions = (rng.sample(range(5, 145), 2) for _ in range(300))
    texts = [
        " ".join(f"x{variant}" if n in positions else f"w{n}" for n in range(150))
        for variant, positions in enumerate(edit_positions)
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, enumerate(texts)), SCHEME
    )
    assert_same_rows(groups_df.collect(), reference_duplicate_groups(texts, 85))
    assert len(candidates) > 3


def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs():
    minhash = MinHash(0.8, miss_probability=0.05)
    rng = np.random.default_rng(4)

    def estimate_pass_rate(similarity):
        signatures = (rng.random((20_000, minhash.hashes)) > similarity).astype(
            np.uint8
        )
        zero_signatures = pa.array([bytes(minhash.hashes)] * len(signatures))
        return minhash.may_be_similar(
            zero_signatures, pa.array(map(bytes, signatures))
        ).mean()

    assert 0.975 < estimate_pass_rate(0.8) < 1
    assert estimate_pass_rate(0.6) < 0.001


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        " ".join(f"w{pair}-{n}" for n in range(start, start + 94))
        for pair in range(200)
        for start in (0, 10)
    ]
    signatures = np.array(
        [list(signature) for signature in SCHEME.sketch(pa.array(texts))[2]]
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        (0.8 * 0.2 / SCHEME.hashes) ** 0.5, rel=0.25
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    rows = edge_case_rows()
    longest_text = max((text or "" for _, text in rows), key=len)
    duplicates = [
        (100, longest_text + " one more"),
        (None, "twice the same row"),
        (101, "no id"),
    ]
    docs = make_documents(spark, rows + duplicates)
    deduplicated_df = drop_near_duplicates(docs, SCHEME)
    assert deduplicated_df.columns == docs.columns
    expected = {*rows, (101, "no id")} - {(None, "no id")}
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_shuffles_documents_and_retained_keys_once_each(spark, capsys):
    with configured(spark, FORCE_SHUFFLE_CONF):
        drop_near_duplicates(make_documents(spark, [(1, "a"), (2, "b")])).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "values", [{"threshold": 1}, {"hashes": 100}, {"threshold": 0.01}]
)
def test_rejects_invalid_minhash_parameters(values):
    with pytest.raises(ValueError):
        MinHash(**values)
