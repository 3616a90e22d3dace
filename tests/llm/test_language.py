"""Tests for language identification: CRF inference against brute force, accuracy on unseen text."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tablepulse.llm.crf import PackedSequences
from tablepulse.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import SYLLABLES, make_documents, edge_case_rows, random_text
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(7)
    languages = ["en"] * 8 + ["de", "el"]
    rows = [
        (n, random_text(rng, 60, lang), lang) for n, lang in enumerate(languages * 30)
    ]
    invalid_rows = [
        (None, None, "xx"),
        (1000, "12 + 3", "yy"),
        (1001, "no label", None),
    ]
    return fit_language_model(
        make_documents(spark, rows + invalid_rows), sample_size=90
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(8)
    bounds = np.array([0, 3, 3, 8, 9, 12])
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    index = rng.integers(4, size=12)
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for start, end in pairwise(bounds):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        weights = np.exp(
            [
                scores[index[start:end], p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    results = PackedSequences(bounds).forward_backward(scores, index, transitions)
    for actual, expected in zip(results, (marginals, transition_counts, log_partition)):
        np.testing.assert_allclose(actual, expected)


def test_model_learns_labels_and_favors_self_transitions(model):
    assert model.labels == sorted(SYLLABLES)
    assert list(model.transitions.argmax(axis=1)) == [0, 1, 2]


def test_identifies_unseen_short_texts_regardless_of_input_label(spark, model):
    rng, languages = Random(9), list(SYLLABLES) * 100
    rows = [
        (n, random_text(rng, 4, lang).upper(), "en") for n, lang in enumerate(languages)
    ]
    actual = collect_sorted(
        identify_languages(make_documents(spark, rows), model), "doc_id", "lang_pred"
    )
    assert sum(lang == languages[doc_id] for doc_id, lang in actual) >= 0.98 * len(rows)


def test_segments_code_switched_text_at_language_boundaries(spark, model):
    rng = Random(10)
    segments = [("de", 12), ("el", 3), ("en", 25), ("de", 10)]
    text = " -- ".join(random_text(rng, count, lang) for lang, count in segments)
    (row,) = identify_languages(make_documents(spark, [(1, text)]), model).collect()
    assert row.segments == [
        ("de", 0, 12),
        ("el", 12, 3),
        ("en", 15, 25),
        ("de", 40, 10),
    ]
    assert (row.lang_pred, row.score) == ("en", pytest.approx(0.5, abs=0.02))


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (100, "12 + 3 ́ ½")]
    predictions = identify_languages(make_documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.labels if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert max(row.n_words for row in predictions) == 800_000


def test_filters_out_texts_without_dominant_language(spark, model):
    rng = Random(11)
    mixed_text = " ".join(random_text(rng, 20, lang) for lang in SYLLABLES)
    docs = make_documents(
        spark, enumerate([random_text(rng, 20), mixed_text, None, "123"])
    )
    filtered_df = filter_by_language_score(docs, model)
    assert_same_rows(filtered_df.collect(), docs.where("doc_id = 0").collect())


def test_model_fit_on_empty_input_predicts_undetermined_and_keeps_all_rows(spark):
    empty_model = fit_language_model(make_documents(spark, []))
    docs = make_documents(spark, [(1, "some words")])
    assert collect_sorted(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert filter_by_language_score(docs, empty_model).count() == 1
    assert identify_languages(make_documents(spark, []), empty_model).collect() == []


def test_fits_on_single_labeled_word(spark):
    docs = make_documents(spark, [(1, "a", "en")])
    assert collect_sorted(
        identify_languages(docs, fit_language_model(docs)), "lang_pred"
    ) == [("en",)]
