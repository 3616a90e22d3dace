"""Word-level language identification, with support for code-switching within a document."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tablepulse.llm.batches import to_numpy, with_arrow_columns
from tablepulse.llm.crf import WordCrf
from tablepulse.llm.documents import text_or_empty
from tablepulse.llm.pieces import Pieces, offsets, to_lists
from tablepulse.operators.ranking import top_per_group
from tablepulse.sources.scratch import materialize_with_count

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, n_words bigint,"
    " segments array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)
_LETTER = r"\p{L}"
_SAMPLING_HASH_RANGE = 2**40
_WORDS_PER_RUN, _WORDS_PER_CHAIN = 32, 128


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 1600,
    excerpt_chars: int = 600,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> WordCrf:
    """Fit a CRF on at most ``sample_size`` excerpts of ``excerpt_chars`` characters.

    Sampling is hash-based and stratified, with an equal quota per language. Labels exist only at
    the document level, so code-switched training text is synthesized by splicing runs of words.
    Rows without a label or a letter are ignored, and excerpts are deduplicated. If no valid rows
    remain, the model has no languages.
    """
    labelled_df = docs.select(
        col(label_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
        pmod(xxhash64(id_column, text_column), _SAMPLING_HASH_RANGE).alias("draw"),
    ).where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    counts_df, n_languages = materialize_with_count(labelled_df.groupBy("lang").count())
    if n_languages > sample_size:
        raise ValueError(
            f"a sample of {sample_size} cannot cover {n_languages} languages"
        )
    quota = sample_size // max(n_languages, 1)
    start = pmod(xxhash64("text"), greatest(length("text") - excerpt_chars, lit(1))) + 1
    # Pre-filter to about twice the quota so the sort input does not grow with the corpus.
    excerpts_df = (
        labelled_df.join(broadcast(counts_df), "lang")
        .where(col("draw") < _SAMPLING_HASH_RANGE * 2.0 * quota / col("count"))
        .groupBy(
            "lang", substring("text", start.cast("int"), excerpt_chars).alias("text")
        )
        .agg(F.min("draw").alias("draw"))
    )
    sample = top_per_group(excerpts_df, ["lang"], ["draw", "text"], quota).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("rank", "ascending")])
    labels = sample["lang"].combine_chunks().dictionary_encode()
    words = _extract_words(sample["text"].combine_chunks())
    targets = np.repeat(to_numpy(labels.indices), np.diff(words.bounds))
    return WordCrf.fit(
        *_build_mixed_language_sequences(words, targets), labels.dictionary.to_pylist()
    )


def identify_languages(
    docs: DataFrame, model: WordCrf, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``n_words`` and ``segments``, based only on each row's text.

    The prediction is the language with the largest expected fraction of words, with ties broken
    alphabetically, and the score is that fraction. A segment is a run of words with the same most
    likely language. Words are whitespace-delimited and contain a letter; texts are not truncated.
    A null text, a text without letters or a model without languages yields ``und`` with score 0.
    Rows are processed independently, so duplicates are preserved.
    """
    return with_arrow_columns(
        docs,
        partial(_predict_languages, model),
        _PREDICTION_SCHEMA,
        text_or_empty(text_column),
    )


def filter_by_language_score(
    docs: DataFrame, model: WordCrf, min_score: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Return the original rows whose dominant language scores at least ``min_score``.

    Null texts and texts without letters are dropped. A model without languages keeps all others.
    """
    nested_df = docs.select(struct("*").alias("row"))
    predictions_df = identify_languages(nested_df, model, f"row.{text_column}")
    meets_min_score = col("score") >= (min_score if model.labels else 0)
    return predictions_df.where(meets_min_score & (col("n_words") > 0)).select("row.*")


def _extract_words(texts: pa.Array) -> Pieces:
    """Split texts into lowercase words, keeping only letters and combining marks."""
    tokens = Pieces.words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+", ""
    )
    encoded = normalized.dictionary_encode()
    is_word = to_numpy(pc.match_substring_regex(normalized, _LETTER))[tokens.index]
    index = to_numpy(encoded.indices)[tokens.index[is_word]]
    return Pieces(encoded.dictionary, index, offsets(is_word)[tokens.bounds])


def _build_mixed_language_sequences(
    words: Pieces, targets: np.ndarray
) -> tuple[Pieces, np.ndarray]:
    """Split words into random runs and shuffle the runs into mixed-language sequences."""
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(len(targets)) < 1 / _WORDS_PER_RUN)
    order = np.argsort(rng.permutation(len(targets) + 1)[run_ids], kind="stable")
    bounds = np.append(np.arange(0, len(targets), _WORDS_PER_CHAIN), len(targets))
    return Pieces(words.distinct, words.index[order], bounds), targets[order]


def _predict_languages(model: WordCrf, texts: pa.Array) -> tuple:
    words = _extract_words(texts)
    n_words = np.diff(words.bounds)
    if not (model.labels and len(words.index)):
        return (
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            n_words,
            [[]] * len(texts),
        )
    labels = pa.array(model.labels)
    marginals = model.marginals(words)
    scores = np.zeros((len(texts), len(labels)))
    text_starts = words.bounds[:-1][n_words > 0]
    scores[n_words > 0] = (
        np.add.reduceat(marginals, text_starts) / n_words[n_words > 0, None]
    )
    predictions = pc.if_else(
        n_words > 0, labels.take(scores.argmax(axis=1)), UNDETERMINED
    )

    word_labels = marginals.argmax(axis=1)
    segment_starts = np.union1d(text_starts, np.flatnonzero(np.diff(word_labels)) + 1)
    segments_per_text = np.diff(np.searchsorted(segment_starts, words.bounds))
    segments = {
        "lang": labels.take(word_labels[segment_starts]),
        "first_word": segment_starts - np.repeat(words.bounds[:-1], segments_per_text),
        "n_words": np.diff(segment_starts, append=len(word_labels)),
    }
    segments = to_lists(pa.record_batch(segments).to_struct_array(), segments_per_text)
    return predictions, scores.max(axis=1).clip(0, 1), n_words, segments
