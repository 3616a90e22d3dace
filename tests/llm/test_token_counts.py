"""Tests for cached token counts against the reference tokenizer libraries."""

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablepulse.llm.token_counts import count_tokens
from tablepulse.llm.tokenizer import Tokenizer
from tablepulse.sources.store import StoredTable
from tests.llm.corpus import make_documents, edge_case_rows, tokenizer_path
from tests.support import assert_same_rows, collect_sorted

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def reference_encoder(name):
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=str(tokenizer_path(name))
        ).encode
    reference = tokenizers.Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: reference.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word():
    return Tokenizer.load(tokenizer_path(WORDS), by_word=True)


@pytest.fixture(scope="module")
def encode_whole():
    return reference_encoder(WORDS)


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_edge_case_counts_match_reference_tokenizer(spark, folder, name):
    rows = [
        row for row in edge_case_rows() if name == WORDS or len(row[1] or "") < 10**5
    ]
    tokenizer = Tokenizer.load(tokenizer_path(name), name == WORDS)
    encode = reference_encoder(name)
    counts_df = count_tokens(
        make_documents(spark, rows), tokenizer, StoredTable(folder)
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    ]
    assert_same_rows(counts_df.collect(), expected)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aΣ '\n\x01́s1."), min_size=1))
def test_by_word_encoding_matches_full_text_encoding(by_word, encode_whole, texts):
    assert by_word.encode(pa.array(texts)).to_pylist() == list(map(encode_whole, texts))


def test_by_word_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        Tokenizer.load(tokenizer_path(BYTES), by_word=True)


def test_encodes_and_appends_only_distinct_cache_misses(spark, folder, by_word):
    cache = StoredTable(folder)
    count_tokens(
        make_documents(spark, [(1, "a b"), (2, "a b"), (3, " a\n\tb ")]), by_word, cache
    )
    assert collect_sorted(cache.read(), "n_tokens") == [(2,)]

    # Use a sentinel count that no tokenizer would produce to verify the cache hit.
    cache.overwrite(cache.read().withColumn("n_tokens", lit(99).cast("bigint")))
    docs = make_documents(spark, [(4, "a  b"), (5, "c")])
    assert collect_sorted(count_tokens(docs, by_word, cache), "doc_id", "n_tokens") == [
        (4, 99),
        (5, 1),
    ]
    assert collect_sorted(cache.read(), "n_tokens") == [(1,), (99,)]

    byte_tokenizer = Tokenizer.load(tokenizer_path(BYTES))
    assert collect_sorted(
        count_tokens(docs, byte_tokenizer, cache), "doc_id", "n_tokens"
    ) == [(4, 3), (5, 1)]


def test_empty_input_does_not_create_cache(spark, folder, by_word):
    assert count_tokens(
        make_documents(spark, []), by_word, StoredTable(folder)
    ).isEmpty()
    assert not StoredTable(folder).exists()
