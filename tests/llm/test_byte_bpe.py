"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import unicodedata
from itertools import product
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablepulse.llm import byte_bpe
from tablepulse.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tests.llm.corpus import make_documents, edge_case_rows, table, tokenizer_path
from tests.support import assert_same_rows, collect_sorted

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.load(tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, tokenizer_path(RANKS_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_cases_match_tiktoken_and_round_trip(spark, codec, library):
    rows = edge_case_rows()
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(make_documents(spark, rows), codec), codec
    )
    actual = decoded_df.select("doc_id", "decoded", "ids", "key").toArrow().to_pylist()
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(
        [row.values() for row in actual],
        [
            (doc_id, text.encode(), library.encode_ordinary(text), "extra")
            for doc_id, text in texts
        ],
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("ab '\n1s")
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, library, texts):
    texts = ["", *texts]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_splitting_matches_tiktoken_for_assigned_code_points(codec, library):
    excluded = ("Cs", "Cn", "Co")
    characters = (
        c for c in map(chr, range(0x20000)) if unicodedata.category(c) not in excluded
    )
    text = "".join(f"a{character}1 {character}." for character in characters)
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode_ordinary(text)]


def test_splitting_matches_tiktoken_for_consecutive_and_trailing_whitespace():
    # Every byte merges with a following space, so an incorrect split changes the token IDs.
    ranks = BYTE_RANKS | {
        byte + b" ": 256 + value for byte, value in BYTE_RANKS.items()
    }
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    whitespace = [
        character for character in map(chr, range(0x3001)) if character.isspace()
    ]
    texts = [
        "".join(parts)
        for char in whitespace
        for parts in product([" ", char, "'s"], repeat=5)
    ]
    encoded = ByteBpe(ranks).encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, encoded)
        if ids != reference.encode_ordinary(text)
    ] == []


def test_word_cache_is_not_shared_between_vocabularies():
    for rank in (256, 257):
        assert ByteBpe(BYTE_RANKS | {b"aa": rank}).encode(
            pa.array(["aa"])
        ).to_pylist() == [[rank]]


def test_custom_pattern_allows_merges_across_spaces():
    codec = ByteBpe(BYTE_RANKS | {b"a ": 256}, pattern=".+")
    assert codec.encode(pa.array(["a b"])).to_pylist() == [[256, 98]]


def test_rank_ties_merge_leftmost_and_exact_matches_skip_merging():
    codec = ByteBpe(BYTE_RANKS | {b"aa": 256, b"xyz": 257})
    encoded = codec.encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist()
    assert encoded == [[256, 97], [257], list(b"xyzx")]


def test_long_pieces_match_tiktoken_with_shuffled_ranks():
    rng = Random(16)
    for _ in range(40):
        tokens = [
            bytes(token)
            for size in range(2, 6)
            for token in product(b"ab", repeat=size)
        ]
        ranks = BYTE_RANKS | {
            token: rank for rank, token in enumerate(rng.sample(tokens, 40), 256)
        }
        reference = tiktoken.Encoding(
            "", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        texts = [
            "a" * 700,
            *("".join(rng.choices("aab", k=size)) for size in (40, 600, 900)),
        ]
        encoded = ByteBpe(ranks).encode(pa.array(texts)).to_pylist()
        assert encoded == list(map(reference.encode_ordinary, texts))


def test_multi_megabyte_piece_round_trips(codec):
    texts = pa.array(["a" * 2_000_001, "thing" * 400_000])
    assert codec.decode(codec.encode(texts)) == texts.cast(pa.binary())


def test_decode_skips_null_ids_and_raises_on_unknown_ids(spark):
    df = table(
        spark, "n int, ids array<int>", [(1, None), (2, []), (3, [104, None, 195])]
    )
    decoded = collect_sorted(byte_bpe.decode(df, ByteBpe(BYTE_RANKS)), "n", "decoded")
    assert decoded == [(1, b""), (2, b""), (3, b"h\xc3")]
    with pytest.raises(IndexError):
        ByteBpe(BYTE_RANKS).decode(pa.array([[256]]))


def test_handles_empty_input(spark, codec):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_documents(spark, []), codec), codec
        ).collect()
        == []
    )
