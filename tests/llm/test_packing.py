"""Tests for Hilbert-ordered sequence packing, verified by reassembling the documents."""

from collections import defaultdict
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
import tokenizers

from tablepulse.llm.hilbert import hilbert_keys
from tablepulse.llm.packing import assemble_sequences, pack
from tablepulse.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    edge_case_rows,
    random_text,
    tokenizer_path,
)
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    configured,
    collect_sorted,
)

TOKENIZER_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(tokenizer_path(TOKENIZER_FILE), by_word=True)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_edge_case_rows_pack_contiguously_and_round_trip(spark, tokenizer):
    rows = edge_case_rows()
    chunks_df = pack(
        make_documents(spark, rows), tokenizer, end_id=1, sequence_length=1000
    )
    position, reassembled = 0, []
    for chunk in sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    ):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 1000)
        assert (
            0 < chunk.length == len(unpack_token_ids(chunk.ids)) <= 1000 - chunk.offset
        )
        if chunk.start == 0:
            reassembled.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(reassembled[-1][2])
        reassembled[-1][2].extend(unpack_token_ids(chunk.ids))
        position += chunk.length
    reference = tokenizers.Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE)))
    expected_ids = (
        reference.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    )
    assert_same_rows(
        reassembled, [(row[0], len(ids), ids) for row, ids in zip(rows, expected_ids)]
    )


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, tokenizer):
    rng, topics = Random(2), list(SYLLABLES) * 60
    docs = make_documents(
        spark, [(n, random_text(rng, 200, topic)) for n, topic in enumerate(topics)]
    )
    layout_columns = ["sequence_id", "offset", "doc_id", "start"]
    layout = collect_sorted(pack(docs, tokenizer, 1), *layout_columns)
    topic_order = [topics[doc_id] for *_, doc_id, start in layout if start == 0]
    assert (
        sum(prev != curr for prev, curr in pairwise(topic_order))
        < len(topic_order) / 10
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert (
            collect_sorted(pack(docs.repartition(7), tokenizer, 1), *layout_columns)
            == layout
        )


@pytest.mark.parametrize("end_id", [1, 70_000])
@pytest.mark.parametrize("count, last", [(11, [0] * 5), (12, [])])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, tokenizer, end_id, count, last
):
    chunks_df = pack(
        make_documents(spark, [(n, "") for n in range(count)]), tokenizer, end_id, 8
    )
    sequences = defaultdict(list)
    for row in assemble_sequences(chunks_df, pad_id=0, sequence_length=8).collect():
        assert row.offsets == list(range(row.length))
        sequences[row.sequence_id] = unpack_token_ids(row.ids)
    assert sequences == {0: [end_id] * 8, 1: [end_id] * (count - 8) + last}


def test_handles_empty_input(spark, tokenizer):
    assert pack(make_documents(spark, []), tokenizer, 1).collect() == []
