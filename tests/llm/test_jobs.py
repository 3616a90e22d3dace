"""Tests for the LLM jobs on sample data against SQL, reference tokenizers and brute force."""

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from tablepulse.definitions import get_definition
from tablepulse.llm import jobs
from tablepulse.llm.byte_bpe import ByteBpe
from tests.llm.corpus import tokenizer_path
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted

JOBS_WITH_SQL_DEFINITIONS = [
    jobs.lines_without_boilerplate,
    jobs.nearest_sign_codes,
    jobs.near_duplicate_documents,
    jobs.archived_pages,
]


@pytest.fixture(scope="module")
def docs(medium_dir):
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def word_ids(docs):
    reference = tokenizers.Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))
    return {
        n: reference.encode(doc["text"], add_special_tokens=False).ids
        for n, doc in docs.items()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITIONS, ids=lambda job: job.__name__)
def test_job_matches_sql_definition(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), medium_dir, get_definition(job.__name__))


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, large_dir):
    embeddings = pq.read_table(f"{large_dir}/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    expected = {
        (query_id, neighbor_id)
        for query_id, vector in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbor_id in ids[
            np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:11]
        ]
    }
    actual = collect_sorted(
        jobs.nearest_embeddings(spark, large_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_language_accuracy_on_held_out_documents(spark, medium_dir, docs):
    rows = jobs.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_packed_chunk_checksums_match_token_ids(spark, medium_dir, word_ids):
    chunks = jobs.packed_sequences(spark, medium_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(ids) + 1 for ids in word_ids.values()
    )
    for chunk in chunks:
        ids = np.array([*word_ids[chunk.doc_id], 1], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )


def test_token_counts_match_reference_tokenizer(spark, medium_dir, docs, word_ids):
    expected = [
        (n, len(docs[n]["text"].encode()), len(ids), len(ids) > 2048)
        for n, ids in word_ids.items()
    ]
    assert_same_rows(jobs.document_token_counts(spark, medium_dir).collect(), expected)


def test_round_trip_digests_match_token_ids_and_text(spark, medium_dir, docs):
    codec = ByteBpe.load(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    texts = [doc["text"] for doc in docs.values()]
    expected = [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for n, text, ids in zip(docs, texts, codec.encode(pa.array(texts)).to_pylist())
    ]
    assert_same_rows(jobs.byte_bpe_round_trip(spark, medium_dir).collect(), expected)


def test_reports_all_secrets_matching_known_patterns(spark, medium_dir, docs):
    assignment_prefix = (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    )
    rules = [
        ("assign", assignment_prefix + "([A-Za-z0-9+/_.=-]+)", 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    rows = jobs.secret_findings(spark, medium_dir).collect()
    assert len(rows) == len(docs) and any(row.n_assign for row in rows)
    for row in rows:
        spans = [
            (kind, *match.span())
            for kind, pattern, min_length in rules
            for match in re.finditer(pattern, docs[row.doc_id]["text"], re.ASCII)
            if len(match[1]) >= min_length
        ]
        expected = [
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in rules
        )
        assert row.base_sha256 == sha256(",".join(expected))
        assert set(expected) <= set(row.spans.split(","))
