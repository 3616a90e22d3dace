"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise each stage."""

from random import Random

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from tablepulse.sources.scratch import materialize
from tests.llm.corpus import make_documents, edge_case_rows, random_text, tokenizer_path
from tests.support import assert_same_rows, collect_sorted


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path, scratch_tables):
    rng = Random(15)
    clean_texts = {n: random_text(rng, 80, ["en", "de"][n % 2]) for n in range(24)}
    texts = {n: f"{text}\nAll rights reserved" for n, text in clean_texts.items()}
    texts |= {
        30: "1 2 3",
        31: "All rights reserved",
        32: clean_texts[2],
        34: f"{clean_texts[4]} thing",
    }
    # Fake credential to exercise redaction.
    texts[6] = f"{clean_texts[6]} password=hunter2hunter2"
    rows = [
        (n, text, ["en", "de"][n % 2], f"site{n % 12}") for n, text in texts.items()
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    reference = tokenizers.Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))
    clean_texts[6] += " password=[REDACTED]"
    assert ids_by_doc == {
        n: reference.encode(text).ids + [1] for n, text in clean_texts.items()
    }
    assert len(scratch_tables()) == 1
    assert spark.read.parquet(str(tmp_path / "documents.parquet")).count() == len(rows)


def test_drops_near_duplicates_at_80_percent_similarity(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    deduplicated_df = corpus_pipeline.keep_one_per_group(
        spark, make_documents(spark, enumerate(texts)), ""
    )
    assert collect_sorted(deduplicated_df, "doc_id") == [(0,), (2,), (3,)]


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], edge_case_rows()], ids=["none", "null", "odd"]
)
def test_stages_preserve_input_schema(spark, rows):
    docs = input_df = make_documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
    expected = {
        (n, text, len(text)) for n, text in rows if any(map(str.isalpha, text or ""))
    }
    assert_same_rows(docs.select("doc_id", "text", "n_chars").collect(), expected)
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert chunks_df.where("start = 0").count() == len(expected)
