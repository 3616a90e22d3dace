"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes the Spark session, the current documents and the input directory. Its output is
written as Parquet to the cluster's shared checkpoint directory and read back by the next stage,
so losing an executor recomputes at most part of one stage. After each write, the stage's
intermediate tables and the previous output are released, limiting storage to what one stage needs.

Every stage processes the full text and handles empty input, nulls in any column and duplicate rows.
All but the last preserve their input columns, including extra columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablepulse.llm import jobs
from tablepulse.llm.boilerplate import remove_boilerplate_and_drop_blank
from tablepulse.llm.language import fit_language_model, filter_by_language_score
from tablepulse.llm.near_duplicates import drop_near_duplicates
from tablepulse.llm.secret_scan import redact_secrets
from tablepulse.session import force_skew_join_optimization
from tablepulse.sources.scratch import materialize_and_clean_up, release


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or are not at least 50% in one known language.

    The language model is fitted on rows with a ``lang`` label and applied to all rows.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines found in ten or more sources and drop documents left blank.

    Texts that were already null or blank are kept. Null sources do not count toward the threshold.
    """
    return _with_char_count(remove_boilerplate_and_drop_blank(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Near duplicates have a Jaccard similarity of at least 0.8 on five-word shingles. Duplicate rows
    are reduced to one. Null texts and texts without words are not grouped and are kept.
    """
    force_skew_join_optimization(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``[REDACTED]``, preserving all rows and all other text."""
    return _with_char_count(redact_secrets(docs, jobs.build_secret_scanner(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per document segment.

    A null or empty text contributes only the end-of-document token.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = raw_docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_clean_up(stage, spark, docs, sf_dir)
        if previous_docs is not raw_docs:
            release(previous_docs)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
