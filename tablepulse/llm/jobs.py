"""Jobs that run each operator on a full table in a data directory with production settings."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    sha2,
    transform,
)

from tablepulse.llm import byte_bpe, hamming, language, secret_scan, warc
from tablepulse.llm.boilerplate import remove_boilerplate
from tablepulse.llm.learned_index import LearnedIndex
from tablepulse.llm.minhash import MinHash
from tablepulse.llm.near_duplicates import find_near_duplicate_groups
from tablepulse.llm.packing import pack
from tablepulse.llm.token_counts import count_tokens, open_token_cache
from tablepulse.llm.tokenizer import Tokenizer
from tablepulse.session import force_skew_join_optimization
from tablepulse.settings import DEFAULTS
from tablepulse.sources.files import Location
from tablepulse.sources.scratch import new_scratch_folder

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 1
NEAR_DUPLICATES = MinHash(threshold=0.85)


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from every document."""
    cleaned_df = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "n_removed", "text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of every 100th vector, tuning probes to the recall target."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % 100 == 0)
    index = LearnedIndex.build(embeddings)
    return index.search(queries, index.probes_for(queries))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its checksum."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact ten nearest neighbors of every 50th vector by sign code Hamming distance."""
    codes_df = hamming.compute_sign_codes(read_table(spark, data_dir, "embeddings"))
    return hamming.find_nearest_codes(codes_df, codes_df.where(col("vec_id") % 50 == 0))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    codec = byte_bpe.ByteBpe.load(_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded_df = byte_bpe.encode(read_table(spark, data_dir, "documents"), codec)
    return byte_bpe.decode(encoded_df, codec).select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATES
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secret counts, a digest of known-pattern matches and all spans for each document."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = secret_scan.find_secrets(docs, build_secret_scanner(docs))

    def count_spans(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return array_size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    known_spans = F.filter("spans", lambda span: span["kind"] != secret_scan.NOVEL)
    return scanned_df.select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.NOVEL),
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    captured_at: datetime = DEFAULTS.run_time,
) -> DataFrame:
    """Write all pages to WARC files (in a scratch folder by default) and read the records back."""
    folder = Location(spark, archive_dir) if archive_dir else new_scratch_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder, captured_at)
    records = warc.read_archives(folder, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of them from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit_language_model(docs.where(~is_held_out))
    return language.identify_languages(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "n_words",
        "segments",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. Runs that share a ``cache_dir`` reuse cached counts."""
    cache = open_token_cache(
        Location(spark, cache_dir) if cache_dir else new_scratch_folder(spark)
    )
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), _load_word_tokenizer(), cache
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return force_skew_join_optimization(spark).read.parquet(
        f"{data_dir}/{name}.parquet"
    )


def build_secret_scanner(docs: DataFrame) -> secret_scan.SecretScanner:
    """Build a secret scanner using identifiers learned from ``docs``."""
    return secret_scan.SecretScanner(secret_scan.learn_identifiers(docs))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning chunks with token ids and a checksum."""
    return pack(docs, _load_word_tokenizer(), END_OF_DOCUMENT, CONTEXT_TOKENS).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def _load_word_tokenizer() -> Tokenizer:
    return Tokenizer.load(_vocabulary_path("word_bpe_49k.json"), by_word=True)


def _vocabulary_path(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)
