"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th he in er an ing tion ed ly wh sh".split(),
    "de": "sch ung ver ge keit lich ü ä ß ch ein".split(),
    "el": "κα το νε λι ος πο ρα μη".split(),
}

# Covers null, empty and blank text, unusual whitespace, non-Latin scripts and special-token syntax.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "It's 1,024 km -- we'll see!!  \n\n  Done ",
    "ÉCOLE école école İstanbul ΟΔΟΣ ǅ ﬁn ́x",
    "日本語のテキスト、そして絵文字 👩‍👩‍👧 🎉",
    "a\x00b \x01 \x1c\x1f\x85\xa0 　​﻿ end",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> </s>",
    "z" * 3000 + " " * 700 + "=" * 500,
]

# Names that collide with the operators' output or intermediate columns, or that need quoting.
CLASHING_NAMES = """
    key row line site cuts removed n_removed size digest node label leader kept ids tokens end start
    length offset score lang_pred spans redacted content count id vector code partition rank
    distance payload original decoded N_TOKENS draw word a.b
""".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(data).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows and add the clashing columns."""
    return with_clashing_columns(table(spark, DOCUMENT_SCHEMA, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in CLASHING_NAMES that is not already present."""
    extra_columns = (
        lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_columns)


def words(rng: Random, count: int, language: str = "en") -> list[str]:
    """Generate random words from the given language's syllables."""
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: Random, count: int, language: str = "en") -> str:
    """Generate a line of `count` random words."""
    return " ".join(words(rng, count, language))


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) edge cases, plus a multi-MB text, duplicate rows/IDs and a null ID."""
    long_text = " ".join([random_text(Random(0), 5000)] * 160)
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text, "twice the same row"]))
    return [*rows, rows[-1], (rows[-1][0], "the same id again"), (None, "no id")]


def tokenizer_path(name: str) -> Path:
    """Return the path to a tokenizer file in TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], name)
