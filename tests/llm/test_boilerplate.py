"""Tests for cross-site boilerplate removal against a Python reference implementation."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import concat_ws, explode, lit, sequence

from tablepulse.llm.boilerplate import (
    remove_boilerplate,
    find_boilerplate_lines,
    remove_boilerplate_and_drop_blank,
)
from tests.llm.corpus import make_documents, edge_case_rows
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    configured,
    collect_sorted,
)


def reference_remove_boilerplate(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\r")].add(site)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites - {None}) >= min_sites
    }
    for doc_id, text, _, _ in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if line.strip(" \t\r") not in boilerplate
        ]
        yield doc_id, text and "\n".join(content_lines), len(lines) - len(content_lines)


@pytest.mark.parametrize("min_sites", [1, 3, 6])
def test_removes_only_lines_meeting_min_sites(spark, min_sites):
    rng = Random(1)
    lines = [f"line {n}" for n in range(60)] + ["Menu", " Menu\r", "menu", "", "  "] * 4
    sites = ["hot"] * 6 + ["", None, *"abcdefg"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(9))), None, rng.choice(sites))
        for n in range(100)
    ]
    rows += [(*row, None, "hot") for row in edge_case_rows()]
    with configured(spark, FORCE_SHUFFLE_CONF):
        cleaned_df = remove_boilerplate(make_documents(spark, rows), min_sites)
        actual = cleaned_df.select("doc_id", "text", "n_removed").collect()
    assert_same_rows(actual, reference_remove_boilerplate(rows, min_sites))


def test_keeps_line_repeated_within_single_site(spark):
    docs = make_documents(
        spark, [(n, "Our slogan\nbody", None, "one") for n in range(50)]
    )
    assert collect_sorted(
        remove_boilerplate(docs, 2).select("n_removed").distinct(), "n_removed"
    ) == [(0,)]


def test_uses_exact_counts_near_threshold(spark):
    # With 256 registers the estimation error is about 6%, far larger than the gaps between counts.
    site_counts = [10, *range(480, 521), 3000]
    lines_df = spark.createDataFrame([(n,) for n in site_counts], "line int").select(
        "line", explode(sequence(lit(1), "line")).alias("number")
    )
    lines_df = lines_df.withColumn("site", concat_ws("-", "line", "number"))
    actual = collect_sorted(
        find_boilerplate_lines(lines_df, min_sites=500, sketch_bits=8), "line"
    )
    assert actual == [(n,) for n in site_counts if n >= 500]


def test_handles_document_with_many_boilerplate_lines(spark):
    docs = make_documents(
        spark, [(1, "ad\nown\n" * 100_000, None, "a"), (2, "ad", None, "b")]
    )
    actual = collect_sorted(remove_boilerplate(docs, 2), "doc_id", "text", "n_removed")
    assert actual == [(1, "own\n" * 100_000, 100_000), (2, "", 1)]


def test_drops_boilerplate_only_documents_and_preserves_columns(spark):
    rows = [(1, "ad\n \n", "en", "a"), (2, "ad\nown", None, "b"), (3, None), (4, " ")]
    docs = make_documents(spark, rows)
    cleaned_df = remove_boilerplate_and_drop_blank(docs, 2)
    assert cleaned_df.columns == docs.columns
    assert collect_sorted(cleaned_df, "doc_id", "text", "row") == [
        (doc_id, text, "extra") for doc_id, text in [(2, "own"), (3, None), (4, " ")]
    ]


def test_handles_empty_input(spark):
    assert remove_boilerplate(make_documents(spark, [])).isEmpty()


def test_plan_has_no_python_udfs(spark, capsys):
    remove_boilerplate(make_documents(spark, [(1, "a")])).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "InArrow" not in plan
