"""Remove boilerplate lines shared across sites, such as menus, cookie notices and license footers.

Boilerplate is detected by distinct site count rather than total frequency, so a line repeated on
only one site is kept. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    md5,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from tablepulse.llm.documents import row_key
from tablepulse.sources.scratch import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6
_TRIM_CHARS = " \t\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites and add ``n_removed``, keeping all rows.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Blank lines are kept. Null text stays null, and boilerplate-only text becomes empty.
    Rows with a null site are cleaned but don't contribute to site counts. Rows with null or
    duplicate ids are cleaned independently. Long texts are never truncated.
    """
    cleaned = _clean_documents(docs, min_sites, id_column, text_column, site_column)
    return cleaned.select(
        inline(array(col("row").withField("n_removed", col("removed"))))
    )


def remove_boilerplate_and_drop_blank(
    docs: DataFrame,
    min_sites: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Like :func:`remove_boilerplate`, but omit ``n_removed`` and drop rows that become blank."""
    cleaned = _clean_documents(docs, min_sites, id_column, text_column, site_column)
    has_content = btrim(col("row")[text_column], lit(_TRIM_CHARS + "\n")) != ""
    return cleaned.where((col("removed") == 0) | has_content).select("row.*")


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct ``site`` values.

    Each task builds one HyperLogLog sketch of ``2 ** sketch_bits`` registers per line, and the
    final aggregation merges them, so even a hot key shuffles only one sketch per task. Exact
    counts are computed only for lines whose estimate is within the error margin of the threshold.
    """
    margin = max(1.0, min_sites * _SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2))
    estimates = materialize(
        lines.groupBy("line")
        .agg(
            hll_sketch_estimate(hll_sketch_agg(_site_label(), sketch_bits)).alias(
                "sites"
            )
        )
        .where(col("sites") >= min_sites - margin)
    )
    exceeds_margin = col("sites") > min_sites + margin
    exact_counts = (
        lines.join(estimates.where(~exceeds_margin), "line", "left_semi")
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .where(col("sites") >= min_sites)
    )
    return materialize(
        estimates.where(exceeds_margin).unionByName(exact_counts).select("line")
    )


def _clean_documents(
    docs: DataFrame, min_sites: int, id_column: str, text_column: str, site_column: str
) -> DataFrame:
    """Return each cleaned document as a ``row`` struct with its ``removed`` line count."""
    join_key = row_key(id_column, text_column)
    site, text = (col(name).cast("string") for name in (site_column, text_column))
    # Compute the join key before posexplode to avoid rehashing the text for every line.
    lines = (
        docs.select(join_key, site.alias("site"), text.alias("text"))
        .select(
            "key", "site", posexplode(split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(_TRIM_CHARS)))
    )
    lines = materialize(
        lines.where("line != ''").withColumn("line", unhex(md5("line")))
    )
    drop_positions = materialize(
        lines.join(find_boilerplate_lines(lines, min_sites), "line", "left_semi")
        .groupBy("key")
        .agg(sort_array(collect_set("position")).alias("cuts"))
    )
    joined = docs.select(join_key, struct("*").alias("row")).join(
        drop_positions, "key", "left"
    )
    raw_text = col("row")[text_column].cast("string")
    clean_text = when(col("cuts").isNull(), raw_text).otherwise(
        _remove_lines(raw_text, "cuts")
    )
    removed_count = coalesce(array_size("cuts"), lit(0)).cast("bigint").alias("removed")
    row = col("row").withField(text_column, clean_text).alias("row")
    # Wrap in a generator so the text is rebuilt only once, even if a downstream filter uses it.
    return joined.select(inline(array(struct(row, removed_count))))


def _site_label() -> Column:
    # HLL sketches ignore empty strings, so add a prefix to make an empty site name count.
    return concat(lit("@"), "site")


def _remove_lines(text: Column, positions: str) -> Column:
    lines = split(text, "\n")
    # Expand the sorted positions into a per-line boolean mask to keep runtime linear on long texts.
    gaps = zip_with(
        positions, array_prepend(positions, -1), lambda pos, prev: pos - prev - 1
    )
    drop_mask = flatten(
        transform(
            array_compact(gaps),
            lambda gap: array_append(array_repeat(lit(False), gap), True),
        )
    )
    masked_lines = zip_with(
        lines, drop_mask, lambda line, drop: when(~drop.eqNullSafe(True), line)
    )
    return array_join(masked_lines, "\n")
