"""Query performance model: daily load per login, client and resource group."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, percentile_approx

from tablepulse.functions.general import named, total
from tablepulse.functions.labels import client_source, normalized_login, resource_group
from tablepulse.functions.measures import has_state, queue_counters
from tablepulse.functions.times import day_of
from tablepulse.models import log
from tablepulse.models.columns import QUERY_PERFORMANCE
from tablepulse.models.identity import Identities
from tablepulse.operators.merge import conform_to_schema, sync_columns, upsert
from tablepulse.settings import Settings
from tablepulse.sources.scratch import materialize
from tablepulse.sources.store import StoredTable

KEY = ["date", "user_email", "source", "resource_group_id"]

# Maps each metric column suffix to its source column in the query log.
_SOURCE_COLUMNS = {
    "wall_ms": "wall_time_ms",
    "cpu_ms": "cpu_time_ms",
    "queued_ms": "queued_time_ms",
    "bytes_scanned": "total_bytes",
    "output_bytes": "output_bytes",
    "rows_scanned": "total_rows",
    "mem_bytes": "peak_user_memory_bytes",
    "task_mem_bytes": "peak_task_total_memory",
    "splits": "completed_splits",
}
_SUM_COLUMNS = [
    "wall_ms",
    "cpu_ms",
    "queued_ms",
    "bytes_scanned",
    "output_bytes",
    "rows_scanned",
    "splits",
]
_MAX_COLUMNS = ["wall_ms", "mem_bytes", "task_mem_bytes", "queued_ms", "splits"]
_PERCENTILES = {"wall_ms": (50, 95, 99), "mem_bytes": (50, 95, 99), "queued_ms": (95,)}

NEEDS = {
    "completed_queries": [
        *log.NEEDS["completed_queries"],
        "resource_group_id",
        *_SOURCE_COLUMNS.values(),
    ]
}


def window(stored: StoredTable | None, settings: Settings) -> log.QueryWindow:
    """Return the query window to read.

    Percentiles are not additive, so incremental runs recompute recent days.
    """
    if stored is None:
        return log.backfill_window(settings)
    start = settings.days_ago(settings.performance_window_days)
    if settings.replace_whole_days:
        start = datetime.combine(start.date(), time())
    return log.QueryWindow(start, settings.run_time)


def key_expressions() -> list[Column]:
    """Return the expressions that derive the model's key from a query."""
    return [
        day_of().alias("date"),
        normalized_login(),
        client_source(),
        resource_group(),
    ]


def metric_aggregates() -> dict[str, Column]:
    """Return all of the model's aggregates except the distinct query count.

    Percentiles of the same column share a mergeable sketch of bounded size, accurate to a
    hundredth of a percentile, so a skewed login is partially aggregated before the shuffle.
    """
    percentiles = {}
    for name, percents in _PERCENTILES.items():
        quantiles = percentile_approx(
            _SOURCE_COLUMNS[name], [percent / 100 for percent in percents]
        )
        percentiles |= {
            f"p{percent}_{name}": quantiles[i] for i, percent in enumerate(percents)
        }
    return {
        "successful_count": count_if(has_state("FINISHED")),
        "failed_count": count_if(has_state("FAILED")),
        **{f"sum_{name}": total(_SOURCE_COLUMNS[name]) for name in _SUM_COLUMNS},
        **{f"max_{name}": F.max(_SOURCE_COLUMNS[name]) for name in _MAX_COLUMNS},
        **percentiles,
        **queue_counters(),
        "first_seen_ts": F.min("create_time"),
        "last_seen_ts": F.max("create_time"),
    }


def build(queries: DataFrame, identities: Identities) -> DataFrame:
    """Build the query performance rows for the given queries."""
    grouped = queries.where(col("usr").isNotNull()).groupBy(*key_expressions())
    # Compute the distinct count separately, or Spark would build the percentile sketches once per
    # query. The two aggregates are co-partitioned, so joining them needs no extra shuffle.
    query_counts = grouped.agg(count_distinct("query_id").alias("query_count"))
    daily_metrics = grouped.agg(*named(metric_aggregates())).join(query_counts, KEY)
    return conform_to_schema(identities.enrich(daily_metrics), QUERY_PERFORMANCE)


def merge_recomputed(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Upsert the recomputed rows into the stored rows for the same days."""
    merged = upsert(
        sync_columns(stored, QUERY_PERFORMANCE), materialize(recomputed), KEY
    )
    return conform_to_schema(merged, QUERY_PERFORMANCE)
