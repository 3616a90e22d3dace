"""Table usage model: how much and how recently each table is used, and whether it exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    lower,
    struct,
    when,
)

from tablepulse.functions.measures import idle_days, usage_status
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.models import inventory
from tablepulse.models.columns import TABLE_USAGE
from tablepulse.models.log import (
    QueryWindow,
    activity_aggregates,
    backfill_window,
    recent_window,
)
from tablepulse.operators.joins import lookup_join_ignore_case
from tablepulse.operators.merge import conform_to_schema, sync_columns
from tablepulse.settings import Settings
from tablepulse.sources.inputs import Sources
from tablepulse.sources.store import StoredTable

_TOTAL_COLUMNS = [
    "total_query_count",
    "unique_users",
    "write_count",
    "read_count",
    "total_bytes_scanned",
    "total_rows_scanned",
]
_METRIC_COLUMNS = ["first_accessed", "last_accessed", *_TOTAL_COLUMNS]


def window(stored: StoredTable | None, settings: Settings) -> QueryWindow:
    """Return the query window to read: the full lookback on the first run, then recent days."""
    if stored is None:
        return backfill_window(settings)
    return recent_window(settings, settings.usage_window_days)


def aggregate_usage(activity: DataFrame, fold_login_case: bool = False) -> DataFrame:
    """Aggregate access dates, counts and sums per table. ``activity`` must include ``usr``."""
    user = lower("usr") if fold_login_case else col("usr")
    unique_users = count_distinct(user).alias("unique_users")
    return select_totals(
        activity.groupBy(*TABLE_KEY_COLUMNS).agg(*activity_aggregates(), unique_users)
    )


def select_totals(usage: DataFrame) -> DataFrame:
    """Select each table's activity metrics and ``unique_users`` using the model's column names."""
    renames = {
        name: f"total_{name}"
        for name in ("query_count", "bytes_scanned", "rows_scanned")
    }
    return usage.withColumnsRenamed(renames).select(
        *TABLE_KEY_COLUMNS, *_METRIC_COLUMNS
    )


def build(
    activity: DataFrame,
    sources: Sources,
    settings: Settings,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Build the full table usage model from ``activity`` and any stored rows.

    Tables already stored keep their initial counts, so overlapping windows do not double count;
    see :mod:`tablepulse.models.running_totals` for cumulative counts. Every table, used or not,
    has its idle days recomputed and is checked against the inventory for the run date.
    """
    usage = aggregate_usage(activity, settings.fold_login_case)
    if stored is None:
        usage = usage.withColumn("removed_at", lit(None).cast("date"))
    else:
        usage = _merge_with_stored(sync_columns(stored, TABLE_USAGE), usage)
    return conform_to_schema(
        _with_status_and_ownership(usage, sources, settings), TABLE_USAGE
    )


def _merge_with_stored(stored: DataFrame, batch: DataFrame) -> DataFrame:
    old = stored.select(
        *TABLE_KEY_COLUMNS, struct(*_METRIC_COLUMNS).alias("old"), "removed_at"
    )
    new = batch.select(*TABLE_KEY_COLUMNS, struct(*_METRIC_COLUMNS).alias("new"))
    return old.join(new, TABLE_KEY_COLUMNS, "full").select(
        *TABLE_KEY_COLUMNS,
        least("old.first_accessed", "new.first_accessed").alias("first_accessed"),
        greatest("old.last_accessed", "new.last_accessed").alias("last_accessed"),
        *(
            coalesce(f"old.{name}", f"new.{name}").alias(name)
            for name in _TOTAL_COLUMNS
        ),
        "removed_at",
    )


def _with_status_and_ownership(
    usage: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    run_date = settings.run_date
    listed_tables = inventory.get_tables_listed_on(sources["existing_tables"], run_date)
    usage = lookup_join_ignore_case(
        usage, listed_tables.withColumn("listed", lit(True)), TABLE_KEY_COLUMNS
    )
    dbt_models = sources.table("dbt_models", inventory.NEEDS["dbt_models"])
    usage = lookup_join_ignore_case(
        usage, inventory.get_latest_models(dbt_models), TABLE_KEY_COLUMNS
    )

    days_since_access = idle_days("last_accessed", run_date)
    table_exists = col("listed").isNotNull()
    is_dropped = ~table_exists & col("catalog_name").isin(
        list(settings.verified_catalogs)
    )
    return usage.withColumns(
        {
            "days_since_last_access": days_since_access,
            "usage_status": usage_status(days_since_access),
            "table_exists": table_exists,
            "removed_at": when(is_dropped, coalesce("removed_at", lit(run_date))),
            "is_dbt_model": col("dbt_unique_id").isNotNull(),
        }
    )
