"""Incremental running totals that count each query exactly once, including late arrivals.

Duplicate rows of a query share the same ``create_time`` and ``logged_at``. The time windows that
earlier runs processed therefore identify exactly which queries were counted, with no need to store
or join query IDs. The windows are committed as table metadata, atomically with the counts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, lower

from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.models import table_usage, user_access
from tablepulse.models.log import (
    QueryLog,
    QueryWindow,
    activity_aggregates,
    activity_table,
    logged_before,
    sum_activity,
)
from tablepulse.settings import Settings
from tablepulse.sources.files import Location
from tablepulse.sources.layers import SummedTable
from tablepulse.sources.scratch import materialize

_TABLE_AND_USER = [*TABLE_KEY_COLUMNS, "usr"]


def accumulate_table_usage(
    log: QueryLog, location: Location, settings: Settings
) -> DataFrame:
    """Add queries logged since the previous run to the per-table totals and return the totals.

    Totals are stored in the rows with a null login. Each table also has a key-only row per login
    already counted, which keeps the distinct user count exact. Each run appends only its
    increment. The first run sets the lookback start for all later runs.
    """
    table = activity_table(location, _TABLE_AND_USER, "unique_users")
    metadata = table.notes()
    start = (
        datetime.fromisoformat(metadata["start"])
        if metadata
        else settings.lookback_start
    )
    last_run_time = (
        datetime.fromisoformat(metadata["end"]) if metadata else datetime.min
    )
    if last_run_time < settings.run_time:
        is_unprocessed = QueryWindow(start, settings.run_time).holds()
        if metadata:
            is_unprocessed &= ~logged_before(last_run_time)
        user = (lower("usr") if settings.fold_login_case else col("usr")).alias("usr")
        batch = materialize(
            sum_activity(log.during(is_unprocessed).touches(user), *_TABLE_AND_USER)
        )
        increment = _compute_usage_increment(batch, table.read_if_present())
        table.append(
            increment, start=start.isoformat(), end=settings.run_time.isoformat()
        )
    return table_usage.select_totals(table.read().where(col("usr").isNull()))


def merge_late_access(
    log: QueryLog, model: SummedTable, settings: Settings, allowed_lateness: timedelta
) -> DataFrame:
    """Merge unprocessed queries into the model and return all of its rows.

    Includes late arrivals submitted up to ``allowed_lateness`` before the high watermark.
    """
    stored_windows = model.notes().get("spans", [])
    windows = [
        QueryWindow(*map(datetime.fromisoformat, (window["start"], window["end"])))
        for window in stored_windows
    ]
    if not windows:
        start = settings.lookback_start
    elif windows[-1].end >= settings.run_time:
        return model.read()
    else:
        start = user_access.window(model, settings).start - allowed_lateness

    is_unprocessed = QueryWindow(start, settings.run_time).holds()
    for window in reversed(windows):
        is_unprocessed &= ~window.holds()
        if window.start <= start:
            # This window also covers everything that older runs counted from ``start`` onward.
            break

    increment = user_access.aggregate_access(log.during(is_unprocessed).activity())
    window = {"start": start.isoformat(), "end": settings.run_time.isoformat()}
    return model.append(increment, spans=[*stored_windows, window]).read()


def _compute_usage_increment(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return the per-table increments from ``batch``, plus a row per new (table, login) pair."""
    new_users = batch.where(col("usr").isNotNull()).select(*_TABLE_AND_USER)
    if stored is not None:
        # Semi-join on the batch's keys first, so stored rows are scanned but need not be shuffled.
        existing_users = stored.join(new_users, _TABLE_AND_USER, "left_semi")
        new_users = materialize(
            new_users.join(existing_users, _TABLE_AND_USER, "left_anti")
        )
    combined = batch.unionByName(
        new_users.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    totals = combined.groupBy(*TABLE_KEY_COLUMNS).agg(
        *activity_aggregates(), count("is_new").alias("unique_users")
    )
    return totals.unionByName(new_users, allowMissingColumns=True)
