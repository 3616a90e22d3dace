"""User access model: who uses each table, and through which client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tablepulse.functions.labels import client_source, normalized_login
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.models.columns import USER_ACCESS
from tablepulse.models.identity import HR_COLUMNS, Identities, People
from tablepulse.models.log import (
    QueryWindow,
    activity_table,
    backfill_window,
    sum_activity,
)
from tablepulse.operators.merge import conform_to_schema, sync_columns
from tablepulse.settings import Settings
from tablepulse.sources.files import Location
from tablepulse.sources.layers import SummedTable
from tablepulse.sources.scratch import materialize

KEY = [*TABLE_KEY_COLUMNS, "user_email", "source"]


def open_table(location: Location) -> SummedTable:
    """Open the stored model. Updates append only the :func:`build` output for new activity."""
    return activity_table(location, KEY)


def window(stored: SummedTable | None, settings: Settings) -> QueryWindow:
    """Return the query window to read: the full lookback at first, then past the high watermark.

    The watermark is committed atomically with the rows, so it always matches what was counted.
    Late-arriving queries behind the watermark are missed; see
    :mod:`tablepulse.models.running_totals`.
    """
    if stored is None:
        return backfill_window(settings)
    return QueryWindow.after(
        stored.high_mark() or settings.lookback_start, settings.run_time
    )


def aggregate_access(activity: DataFrame) -> DataFrame:
    """Aggregate activity per table, login and client. Unknown logins form one group."""
    return sum_activity(
        activity, *TABLE_KEY_COLUMNS, normalized_login(), client_source()
    )


def build(activity: DataFrame, identities: Identities) -> DataFrame:
    """Build the user access rows for ``activity``, as either the initial load or an increment."""
    return conform_to_schema(identities.enrich(aggregate_access(activity)), USER_ACCESS)


def update(model: SummedTable, rows: DataFrame, **metadata: str) -> None:
    """Append new activity rows, rewriting the stored rows only if their schema is outdated."""
    stored = model.read()
    if (migrated := sync_columns(stored, USER_ACCESS)) is not stored:
        model.overwrite(migrated, **model.notes())
    model.append(rows, **metadata)


def refresh_hr_columns(model: SummedTable, people: People) -> DataFrame:
    """Refresh the HR columns of every stored row and return the rows that changed.

    Daily runs only update rows with new activity, so inactive rows can have stale team data.
    """
    stored = sync_columns(model.read(), USER_ACCESS)
    logins = stored.select("user_email").distinct()
    current_hr = materialize(people.resolve(logins).select("user_email", *HR_COLUMNS))
    with_old_hr = stored.withColumn("old", struct(*HR_COLUMNS)).drop(*HR_COLUMNS)
    refreshed = with_old_hr.join(current_hr, "user_email", "left")
    model.overwrite(conform_to_schema(refreshed, USER_ACCESS), **model.notes())
    return refreshed.where(col("old") != struct(*HR_COLUMNS)).select(
        *KEY,
        "query_count",
        col("old.employee_name").alias("old_employee_name"),
        col("old.cost_center").alias("old_cost_center"),
        *HR_COLUMNS,
    )
