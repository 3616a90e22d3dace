"""Measures shared by models and reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, datediff, greatest, lit, when

from tablepulse.functions.general import first_matching_label

# Idle-day thresholds for each usage status; a table that exceeds none of them is active.
IDLE_DAYS = {"stale": 180, "unused": 90, "low_usage": 30}
IDLE_STATUSES = ["stale", "unused"]

# Queue-time thresholds (ms) for a user-noticeable delay and for insufficient capacity.
NOTICEABLE_WAIT_MS = 1_000
LONG_WAIT_MS = 10_000


def has_state(state: str) -> Column:
    """Return whether a query ended in the given state."""
    return col("query_state") == state


def queue_counters() -> dict[str, Column]:
    """Return aggregates that count the queries exceeding each queue-time threshold."""
    queued_ms = col("queued_time_ms")
    return {
        "queries_queued_over_1s": count_if(queued_ms > NOTICEABLE_WAIT_MS),
        "queries_queued_over_10s": count_if(queued_ms > LONG_WAIT_MS),
    }


def idle_days(last_used: Column | str, as_of_date: date) -> Column:
    """Return the number of days from ``last_used`` to ``as_of_date``."""
    return datediff(lit(as_of_date), last_used).cast("bigint")


def usage_status(days_idle: Column) -> Column:
    """Classify a table's usage by the number of days it has been idle."""
    return first_matching_label(
        {status: days_idle > limit for status, limit in IDLE_DAYS.items()}, "active"
    )


def is_idle() -> Column:
    """Return whether a table in the usage model has been idle long enough to clean up."""
    return col("usage_status").isin(IDLE_STATUSES)


def is_live() -> Column:
    """Return whether a table in the usage model exists and is still in use."""
    return col("table_exists") & ~is_idle()


def has_owner() -> Column:
    """Return whether a table in the usage model has a non-empty dbt owner."""
    return coalesce("dbt_owner", lit("")) != ""


def priority_score(
    queries_col: str = "total_query_count",
    users_col: str = "unique_users",
    idle_days_col: str = "days_since_last_access",
) -> Column:
    """Compute query count times user count, divided by idle days (clamped to at least 1)."""
    return (
        col(queries_col).cast("double")
        * col(users_col)
        / greatest(idle_days_col, lit(1))
    )


def tier_number(rank: Column, limits: Sequence[int]) -> Column:
    """Map a rank to its 1-based context tier; null ranks fall in the last tier."""
    tiers = (when(rank <= limit, tier) for tier, limit in enumerate(limits, 1))
    return coalesce(*tiers, lit(len(limits) + 1))
