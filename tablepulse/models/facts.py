"""Date-partitioned fact table of the joined and cleaned log, stored to avoid repeating the join.

Access records have no timestamp, and query IDs are not necessarily monotonic. Reading a few days
from the raw logs may therefore require a full scan of accesses; this table allows partition pruning.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.functions.times import timestamp_ntz_literal
from tablepulse.models.log import (
    QueryLog,
    QueryWindow,
    logged_before,
    split_by_window,
    access_aggregates,
)
from tablepulse.sources.files import Location
from tablepulse.sources.store import StoredTable


@dataclass(frozen=True)
class StoredFacts:
    """Output of :meth:`QueryLog.facts` up to a ``logged_at`` watermark, partitioned by date."""

    table: StoredTable

    @classmethod
    def at(cls, base_dir: Location) -> StoredFacts:
        return cls(
            StoredTable(base_dir / "table_access_facts", partition_by="query_date")
        )

    def rebuild(self, log: QueryLog) -> DataFrame:
        """Overwrite the table with facts from the full log and return the stored rows."""
        return self.table.overwrite(log.facts(), **_get_high_watermark(log)).read()

    def extend(self, log: QueryLog, run_time: datetime) -> None:
        """Append facts for queries logged after the high watermark and before ``run_time``."""
        is_new = logged_before(run_time)
        if watermark := self.table.notes().get("last_logged"):
            is_new &= col("logged_at") > timestamp_ntz_literal(
                datetime.fromisoformat(watermark)
            )
        if (metadata := _get_high_watermark(log.where(is_new)))["last_logged"]:
            self.table.append(log.during(is_new).facts(), **metadata)

    def activity_per_window(
        self, windows: Mapping[str, QueryWindow]
    ) -> dict[str, DataFrame]:
        """Compute :meth:`QueryLog.activity_per_window` from only the relevant date partitions."""
        facts = self.table.read(
            since=min(window.start for window in windows.values()).date()
        )
        facts = facts.where(
            reduce(or_, (window.holds() for window in windows.values()))
        )

        def aggregate_activity(*columns: Column) -> DataFrame:
            grouped_facts = facts.groupBy(
                "query_id", "create_time", "usr", "source", *columns, *TABLE_KEY_COLUMNS
            )
            return grouped_facts.agg(*access_aggregates())

        return split_by_window(windows, aggregate_activity)


def _get_high_watermark(log: QueryLog) -> dict[str, str | None]:
    return (
        log.queries.agg(F.max("logged_at").cast("string").alias("last_logged"))
        .first()
        .asDict()
    )
