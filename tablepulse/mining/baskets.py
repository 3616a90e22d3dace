"""Market basket analysis of the sets of tables that queries read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tablepulse.functions.general import set_fingerprint, sum_columns
from tablepulse.functions.tables import table_key
from tablepulse.mining.wide import WideBaskets
from tablepulse.models.log import QueryLog, with_query_totals
from tablepulse.operators.ranking import top_per_group
from tablepulse.sources.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class Baskets:
    """The distinct tables read by each query. Identical sets share one basket with a ``weight``.

    Attributes:
        rows: ``basket``, ``weight``, ``width`` and sorted ``tables``. A basket of at most
            ``narrow`` tables is one row. A wider basket has one row per table and is never
            collected into a single array.
        has_wide: Whether any basket has more than ``narrow`` tables.
    """

    rows: DataFrame
    narrow: int
    has_wide: bool

    @classmethod
    def of(
        cls, log: QueryLog, identity: Column | None = None, narrow: int = 32
    ) -> Baskets:
        """Build baskets from a log; ``identity`` overrides the default name-based table key."""
        table = table_key() if identity is None else identity.alias("table")
        reads = log.only_reads().accesses().select("query_id", table).distinct()
        fingerprint = set_fingerprint("table")
        reads_with_totals = with_query_totals(reads, width=count("*"), **fingerprint)
        is_wide = col("width") > narrow
        baskets = (
            reads_with_totals.groupBy(
                "query_id", "width", *fingerprint, when(is_wide, col("table"))
            )
            .agg(sort_array(collect_list("table")).alias("tables"))
            .groupBy("width", *fingerprint, "tables")
            .agg(F.min("query_id").alias("basket"), count("*").alias("weight"))
            .drop(*fingerprint)
        )
        rows, wide_row_count = materialize_with_count(baskets, is_wide)
        return cls(rows, narrow, wide_row_count > 0)

    def members(self) -> DataFrame:
        """Return one row per basket and ``table``."""
        return self.rows.withColumn("table", explode("tables")).drop("tables")

    def support(self) -> DataFrame:
        """Count the ``queries`` that read each ``table``."""
        return self.members().groupBy("table").agg(F.sum("weight").alias("queries"))

    def query_total(self) -> Column:
        """Return a scalar subquery that counts the queries reading at least one table."""
        return (
            self.rows.select("basket", "weight")
            .distinct()
            .select(F.sum("weight"))
            .scalar()
        )

    def pair_counts(self, min_shared: int) -> DataFrame:
        """Return pairs ``first`` < ``second`` read together by at least ``min_shared`` queries.

        ``shared`` is the exact co-occurrence count. A narrow basket yields a bounded number of
        pairs. Wide baskets are not fully expanded: they are only probed for candidate pairs that
        could reach ``min_shared``.
        """
        pairs = self._narrow_pairs().where(col("first") < col("second"))
        if self.has_wide:
            wide_baskets = self._wide(min_shared)
            pairs = _with_wide_counts(pairs, wide_baskets.candidates(), wide_baskets)
        return _sum_pair_counts(pairs).where(col("shared") >= min_shared)

    def links(self, min_shared: int) -> DataFrame:
        """Return :meth:`pair_counts` in both directions: ``table``, ``partner`` and ``shared``."""
        directions = (
            struct(col(source).alias("table"), col(target).alias("partner"))
            for source, target in (("first", "second"), ("second", "first"))
        )
        return self.pair_counts(min_shared).select(inline(array(*directions)), "shared")

    def best_links(
        self, limit: int, min_shared: int, tables: DataFrame | None = None
    ) -> DataFrame:
        """Return each table's top ``limit`` :meth:`links`, with a ``rank`` by count and then name.

        If ``tables`` is given, only their links are computed. Pairs from narrow baskets and a few
        likely candidates from wide baskets are counted first. This sets a per-table threshold,
        which prunes the remaining pairs that cannot reach the top ``limit``.
        """

        def get_top_links(pairs: DataFrame) -> DataFrame:
            frequent = pairs.where(col("shared") >= min_shared).toDF(
                "table", "partner", "shared"
            )
            return top_per_group(
                frequent, ["table"], [desc("shared"), "partner"], limit
            )

        pairs = self._narrow_pairs(tables)
        if not self.has_wide:
            return get_top_links(_sum_pair_counts(pairs))
        wide_baskets = self._wide(min_shared)
        source_tables = (wide_baskets.tables if tables is None else tables).select(
            "table"
        )
        counts = materialize(
            _sum_pair_counts(
                _with_wide_counts(
                    pairs, wide_baskets.favorites(source_tables, limit), wide_baskets
                )
            )
        )
        thresholds = source_tables.join(
            get_top_links(counts).where(col("rank") == limit), "table", "left"
        ).select(
            "table",
            coalesce("shared", lit(min_shared)).alias("bar"),
            col("partner").alias("holder"),
        )
        candidates = wide_baskets.rivals(thresholds, limit).join(
            counts, ["first", "second"], "left_anti"
        )
        return get_top_links(counts.unionByName(wide_baskets.counts(candidates)))

    def _narrow_pairs(self, tables: DataFrame | None = None) -> DataFrame:
        rows = self.rows.where(col("width").between(2, self.narrow))
        rows = rows.withColumn("table", explode("tables"))
        if tables is not None:
            rows = rows.join(tables, "table", "left_semi")
        pairs = rows.select("table", explode("tables"), "weight")
        return pairs.toDF("first", "second", "shared").where("first != second")

    def _wide(self, min_shared: int) -> WideBaskets:
        return WideBaskets.of(
            self.members().where(col("width") > self.narrow), min_shared
        )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("first", "second").agg(*sum_columns("shared"))


def _with_wide_counts(
    pairs: DataFrame, candidates: DataFrame, wide_baskets: WideBaskets
) -> DataFrame:
    """Return partial counts that sum to the totals for the narrow ``pairs`` and ``candidates``."""
    pairs = materialize(
        _sum_pair_counts(pairs.unionByName(candidates.withColumn("shared", lit(0))))
    )
    return pairs.unionByName(wide_baskets.counts(pairs))
