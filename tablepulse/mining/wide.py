"""Co-occurrence counting for queries that read too many tables to enumerate every pair."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    col,
    collect_list,
    desc,
    explode,
    getbit,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tablepulse.functions.bits import bit_mask, block_index
from tablepulse.functions.general import set_fingerprint, named, sum_columns
from tablepulse.operators.joins import lookup_join, many_to_many_join
from tablepulse.operators.overlap import common_elements
from tablepulse.operators.ranking import top_per_group, with_rank
from tablepulse.sources.scratch import materialize


@dataclass(frozen=True)
class WideBaskets:
    """Bitmap index of wide basket membership. Tables are compared once per block of 64 baskets.

    Attributes:
        blocks: Membership bitmap (``bits``) per ``table`` and ``block``, and the subset used for
            candidate generation (``deciding``). The subset excludes the table's widest baskets
            while their cumulative weight stays below the minimum support. Any pair that meets the
            minimum support shares a ``deciding`` basket, and a query that scans an entire catalog
            generates no pairs on its own.
        tables: Total ``weight`` and fingerprint of the wide baskets containing each ``table``.
        digits: Bit-sliced basket weights per ``block``, one ``mask`` per power of two (``unit``).
    """

    blocks: DataFrame
    tables: DataFrame
    digits: DataFrame

    @classmethod
    def of(cls, members: DataFrame, min_shared: int) -> WideBaskets:
        """Build from one row per ``basket`` and ``table``, with basket ``weight`` and ``width``."""
        baskets = members.drop("table").distinct()
        baskets = materialize(
            with_rank(baskets, [], [desc("width"), "basket"], "number")
        )
        bit_slices = (
            baskets.withColumn("digit", explode(sequence(lit(0), lit(62))))
            .where(getbit("weight", "digit") == 1)
            .groupBy(
                block_index("number").alias("block"), bit_mask("digit").alias("unit")
            )
            .agg(bit_or(bit_mask("number")).alias("mask"))
            .groupBy("block")
            .agg(collect_list(struct("unit", "mask")).alias("digits"))
        )
        indexed_members = members.join(baskets.select("basket", "number"), "basket")
        cumulative_weight = F.sum("weight").over(
            Window.partitionBy("table").orderBy("number")
        )
        widest_baskets = top_per_group(
            indexed_members, ["table"], ["number"], min_shared - 1
        ).select("table", "number", (cumulative_weight < min_shared).alias("spared"))
        deciding_mask = when(col("spared"), 0).otherwise(bit_mask("number"))
        blocks = (
            indexed_members.join(widest_baskets, ["table", "number"], "left")
            .groupBy("table", block_index("number").alias("block"))
            .agg(
                bit_or(bit_mask("number")).alias("bits"),
                bit_or(deciding_mask).alias("deciding"),
            )
        )
        tables = members.groupBy("table").agg(
            *sum_columns("weight"), *named(set_fingerprint("basket"))
        )
        return cls(materialize(blocks), tables, bit_slices)

    def counts(self, pairs: DataFrame) -> DataFrame:
        """Return the ``shared`` basket weight, if any, of distinct ``first``/``second`` pairs."""
        shared_blocks = common_elements(
            pairs.select("first", "second"), self.blocks, "table", "block"
        )
        shared_bits = col("one.bits").bitwiseAND(col("other.bits"))

        def add_slice_weight(acc: Column, bit_slice: Column) -> Column:
            return acc + bit_slice["unit"] * bit_count(
                shared_bits.bitwiseAND(bit_slice["mask"])
            )

        weight = aggregate("digits", lit(0).cast("bigint"), add_slice_weight)
        weighted_blocks = lookup_join(shared_blocks, self.digits, ["block"], "inner")
        return weighted_blocks.groupBy("first", "second").agg(
            F.sum(weight).alias("shared")
        )

    def candidates(self) -> DataFrame:
        """Return pairs (``first`` < ``second``) that may be frequent in wide baskets alone."""
        pairs = _join_on_shared_baskets(self.blocks, self.blocks).where(
            col("first") < col("second")
        )
        return pairs.select("first", "second")

    def favorites(self, target_tables: DataFrame, limit: int) -> DataFrame:
        """Pair each target ``table`` (``first``) with the highest-weight tables in its blocks."""
        weighted_blocks = self.blocks.where("deciding != 0").join(self.tables, "table")
        top_tables = top_per_group(
            weighted_blocks, ["block"], [desc("weight"), "table"], limit + 1
        )
        target_blocks = self.blocks.join(target_tables, "table", "left_semi")
        return _join_on_shared_baskets(target_blocks, materialize(top_tables)).select(
            "first", "second"
        )

    def rivals(self, thresholds: DataFrame, limit: int) -> DataFrame:
        """Pair each ``table`` with the candidates that could rank above its current cutoff.

        The cutoff is a count (``bar``) and the partner with that count (``holder``), if any.
        A pair's shared weight is bounded by the smaller of its table weights. Tables with identical
        basket membership always tie, so only the first few by name need to be considered.
        """
        fingerprint_columns = list(set_fingerprint("basket"))
        representatives = top_per_group(
            self.tables, fingerprint_columns, ["table"], limit + 1
        ).select("table", "weight")
        target_blocks = self.blocks.join(
            self.tables.select("table", "weight").join(thresholds, "table"), "table"
        )
        pairs = _join_on_shared_baskets(
            materialize(target_blocks),
            materialize(self.blocks.join(representatives, "table")),
        )
        upper_bound = least("one.weight", "other.weight")
        threshold = col("one.bar")
        wins_tiebreak = col("one.holder").isNull() | (col("second") < col("one.holder"))
        candidate_pairs = pairs.where(
            (upper_bound > threshold) | ((upper_bound == threshold) & wins_tiebreak)
        )
        return candidate_pairs.select("first", "second").distinct()


def _join_on_shared_baskets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair different tables sharing a ``deciding`` basket, nesting rows as ``one``/``other``."""
    sides = (
        side.where("deciding != 0")
        .select("block", "table", struct("*"))
        .toDF("block", *aliases)
        for side, aliases in ((left, ("first", "one")), (right, ("second", "other")))
    )
    pairs = many_to_many_join(*sides, "block", spread_by="first")
    return pairs.where("(one.deciding & other.deciding) != 0 AND first != second")
