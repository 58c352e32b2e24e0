"""Running aggregates and ranks over groups that are too large for one task.

A window function sends a whole group to one task. This module instead range-partitions the rows
into consecutive, evenly sized slices. Each slice is windowed independently, starting from a seed
row that aggregates the preceding slices. The cross-slice step needs only one total per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.operators.joins import skew_join
from scoreloom.sources.workspace import materialize, materialize_with_metrics

# An aggregate that can be reapplied to its own partial results: F.sum, F.min or F.max.
AssociativeAggregate = Callable[[Column | str], Column]

_RANK_KEY = ["_field", "_score"]


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order within groups, nulls first. Ties are ordered arbitrarily."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    slices: int

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Self:
        """Range-partition the rows and materialize them to keep the sampled boundaries stable."""
        sliced, metrics = materialize_with_metrics(
            df.repartitionByRange(*group_cols, *order_cols).withColumn(
                "_slice", F.spark_partition_id()
            ),
            slices=F.zeroifnull(F.max("_slice")) + 1,
        )
        return cls(sliced, group_cols, order_cols, metrics["slices"])

    def before(self, name: str, aggregate: AssociativeAggregate, value: Column) -> Self:
        """Add the aggregate of ``value`` over the group's preceding rows; null for the first row."""
        return self._accumulate(name, aggregate, value, F.asc)

    def after(self, name: str, aggregate: AssociativeAggregate, value: Column) -> Self:
        """Add the aggregate of ``value`` over the group's following rows; null for the last row."""
        return self._accumulate(name, aggregate, value, F.desc)

    def where(self, condition: Column) -> Self:
        """Filter the rows, preserving their slice assignments."""
        return replace(self, sliced=self.sliced.where(condition))

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop("_slice")

    def _accumulate(
        self,
        name: str,
        aggregate: AssociativeAggregate,
        value: Column,
        direction: Callable[[str], Column],
    ) -> Self:
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_slices = preceding.partitionBy(*self.group).orderBy(
            direction("_slice")
        )
        preceding_rows = preceding.partitionBy(*self.group, "_slice").orderBy(
            F.desc("_is_seed"), *map(direction, self.order)
        )
        terms = self.sliced.withColumns({"_term": value, "_is_seed": F.lit(False)})
        slice_totals = terms.groupBy(*self.group, "_slice").agg(
            aggregate("_term").alias("_term")
        )
        seeds = slice_totals.withColumns(
            {
                "_term": aggregate("_term").over(preceding_slices),
                "_is_seed": F.lit(True),
            }
        )
        accumulated = (
            terms.unionByName(
                seeds.where(F.col("_term").isNotNull()), allowMissingColumns=True
            )
            .repartitionById(self.slices, "_slice")
            .withColumn(name, aggregate("_term").over(preceding_rows))
            .where(~F.col("_is_seed"))
        )
        return replace(self, sliced=accumulated.drop("_term", "_is_seed"))


def with_rank(df: DataFrame, score: Column, group_col: str | None = None) -> DataFrame:
    """Add the rank as ``place``: 1 plus the number of higher-scoring rows, per ``group_col`` if given.

    Null scores rank last. Struct scores are compared field by field.
    """
    scored, ranks = _rank_distinct_scores(df, score, group_col)
    return scored.join(ranks.drop("tied"), _RANK_KEY, "left").drop(*_RANK_KEY)


def with_rank_stats(
    df: DataFrame, score: Column, group_col: str | None = None
) -> DataFrame:
    """Add ``place``, ``tied`` (rows at that rank, including this one) and the group's ``field_size``."""
    scored, ranks = _rank_distinct_scores(df, score, group_col)
    group_sizes = scored.groupBy("_field").agg(F.count("*").alias("field_size"))
    return scored.join(skew_join(ranks, group_sizes, "_field"), _RANK_KEY, "left").drop(
        *_RANK_KEY
    )


def _rank_distinct_scores(
    df: DataFrame, score: Column, group_col: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their rank key, and the rank of each distinct key.

    Only distinct scores are sorted, so a score shared by very many rows takes up a single row.
    """
    # Wrapping the group and score in structs makes the join null-safe.
    group_key = F.struct((F.col(group_col) if group_col else F.lit(0)).alias("value"))
    keyed = df.withColumns(
        {"_field": group_key, "_score": F.struct(score.alias("value"))}
    )
    scored = materialize(keyed)
    counts = scored.groupBy(*_RANK_KEY).agg(F.count("*").alias("tied"))
    ordered = OrderedRows.of(counts, ["_field"], ["_score"]).after(
        "higher", F.sum, F.col("tied")
    )
    return scored, ordered.rows.withColumn("place", F.zeroifnull("higher") + 1).drop(
        "higher"
    )
