"""Convert a table of ids into a pushdown predicate that skips files, row groups and pages."""

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.bits import bit_mask, is_bit_set, word_index
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.operators.ordering import OrderedRows
from scoreloom.sources.workspace import materialize_with_metrics

MAX_RANGES = 64


@dataclass(frozen=True)
class IdSet:
    """A set of ``ids`` of any size, with a bounded number of inclusive ``ranges`` covering them.

    Join keys are not pushed down to a scan, but the ranges are literals, so Spark can push them
    down. A join against a bitmap of the ids then removes the false positives. The bitmap is
    broadcast if it is small enough, which avoids shuffling the filtered rows.
    """

    ids: DataFrame
    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, ids: DataFrame, max_ranges: int = MAX_RANGES) -> Self:
        """Build a set from one column's distinct non-null ids, splitting ranges at the widest gaps."""
        (id_col,) = ids.columns
        ids, bounds = materialize_with_metrics(
            ids.dropna().distinct(), lowest=F.min(id_col), highest=F.max(id_col)
        )
        if bounds["lowest"] is None:
            return cls(ids, [])
        adjacent_ids = (
            OrderedRows.of(ids, [], [id_col])
            .before("_previous", F.max, F.col(id_col))
            .rows
        )
        gap = F.col(id_col).cast("decimal(20, 0)") - F.col("_previous")
        widest_gaps = (
            adjacent_ids.where(gap > 1)
            .orderBy(gap.desc(), id_col)
            .limit(max_ranges - 1)
            .collect()
        )
        endpoints = sorted(
            [*bounds.values(), *(endpoint for row in widest_gaps for endpoint in row)]
        )
        return cls(ids, list(zip(endpoints[::2], endpoints[1::2])))

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` value is in the set."""
        return df.where(self._covers(column)).join(
            self._words, self._has(column), "semi"
        )

    def exclude(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` value is not in the set."""
        return df.join(self._words, self._has(column), "anti")

    @cached_property
    def _words(self) -> DataFrame:
        id_value = F.col(self.ids.columns[0])
        by_word = self.ids.groupBy(word_index(id_value).alias("_id_word"))
        return broadcast_if_small(
            by_word.agg(F.bit_or(bit_mask(id_value)).alias("_id_bits"))
        )

    def _has(self, column: str) -> Column:
        id_value = F.col(column)
        return (word_index(id_value) == F.col("_id_word")) & is_bit_set(
            F.col("_id_bits"), id_value
        )

    def _covers(self, column: str) -> Column:
        return reduce(
            or_,
            [F.col(column).between(*bounds) for bounds in self.ranges],
            F.lit(False),
        )
