"""Compute a Hilbert curve index over several columns using only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.ordering import OrderedRows

DEFAULT_BITS = 8
# Each dimension's bin edges are embedded in the query plan, so their number must stay small.
MAX_BITS = 12


@dataclass(frozen=True)
class Grid:
    """One column expression per dimension, mapping a row to a cell index below ``2 ** bits``."""

    cells: list[Column]
    bits: int

    @classmethod
    def fit(
        cls, df: DataFrame, dimensions: Sequence[str], bits: int = DEFAULT_BITS
    ) -> Self:
        """Quantise numeric, string or date columns by their exact ranks across all rows.

        Each value is binned by the quantile of its midrank. Cells therefore preserve sort order,
        with nulls first, and hold roughly equal numbers of rows even when the data is skewed.
        """
        if not 1 <= bits <= MAX_BITS or not 0 < bits * len(dimensions) < 64:
            raise ValueError(
                f"Need 1 to {MAX_BITS} bits for each dimension, and 1 to 63 in all."
            )
        aliases = [f"value_{axis}" for axis in range(len(dimensions))]
        counts = (
            df.select(*dimensions)
            .toDF(*aliases)
            .groupingSets([[alias] for alias in aliases], *aliases)
            .agg(F.grouping_id().alias("dimension"), F.count("*").alias("rows"))
        )
        ranks = OrderedRows.of(counts, ["dimension"], aliases).before(
            "below", F.sum, F.col("rows")
        )
        cell = weighted_bucket(
            F.zeroifnull("below"), F.col("rows"), df.count(), 1 << bits
        )
        edges = (
            ranks.rows.groupBy(cell.alias("cell"))
            .agg(*[F.min(alias).cast("string").alias(alias) for alias in aliases])
            .orderBy("cell")
            .collect()
        )

        def build_cell_expr(dimension: str, alias: str) -> Column:
            lower_bounds = {
                edge.cell: edge[alias] for edge in edges if edge[alias] is not None
            }
            data_type = counts.schema[alias].dataType.simpleString()
            sorted_bounds = F.lit([*lower_bounds.values()]).cast(f"array<{data_type}>")
            return F.lit([0, *lower_bounds])[
                _search_sorted(sorted_bounds, dimension, bits)
            ]

        return cls(list(map(build_cell_expr, dimensions, aliases)), bits)

    def curve_index(self) -> Column:
        """Return the Hilbert index of each row's cell."""
        return hilbert_index(self.cells, self.bits)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point with ``bits`` bits per coordinate.

    Consecutive indices map to adjacent points. Bits are processed axis by axis, most significant
    first. Each yields one bit of the index's Gray code and transforms the lower bits into the frame
    of its half of the space (Skilling, "Programming the Hilbert curve", 2004).
    """

    def process_bit(state: Column, step: Column) -> Column:
        axes, low_mask = state["axes"], step["bit"] - 1
        is_set = axes[step["axis"]].bitwiseAND(step["bit"]) != 0
        swap_mask = axes[0].bitwiseXOR(axes[step["axis"]]).bitwiseAND(low_mask)

        def transform_axis(value: Column, axis: Column) -> Column:
            invert = F.when(is_set & (axis == 0), low_mask)
            xor_mask = invert.when(
                ~is_set & ((axis == 0) | (axis == step["axis"])), swap_mask
            )
            return value.bitwiseXOR(xor_mask.otherwise(0))

        index = 2 * state["index"] + (state["index"] + is_set.cast("long")) % 2
        return F.struct(
            F.transform(axes, transform_axis).alias("axes"), index.alias("index")
        )

    steps = [
        F.struct(F.lit(1 << level).alias("bit"), F.lit(axis).alias("axis"))
        for level in reversed(range(bits))
        for axis in range(len(coordinates))
    ]
    initial = F.struct(F.array(*coordinates), F.lit(0)).cast(
        "struct<axes: array<int>, index: long>"
    )
    return F.aggregate(F.array(*steps), initial, process_bit)["index"]


def weighted_bucket(
    offset: Column, weight: Column, total: int, num_buckets: int
) -> Column:
    """Return the equal-width bucket of ``total`` holding ``offset + weight / 2``, computed exactly."""
    scaled = (2 * offset + weight).cast("decimal(20, 0)") * num_buckets
    return F.call_function("div", scaled, F.lit(2 * max(total, 1))).cast("int")


def _search_sorted(sorted_array: Column, value_col: str, bits: int) -> Column:
    """Count the entries <= ``value_col`` by binary search over up to ``2 ** bits`` entries."""

    def advance(count: Column, step: Column) -> Column:
        can_advance = F.get(sorted_array, count + step - 1) <= F.col(value_col)
        return F.when(can_advance, count + step).otherwise(count)

    return F.aggregate(
        F.lit([1 << level for level in range(bits, -1, -1)]), F.lit(0), advance
    )
