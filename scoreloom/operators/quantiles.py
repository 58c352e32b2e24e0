"""Exact per-group quantiles that scale to groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.joins import skew_join
from scoreloom.operators.ordering import OrderedRows
from scoreloom.sources.workspace import materialize, materialize_with_metrics

# Largest group passed to Spark's exact percentile, which buffers a group's values in one task.
MAX_SMALL_GROUP_ROWS = 100_000
_SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    levels: dict[str, float],
    max_small_rows: int = MAX_SMALL_GROUP_ROWS,
) -> DataFrame:
    """Return one row per ``key`` with a linearly interpolated quantile column per named level.

    Keys and values must not be null. The input is scanned several times, so materialize it first.
    """
    values = df.select(key, F.col(value_col).alias("_value"))
    group_sizes = values.groupBy(key).agg(F.count("*").alias("_size"))
    large_groups, metrics = materialize_with_metrics(
        group_sizes.where(F.col("_size") > max_small_rows), groups=F.count("*")
    )
    if not metrics["groups"]:
        return _single_task_quantiles(values, key, levels)
    # The bounds must be a few ranks apart even for the smallest of the large groups.
    accuracy = max(2, min(_SKETCH_ACCURACY, max_small_rows // 2))
    return _single_task_quantiles(
        skew_join(values, large_groups, key, "left_anti"), key, levels
    ).unionByName(
        _distributed_quantiles(
            skew_join(values, large_groups, key), key, levels, accuracy
        )
    )


def _single_task_quantiles(
    values: DataFrame, key: str, levels: dict[str, float]
) -> DataFrame:
    quantiles = F.percentile("_value", list(levels.values()))
    return values.groupBy(key).agg(
        *[quantiles[index].alias(name) for index, name in enumerate(levels)]
    )


def _distributed_quantiles(
    values: DataFrame, key: str, levels: dict[str, float], accuracy: int
) -> DataFrame:
    """Bound each quantile with a sketch, then find its exact value from cumulative counts.

    Clamping the values to the bounds preserves the target ranks, while all out-of-bounds values
    are aggregated into two counts before the shuffle.
    """
    margin = 3 / accuracy
    bound_levels = [
        min(max(q + sign * margin, 0.0), 1.0)
        for q in levels.values()
        for sign in (-1, 1)
    ]
    bounds = F.percentile_approx("_value", bound_levels, accuracy)
    intervals = [
        F.struct(
            F.lit(q).alias("_level"),
            bounds[2 * i].alias("_low"),
            bounds[2 * i + 1].alias("_high"),
        )
        for i, q in enumerate(levels.values())
    ]
    group_intervals = materialize(
        values.groupBy(key).agg(F.array(*intervals).alias("_brackets"))
    )
    value_counts = (
        skew_join(values, group_intervals, key)
        .select(key, "_size", "_value", F.inline("_brackets"))
        .withColumn("_value", F.least(F.greatest("_value", "_low"), "_high"))
        .groupBy(key, "_size", "_level", "_value")
        .agg(F.count("*").alias("_copies"))
    )
    ordered = OrderedRows.of(value_counts, [key, "_level"], ["_value"])
    first_index = F.coalesce("_before", F.lit(0))
    index = F.col("_index")
    adjacent_values = (
        ordered.before("_before", F.sum, F.col("_copies"))
        .rows.withColumn("_index", F.col("_level") * (F.col("_size") - 1))
        .groupBy(key, "_level", "_index")
        .agg(
            F.max(F.when(first_index <= F.floor(index), F.col("_value"))).alias(
                "_below"
            ),
            F.max(F.when(first_index <= F.ceil(index), F.col("_value"))).alias(
                "_above"
            ),
        )
    )
    quantile = F.col("_below") + (index - F.floor(index)) * (
        F.col("_above") - F.col("_below")
    )
    return adjacent_values.groupBy(key).agg(
        *[
            F.max(F.when(F.col("_level") == q, quantile)).alias(name)
            for name, q in levels.items()
        ]
    )
