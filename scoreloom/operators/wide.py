"""Pivot stat lines to one column per stat in the data, so that new stats need no code change.

Unlike column names, stat names may contain any character and may differ only in case. Columns
therefore get numbered, sanitized names and store the exact stat name in their metadata. There may
also be too many stats for one table, so the columns are split into groups, each a table with the
same rows and the same key.
"""

import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.lists import group_by_key, has_duplicates, mean_or_zero
from scoreloom.operators.maps import LINE_KEY, is_usable, explode_picks
from scoreloom.sources.workspace import materialize

# Beyond a few hundred columns, query planning takes longer than execution.
COLUMNS_PER_GROUP = 200

_STAT_NAME_COLUMN = "stat"
_STAT_SUMMARY_SCHEMA = (
    "stat string, lines bigint, nonzero_lines bigint, total double, highest double"
)


def pivot_stats(documents: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per column group, with each stat's mean (or 0) per map, player and hero.

    At least one group is always yielded. None has more than ``spark.sql.pivotMaxValues`` stats.
    """
    picks = explode_picks(documents).withColumn("stats", F.filter("stats", is_usable))
    lines = materialize(
        picks.select(*LINE_KEY, _stat_means_by_name(F.col("stats")).alias("cells"))
    )

    def build_column(index: int, stat: str) -> Column:
        col_name = f"s{index}_{re.sub('[^a-z0-9]+', '_', stat.lower())}"
        return F.zeroifnull(F.col("cells")[F.lit(stat)]).alias(
            col_name, metadata={_STAT_NAME_COLUMN: stat}
        )

    stat_names = (
        lines.select(F.explode(F.map_keys("cells")).alias("stat"))
        .distinct()
        .orderBy("stat")
    )
    columns = (
        build_column(index, row.stat)
        for index, row in enumerate(stat_names.toLocalIterator(), 1)
    )
    group_size = min(
        COLUMNS_PER_GROUP, int(lines.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    )
    yield lines.select(*LINE_KEY, *islice(columns, group_size))
    while column_group := list(islice(columns, group_size)):
        yield lines.select(*LINE_KEY, *column_group)


def describe_stats(wide_df: DataFrame) -> DataFrame:
    """Return one row per stat column with its row count, non-zero count, sum and maximum."""
    summaries = [
        F.struct(
            F.lit(field.metadata[_STAT_NAME_COLUMN]),
            F.count("*"),
            F.count_if(F.col(field.name) != 0),
            F.sum(field.name),
            F.max(field.name),
        )
        for field in wide_df.schema
        if _STAT_NAME_COLUMN in field.metadata
    ]
    summary_array = F.array(*summaries).cast(f"array<struct<{_STAT_SUMMARY_SCHEMA}>>")
    return wide_df.agg(summary_array.alias("stats")).select(F.inline("stats"))


def _stat_means_by_name(stats: Column) -> Column:
    """Build a map from stat name to mean value, given a pick's usable stats."""

    def to_entry(stat: Column) -> Column:
        return F.struct(stat["name"].alias("key"), (stat["value"] + 0.0).alias("value"))

    def to_mean_entry(group: Column) -> Column:
        return F.struct(
            group["key"].alias("key"), mean_or_zero(group["values"]).alias("value")
        )

    entries = F.transform(stats, to_entry)
    mean_entries = F.transform(group_by_key(entries), to_mean_entry)
    return F.map_from_entries(
        F.when(has_duplicates(stats["name"]), mean_entries).otherwise(entries)
    )
