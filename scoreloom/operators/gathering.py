"""Partitioning that moves stat lines to the task that writes them in a single shuffle.

Each line needs dimension columns from its match and its player. Joining these separately would
shuffle all lines twice, so they are joined to the much smaller line-ups first, and the result is
joined to the lines at the end.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.scoring import Weights, stat_line_points
from scoreloom.operators.joins import broadcast_if_small

# The partition key, which determines the task that processes a line.
PARTITION_COLUMN = "home_id"
MATCHES_PER_TASK = 5000

# Adds the partition key to rows with a match and a player. A row with several keys is copied to each.
Partitioner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionPlan:
    """How to partition lines. ``lineups`` holds their distinct ``match_id`` and ``player_id`` pairs."""

    lineups: DataFrame
    with_home: Partitioner
    tasks: int
    weights: Weights

    def labelled(self, lines: DataFrame, dimensions: DataFrame) -> DataFrame:
        """Join lines to ``dimensions`` on match and player, keeping maps 1 to ``games``.

        The join preserves the partitioning when executed under ``allow_subset_key_joins``. Points
        compress poorly, so they are computed after the shuffle.
        """
        partitioned_lines = self.with_home(lines.drop("points")).repartition(
            self.tasks, PARTITION_COLUMN
        )
        dimensions = self.with_home(dimensions).repartition(
            self.tasks, PARTITION_COLUMN
        )
        return (
            partitioned_lines.withColumn("points", stat_line_points(self.weights))
            .join(
                dimensions.hint("shuffle_hash"),
                [PARTITION_COLUMN, "match_id", "player_id"],
            )
            .where(F.col("game").between(1, F.col("games")))
            .drop("games")
        )


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return the partition column, if present. Including it in a grouping key avoids a shuffle."""
    return [PARTITION_COLUMN] if PARTITION_COLUMN in df.columns else []


def with_name_partition_id(directory: DataFrame) -> DataFrame:
    """Add a partition key: the smallest id among all players with the same upper-cased name."""
    id_if_unnamed = F.when(F.col("name").isNull(), F.col("player_id"))
    name_window = Window.partitionBy(F.upper("name"), id_if_unnamed)
    return directory.dropna(subset="player_id").withColumn(
        PARTITION_COLUMN, F.min("player_id").over(name_window)
    )


def make_player_partitioner(directory: DataFrame) -> Partitioner:
    """Build a partitioner by player. Only keys that differ from the player's id need a lookup."""
    default_keys = F.array("player_id")
    keys_by_player = directory.groupBy("player_id").agg(
        F.collect_set(PARTITION_COLUMN).alias("_homes")
    )
    overrides = broadcast_if_small(
        keys_by_player.where(F.col("_homes") != default_keys), 56 + 8 * F.size("_homes")
    )

    def with_partition_key(df: DataFrame) -> DataFrame:
        joined = df.join(overrides, "player_id", "left")
        return joined.withColumn(
            PARTITION_COLUMN, F.explode(F.coalesce("_homes", default_keys))
        ).drop("_homes")

    return with_partition_key


def make_match_partitioner(num_partitions: int) -> Partitioner:
    """Build a partitioner that hashes ``match_id`` into one of ``num_partitions`` keys."""
    return lambda df: df.withColumn(
        PARTITION_COLUMN, F.pmod(F.xxhash64("match_id"), F.lit(num_partitions))
    )
