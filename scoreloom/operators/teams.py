"""Operators for the real league's teams: standings, points allowed and the points rollup."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.scoring import round_for_comparison
from scoreloom.operators.joins import skew_join
from scoreloom.operators.ordering import OrderedRows, with_rank
from scoreloom.sources.workspace import materialize

_ROLLUP_COLUMNS = ["team_name", "tag", "hero"]
# Labels for the grouping sets that use the first zero, one, two and three rollup columns.
_ROLLUP_LEVELS = ["all", "team", "week", "hero"]


def compute_standings(team_results: DataFrame) -> DataFrame:
    """Compute each team's record and longest winning streak, ranked by wins, then map difference."""
    result = F.col("result")
    ordered_results = OrderedRows.of(
        team_results.drop("opponent").withColumn(
            "undated", F.col("start_time").isNull()
        ),
        ["team_name"],
        ["undated", "start_time", "match_id"],
    )
    # Gaps and islands: all wins in a streak have the same number of preceding draws and losses.
    streaks = (
        ordered_results.before("setbacks", F.sum, F.when(result < 1, 1))
        .rows.groupBy("team_name", "setbacks")
        .agg(
            F.count_if(result == 1).alias("wins"),
            F.count_if(result == 0.5).alias("draws"),
            F.count_if(result == 0).alias("losses"),
            F.sum("maps_won").alias("maps_won"),
            F.sum("maps_lost").alias("maps_lost"),
        )
    )
    records = streaks.groupBy("team_name").agg(
        *[
            F.sum(name).alias(name)
            for name in ["wins", "draws", "losses", "maps_won", "maps_lost"]
        ],
        F.max("wins").alias("longest_streak"),
    )
    map_difference = (F.col("maps_won") - F.col("maps_lost")).alias("difference")
    return with_rank(records, F.struct("wins", map_difference))


def compute_points_allowed(
    points_by_opponent: DataFrame, season_stats: DataFrame
) -> DataFrame:
    """Compute the points each team allows per match to each role; rank 1 allows the most."""
    roles = season_stats.select("player_id", "role").distinct()
    points_allowed = (
        skew_join(points_by_opponent, roles, "player_id", "left")
        .fillna({"role": "unknown"})
        .groupBy("opponent", "role")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.sum("points").alias("points"),
        )
        .withColumn("points_per_match", F.col("points") / F.col("matches"))
    )
    return with_rank(points_allowed, round_for_comparison("points_per_match"), "role")


def points_rollup(facts: DataFrame) -> DataFrame:
    """Roll up facts, players, maps and points by team, week and hero, with subtotals and a total.

    A rollup with distinct counts would expand each fact into a dozen rows. Instead, each player and
    each map is flagged in exactly one leaf group per subtotal, which makes all columns additive.
    """
    columns = [*_ROLLUP_COLUMNS, "player_id", "match_id", "game", "points"]
    team_facts = materialize(
        facts.where(F.col("team_name").isNotNull()).select(columns)
    )
    # Repartition by the counted key so that the aggregation and the window share one shuffle.
    by_player = (
        team_facts.repartition("player_id")
        .groupBy("player_id", *_ROLLUP_COLUMNS)
        .agg(F.count("*").alias("facts"), F.sum("points").alias("points"))
    )
    by_map = team_facts.drop("player_id", "points").repartition("match_id").distinct()
    flagged = _with_first_occurrence_flags(
        by_player, ["player_id"], "players"
    ).unionByName(
        _with_first_occurrence_flags(by_map, ["match_id", "game"], "maps"),
        allowMissingColumns=True,
    )
    sums = [F.sum(name).alias(name) for name in flagged.drop(*_ROLLUP_COLUMNS).columns]
    depth = len(_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())

    def get_count_at_depth(name: str) -> Column:
        return F.array(*[f"{name}_{level}" for level in _ROLLUP_LEVELS])[
            F.col("depth")
        ].alias(name)

    return (
        flagged.groupBy(*_ROLLUP_COLUMNS)
        .agg(*sums)
        .rollup(*_ROLLUP_COLUMNS)
        .agg(depth.alias("depth"), *sums)
        .withColumn("level", F.lit(_ROLLUP_LEVELS)[F.col("depth")])
        .select(
            "level",
            *_ROLLUP_COLUMNS,
            "facts",
            get_count_at_depth("players"),
            get_count_at_depth("maps"),
            "points",
        )
    )


def _with_first_occurrence_flags(
    df: DataFrame, key_cols: list[str], prefix: str
) -> DataFrame:
    """Replace the key with one flag per rollup level, set to 1 on its first row in each group."""
    window = Window.partitionBy(*key_cols).orderBy(*_ROLLUP_COLUMNS)
    is_first = [F.row_number().over(window) == 1]
    for column in _ROLLUP_COLUMNS:
        is_first.append(
            is_first[-1] | ~F.col(column).eqNullSafe(F.lag(column).over(window))
        )
    flags = {
        f"{prefix}_{level}": flag.cast("int")
        for level, flag in zip(_ROLLUP_LEVELS, is_first)
    }
    return df.withColumns(flags).drop(*key_cols)
