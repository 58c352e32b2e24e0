"""The fact table and the per-match and weekly fantasy scores aggregated from it.

Functions that use neither ``game`` nor ``hero`` accept appearances as well as facts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.scoring import Weights, stat_line_points
from scoreloom.operators.gathering import (
    PARTITION_COLUMN,
    PartitionPlan,
    get_partition_columns,
)
from scoreloom.operators.joins import skew_join
from scoreloom.operators.maps import join_on_map_key
from scoreloom.operators.matches import filter_to_played_maps, get_played_matches
from scoreloom.operators.selection import filter_top_scoring
from scoreloom.sources.schemas import STATS

FACT_KEY = [
    "player_id",
    "match_id",
    "game",
    "hero",
    "tag",
    "team_id",
    "team_name",
    "abbrev",
]
FACT_COLUMNS = [*FACT_KEY, "name", *STATS, "points"]
UNSCORED_FIELDS = ["game", "hero", *STATS]
LINE_FIELDS = [*UNSCORED_FIELDS, "points"]
MEASURE_COLUMNS = ["eliminations", "damage", "healing", "points"]
PLAYER_WEEK_KEY = ["name", "tag"]


def scored_facts(
    lines: DataFrame,
    played_maps: DataFrame,
    directory: DataFrame,
    gathering: PartitionPlan | None = None,
) -> DataFrame:
    """Build one fact per stat line of a played map, match tag and team membership of the player.

    The team comes from the directory, not from the side that the player was on. If ``gathering``
    is given, the facts are partitioned according to that plan.
    """
    if gathering:
        match_weeks = played_maps.groupBy("match_id", "tag").agg(
            F.max("game").alias("games")
        )
        dimensions = skew_join(
            gathering.lineups.join(match_weeks, "match_id"), directory, "player_id"
        )
        return gathering.labelled(lines, dimensions).select(FACT_COLUMNS)
    return skew_join(
        join_on_map_key(lines, played_maps), directory, "player_id"
    ).select(FACT_COLUMNS)


def appearances(
    lines: DataFrame,
    schedule: DataFrame,
    directory: DataFrame,
    *line_fields: str,
    gathering: PartitionPlan | None = None,
) -> DataFrame:
    """Aggregate the facts to one row per player, match, tag and team membership.

    Each row has the match's ``contest``, the summed measures and the set of ``games`` played. This
    leaves several times fewer rows to join and count. Any ``line_fields`` are collected into the
    ``lines`` array, which holds only a few elements per player and match.

    If ``gathering`` is given, it must use the directory's partition keys, and the result is then
    partitioned by player name.
    """
    aggregations = [F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS]
    aggregations.append(F.collect_set("game").alias("games"))
    if line_fields:
        aggregations.append(F.collect_list(F.struct(*line_fields)).alias("lines"))
    group_cols = ["match_id", "player_id", "tag", "contest"]
    if gathering:
        dimensions = gathering.lineups.join(
            get_played_matches(schedule, "tag", "contest"), "match_id"
        )
        aggregated = (
            gathering.labelled(lines, dimensions)
            .groupBy(PARTITION_COLUMN, *group_cols)
            .agg(*aggregations)
        )
        return aggregated.join(directory, [PARTITION_COLUMN, "player_id"])
    # The join and the aggregation share one shuffle by match. Lines come only from current
    # documents, so even a frequently fetched match does not cause skew here.
    played_lines = filter_to_played_maps(lines, schedule, "tag", "contest")
    return skew_join(
        played_lines.groupBy(*group_cols).agg(*aggregations), directory, "player_id"
    )


def with_line_points(appearances: DataFrame, weights: Weights) -> DataFrame:
    """Add ``points`` to each element of ``lines``. Points take the most space, so aren't stored."""

    def add_points(line: Column) -> Column:
        return line.withField("points", stat_line_points(weights, line))

    return appearances.withColumn("lines", F.transform("lines", add_points))


def explode_appearances(appearances: DataFrame) -> DataFrame:
    """Explode appearances back into facts, keeping any columns that have been joined to them."""
    return (
        appearances.drop("games", *MEASURE_COLUMNS)
        .select("*", F.inline("lines"))
        .drop("lines")
    )


def filter_reportable(facts: DataFrame) -> DataFrame:
    """Keep the facts that have both a player name and a team name."""
    return facts.where(F.col("name").isNotNull() & F.col("team_name").isNotNull())


def with_uppercase_name(df: DataFrame) -> DataFrame:
    """Upper-case ``name``, which is the join key for players across sources."""
    return df.withColumn("name", F.upper("name"))


def get_player_week_key(df: DataFrame) -> list[str]:
    """Return the name and week key columns, preceded by the partition column if present."""
    return [*get_partition_columns(df), *PLAYER_WEEK_KEY]


def sum_measures(df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum eliminations, damage, healing and points per group."""
    return df.groupBy(*group_cols).agg(
        *[F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS]
    )


def match_totals(facts: DataFrame, *extra_cols: str) -> DataFrame:
    """Sum measures per case-sensitive name, tag, team, match and any match-level ``extra_cols``."""
    return sum_measures(
        filter_reportable(facts),
        *get_player_week_key(facts),
        "team_name",
        "match_id",
        *extra_cols,
    )


def select_best_matches(totals: DataFrame) -> DataFrame:
    """Select each player's top-scoring match of each week, including ties."""
    return filter_top_scoring(totals, get_player_week_key(totals))


def weekly_scores(totals: DataFrame) -> DataFrame:
    """Return the points of the best match per upper-cased name and week."""
    return (
        with_uppercase_name(totals)
        .groupBy(*PLAYER_WEEK_KEY)
        .agg(F.max("points").alias("points"))
    )


def sum_hero_points(facts: DataFrame) -> DataFrame:
    """Sum points per upper-cased name, week and hero, over all matches of the week."""
    normalised = with_uppercase_name(filter_reportable(facts))
    return normalised.groupBy(*get_player_week_key(facts), "hero").agg(
        F.sum("points").alias("points")
    )


def select_main_heroes(facts: DataFrame) -> DataFrame:
    """Select each player's top-scoring hero of each week, including ties."""
    return filter_top_scoring(
        sum_hero_points(facts), get_player_week_key(facts)
    ).withColumnRenamed("hero", "main")


def sum_points_by_opponent(
    appearances: DataFrame, team_results: DataFrame
) -> DataFrame:
    """Return maps and points per player, match and opponent, for matches the player's team played.

    Appearances repeated across tags or listings are deduplicated, so each counts once per opponent.
    """
    deduplicated = appearances.groupBy("match_id", "team_name", "player_id").agg(
        F.max(F.size("games")).alias("maps"), F.max("points").alias("points")
    )
    opponents = team_results.select("match_id", "team_name", "opponent")
    return deduplicated.join(opponents, ["match_id", "team_name"]).drop("team_name")
