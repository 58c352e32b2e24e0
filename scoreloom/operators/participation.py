"""Player and team participation, measured in matches and maps that have fact rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.operators.facts import with_uppercase_name
from scoreloom.operators.gathering import PARTITION_COLUMN, get_partition_columns

_PLAYER_COUNT_COLUMNS = ["matches_played", "maps_played"]
_TEAM_COUNT_COLUMNS = ["matches_played_team", "maps_played_team"]
_TEAM_MATCH_KEY = ["match_id", "team_name", "tag"]


def count_player_participation(appearances: DataFrame, *group_cols: str) -> DataFrame:
    """Count matches and maps per upper-cased name and any additional ``group_cols``."""
    return _counts(
        with_uppercase_name(appearances), "name", *_PLAYER_COUNT_COLUMNS, *group_cols
    )


def count_team_participation(appearances: DataFrame) -> DataFrame:
    """Count matches and maps per ``team_name``."""
    return _counts(appearances, "team_name", *_TEAM_COUNT_COLUMNS)


def aggregate_team_sides(appearances: DataFrame) -> DataFrame:
    """Compute the team aggregates that span player partitions, in a single shuffle by match.

    A side is a team's players in one match and tag, split by ``abbrev`` and by ``is_named`` (both
    player and team name are non-null). Each row holds the side's ``games``, the whole team's
    ``total_maps`` and, in ``benched``, the partition ids of players who missed some of those maps.
    """
    partition_id = F.col(PARTITION_COLUMN)
    game_lists = F.collect_set("games")
    is_named = F.col("name").isNotNull() & F.col("team_name").isNotNull()
    return (
        appearances.dropna("all", subset=["team_name", "abbrev"])
        .select(
            *_TEAM_MATCH_KEY,
            "abbrev",
            F.when(is_named, partition_id).alias(PARTITION_COLUMN),
            "games"
        )
        .repartition("match_id")
        .withColumn("total_maps", _count_team_maps())
        .groupBy(
            *_TEAM_MATCH_KEY,
            "abbrev",
            partition_id.isNotNull().alias("is_named"),
            "total_maps"
        )
        .agg(
            F.array_distinct(F.flatten(game_lists)).alias("games"),
            F.collect_set(
                F.when(F.size("games") < F.col("total_maps"), partition_id)
            ).alias("benched"),
        )
    )


def compute_season_shares(
    appearances: DataFrame, team_col: str = "team_name", sides: DataFrame | None = None
) -> DataFrame:
    """Count player and team matches and maps in one pass, per upper-cased name and team.

    ``team_col`` is ``team_name`` or ``abbrev``. Each player's match and each team's match is
    attributed to exactly one row, so both sets of counts are additive.

    If ``sides`` from :func:`aggregate_team_sides` is given, the appearances are not shuffled.
    Players are counted within their partitions and teams from the sides, in separate rows.
    """
    if sides is not None:
        players = count_player_participation(appearances, PARTITION_COLUMN).drop(
            PARTITION_COLUMN
        )
        return players.unionByName(
            _counts(sides, team_col, *_TEAM_COUNT_COLUMNS), allowMissingColumns=True
        )

    def build_counts(
        key: str, order_col: str, output_cols: list[str]
    ) -> dict[str, Column]:
        match_window = Window.partitionBy("match_id", key)
        is_first = F.row_number().over(match_window.orderBy(order_col)) == 1
        map_count = _count_distinct_games(F.collect_set("games").over(match_window))
        return dict(
            zip(output_cols, [F.when(is_first, 1), F.when(is_first, map_count)])
        )

    counts = build_counts("name", team_col, _PLAYER_COUNT_COLUMNS) | build_counts(
        team_col, "name", _TEAM_COUNT_COLUMNS
    )
    return (
        with_uppercase_name(appearances.select("match_id", "name", team_col, "games"))
        .repartition("match_id")
        .withColumns(counts)
        .groupBy("name", team_col)
        .agg(*_sum_columns(counts))
    )


def sum_shares_by_player(shares: DataFrame) -> DataFrame:
    """Sum the matches and maps from :func:`compute_season_shares` per player name."""
    return (
        shares.dropna(subset="name")
        .groupBy("name")
        .agg(*_sum_columns(_PLAYER_COUNT_COLUMNS))
    )


def sum_shares_by_team(shares: DataFrame, team_col: str = "team_name") -> DataFrame:
    """Sum the matches and maps from :func:`compute_season_shares` per team."""
    return (
        shares.dropna(subset=team_col)
        .groupBy(team_col)
        .agg(*_sum_columns(_TEAM_COUNT_COLUMNS))
    )


def compute_match_shares(
    appearances: DataFrame, sides: DataFrame | None = None
) -> DataFrame:
    """Compute player maps, team maps and their ratio per upper-cased name, team, tag and match.

    With ``sides`` from :func:`aggregate_team_sides`, the appearances are not shuffled under
    ``allow_subset_key_joins``. Team map counts are joined only to partitions with benched players,
    since every other player's count already equals the team's.
    """
    player_key = [*get_partition_columns(appearances), "name"]
    members = with_uppercase_name(appearances.where(F.col("team_name").isNotNull()))
    if sides is None:
        members = members.withColumn("total_maps", _count_team_maps())
    else:
        benched = sides.select(
            F.explode("benched").alias(PARTITION_COLUMN), *_TEAM_MATCH_KEY, "total_maps"
        )
        members = members.join(benched, [PARTITION_COLUMN, *_TEAM_MATCH_KEY], "left")
    played_maps = _count_distinct_games(F.collect_set("games"))
    return (
        members.where(F.col("name").isNotNull())
        .groupBy(*_TEAM_MATCH_KEY, *player_key)
        .agg(
            played_maps.alias("played_maps"),
            F.coalesce(F.max("total_maps"), played_maps).alias("total_maps"),
        )
        .select(
            *player_key, "team_name", "tag", "match_id", "played_maps", "total_maps"
        )
        .withColumn("percent_play", F.col("played_maps") / F.col("total_maps"))
    )


def compute_weekly_shares(
    appearances: DataFrame, sides: DataFrame | None = None
) -> DataFrame:
    """Sum maps per player, team and week. ``percent_play`` is the mean of the per-match ratios.

    Matches in which the player did not appear are excluded from all aggregates.
    """
    return (
        compute_match_shares(appearances, sides)
        .groupBy(*get_partition_columns(appearances), "name", "team_name", "tag")
        .agg(
            F.sum("played_maps").alias("played_maps"),
            F.sum("total_maps").alias("total_maps"),
            F.avg("percent_play").alias("percent_play"),
        )
    )


def compute_weekly_workload(facts: DataFrame) -> DataFrame:
    """Count matches and maps per player id and week.

    ``match_game_keys`` counts maps using match id plus game number as the key. That key collides
    for nearby match ids, and the difference from ``maps`` shows the resulting undercount.
    """
    player_maps = facts.select("player_id", "tag", "match_id", "game").distinct()
    return player_maps.groupBy("player_id", "tag").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count("*").alias("maps"),
        F.count_distinct(F.col("match_id") + F.col("game")).alias("match_game_keys"),
    )


def join_weekly_workloads(facts: DataFrame) -> DataFrame:
    """Join each fact to all of its player's weekly workloads, giving one row per fact and week."""
    workloads = (
        compute_weekly_workload(facts)
        .withColumnRenamed("tag", "count_tag")
        .drop("maps")
    )
    lines = facts.select(
        "player_id", "match_id", "game", "hero", "tag", "team_name", "points"
    )
    return lines.join(workloads, "player_id")


def _counts(
    appearances: DataFrame, key: str, matches_col: str, maps_col: str, *group_cols: str
) -> DataFrame:
    return (
        appearances.where(F.col(key).isNotNull())
        .groupBy("match_id", key, *group_cols)
        .agg(_count_distinct_games(F.collect_set("games")).alias("maps"))
        .groupBy(key, *group_cols)
        .agg(F.count("*").alias(matches_col), F.sum("maps").alias(maps_col))
    )


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _count_team_maps() -> Column:
    return _count_distinct_games(
        F.collect_set("games").over(Window.partitionBy(*_TEAM_MATCH_KEY))
    )


def _count_distinct_games(game_lists: Column) -> Column:
    """Count the distinct games across an array of per-player game lists from one match."""
    return F.size(F.array_distinct(F.flatten(game_lists))).cast("bigint")
