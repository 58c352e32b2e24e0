"""Fantasy league operators: weekly scores, standings, line-ups and ownership history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.scoring import round_for_comparison
from scoreloom.operators.joins import skew_join
from scoreloom.operators.ordering import OrderedRows, with_rank, with_rank_stats
from scoreloom.operators.players import FREE_AGENT
from scoreloom.operators.selection import top_n_per_group, latest

SLOTS_PER_ROLE = 2


def sum_weekly_totals(scores: DataFrame, ownership: DataFrame) -> DataFrame:
    """Sum player points per owner and week, and identify the top-scoring player."""
    roster_sizes = ownership.groupBy("fantasy_team").agg(
        F.count("*").alias("roster_size")
    )
    weekly_totals = (
        scores.join(ownership, "name")
        .groupBy("fantasy_team", "tag")
        .agg(
            F.count("*").alias("players"),
            F.sum("points").alias("points"),
            F.min_by("name", F.struct(-round_for_comparison("points"), "name")).alias(
                "top_player"
            ),
        )
    )
    return weekly_totals.join(roster_sizes, "fantasy_team").select(
        "fantasy_team", "tag", "players", "roster_size", "points", "top_player"
    )


def compute_standings(weekly_totals: DataFrame) -> DataFrame:
    """Compute all-play standings, in which every owner faces every other owner each week.

    An owner's weekly rank gives the number of owners who beat them, so no self-join is needed.
    """
    scores = weekly_totals.select("fantasy_team", "tag", "points")
    losses = F.col("place") - 1
    draws = F.col("tied") - 1
    season_records = (
        with_rank_stats(scores, round_for_comparison("points"), "tag")
        .groupBy("fantasy_team")
        .agg(
            F.count("*").alias("weeks"),
            F.sum("points").alias("points"),
            F.sum(F.col("field_size") - 1 - losses - draws).alias("wins"),
            F.sum(draws).alias("draws"),
            F.sum(losses).alias("losses"),
        )
    )
    return with_rank(season_records, F.col("wins"))


def select_best_lineups(
    scores: DataFrame,
    ownership: DataFrame,
    roles: DataFrame,
    slots: int = SLOTS_PER_ROLE,
) -> DataFrame:
    """Select the highest-scoring players per owner, week and role."""
    owned_scores = skew_join(skew_join(ownership, roles, "name"), scores, "name")
    group_cols = ["fantasy_team", "tag", "role"]
    starters = top_n_per_group(
        owned_scores, group_cols, _order_by_points_desc(), slots, "slot"
    )
    return starters.select(*group_cols, "slot", "name", "points")


def select_top_free_agents(
    scores: DataFrame, ownership: DataFrame, roles: DataFrame, limit: int = 10
) -> DataFrame:
    """Select the highest-scoring unowned players per week and role."""
    owned_names = ownership.select("name").distinct()
    free_agents = scores.join(roles.join(owned_names, "name", "left_anti"), "name")
    ranked = top_n_per_group(
        free_agents, ["tag", "role"], _order_by_points_desc(), limit, "place"
    )
    return ranked.select("tag", "role", "place", "name", "points")


def compute_trade_gains(
    scores: DataFrame, drafted: DataFrame, rostered: DataFrame
) -> DataFrame:
    """Compute each owner's season points from players signed since the draft, minus those released.

    ``drafted`` is the ownership at the draft and ``rostered`` is the current ownership.
    """
    season_totals = scores.groupBy("name").agg(F.sum("points").alias("points"))
    ownership_diff = drafted.withColumn("drafted", F.lit(True)).join(
        rostered.withColumn("rostered", F.lit(True)), ["name", "fantasy_team"], "full"
    )
    is_signed = F.col("drafted").isNull()
    is_released = F.col("rostered").isNull()
    return (
        skew_join(ownership_diff, season_totals, "name", "left")
        .groupBy("fantasy_team")
        .agg(
            F.count_if(~is_signed & ~is_released).alias("kept"),
            F.count_if(is_signed).alias("signed"),
            F.count_if(is_released).alias("released"),
            F.zeroifnull(F.sum(F.when(is_signed, F.col("points")))).alias(
                "signed_points"
            ),
            F.zeroifnull(F.sum(F.when(is_released, F.col("points")))).alias(
                "released_points"
            ),
        )
        .withColumn("net_points", F.col("signed_points") - F.col("released_points"))
    )


def build_ownership_periods(moves: DataFrame) -> DataFrame:
    """Build each player's ownership history (SCD Type 2), with ``valid_to`` exclusive."""
    changes = (
        OrderedRows.of(_resolve_moves(moves), ["player"], ["time"])
        .before("previous", F.max, F.struct("time", "fantasy_team"))
        .where(~F.col("fantasy_team").eqNullSafe(F.col("previous.fantasy_team")))
    )
    periods = changes.after("valid_to", F.min, F.col("time")).rows
    return periods.select(
        "player", F.col("time").alias("valid_from"), "valid_to", "fantasy_team"
    )


def attribute_points_as_of(
    totals: DataFrame, fixtures: DataFrame, moves: DataFrame
) -> DataFrame:
    """Sum points per owner and week, attributing each match to the player's owner at its start.

    The as-of join unions moves and matches into one timeline per player and forward-fills the
    owner. Unlike a range join, this stays linear for a player with many moves and many matches.
    """
    start_times = fixtures.select(
        "match_id", F.col("start_time").alias("time")
    ).distinct()
    match_points = (
        totals.join(start_times, "match_id")
        .groupBy(F.upper("name").alias("player"), "time", "tag")
        .agg(F.count("*").alias("player_matches"), F.sum("points").alias("points"))
    )
    # Nulls sort first: a match with no start time precedes all moves, and a move (null tag)
    # precedes any match with the same timestamp.
    timeline = match_points.unionByName(_resolve_moves(moves), allowMissingColumns=True)
    move = F.when(F.col("tag").isNull(), F.struct("time", "fantasy_team"))
    attributed = OrderedRows.of(timeline, ["player"], ["time", "tag"]).before(
        "last", F.max, move
    )
    owner = F.coalesce("last.fantasy_team", F.lit(FREE_AGENT))
    return (
        attributed.rows.where(F.col("tag").isNotNull())
        .groupBy(owner.alias("fantasy_team"), "tag")
        .agg(
            F.sum("player_matches").alias("player_matches"),
            F.count_distinct("player").alias("players"),
            F.sum("points").alias("points"),
        )
    )


def _order_by_points_desc() -> list[Column]:
    return [round_for_comparison("points").desc(), F.asc("name")]


def _resolve_moves(moves: DataFrame) -> DataFrame:
    """Deduplicate moves to one owner per player and upload time, keeping the last uploaded line."""
    valid_moves = moves.where(F.col("player").isNotNull())
    return latest(
        valid_moves, ["player", "uploaded_at"], ["upload_id", "line_no"]
    ).select(
        "player",
        F.col("uploaded_at").alias("time"),
        F.coalesce("fantasy_team", F.lit(FREE_AGENT)).alias("fantasy_team"),
    )
