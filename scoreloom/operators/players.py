"""Player operators: teams, roles, owners and season value.

The manually maintained lists identify players by name only. Names are matched in upper case and
are never trimmed or otherwise cleaned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import scoring
from scoreloom.functions.scoring import (
    STANDARD_WEIGHTS,
    Weights,
    round_for_comparison,
    snap_to_zero,
)
from scoreloom.operators.joins import ROWS_PER_SALT, salted_join, skew_join
from scoreloom.operators.ordering import with_rank, with_rank_stats

# Fill value used in the reports for a null owner, and for any other null string.
FREE_AGENT = "FreeAgent"


def directory(player_list: DataFrame, team_list: DataFrame) -> DataFrame:
    """Return each distinct team membership, joined to every name listed for that team."""
    memberships = player_list.select(
        F.col("id").alias("player_id"),
        "name",
        F.explode("teams.team.id").alias("team_id"),
    )
    teams = team_list.select(
        F.col("competitor.id").alias("team_id"),
        F.col("competitor.name").alias("team_name"),
        F.col("competitor.abbreviated_name").alias("abbrev"),
    )
    player_teams = memberships.distinct().join(teams.distinct(), "team_id", "left")
    return player_teams.select("player_id", "name", "team_id", "team_name", "abbrev")


def get_listed_roles(season_stats: DataFrame) -> DataFrame:
    """Return the upper-cased ``name`` and the ``role`` of each season row, keeping duplicates."""
    return season_stats.select(F.upper("name").alias("name"), "role").dropna(
        subset="name"
    )


def single_roles(season_stats: DataFrame) -> DataFrame:
    """Keep one non-null ``role`` per upper-cased name: the first in code point order."""
    return (
        get_listed_roles(season_stats)
        .dropna()
        .groupBy("name")
        .agg(F.min("role").alias("role"))
    )


def get_listed_owners(rosters: DataFrame) -> DataFrame:
    """Return the upper-cased ``name`` and the ``fantasy_team`` of each roster row."""
    return rosters.select(F.upper("player").alias("name"), "fantasy_team").dropna(
        subset="name"
    )


def ownership(rosters: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of upper-cased ``name`` and ``fantasy_team``."""
    return get_listed_owners(rosters).dropna().distinct()


def has_skewed_name(
    player_list: DataFrame, season_stats: DataFrame, rosters: DataFrame
) -> bool:
    """Check whether any name has too many player, role and owner rows for a single task."""
    players = player_list.select(F.upper("name").alias("name")).dropna()
    lookups = (
        get_listed_roles(season_stats).union(get_listed_owners(rosters)).select("name")
    )
    counts = players.union(lookups).groupBy("name").count()
    return not counts.where(F.col("count") > ROWS_PER_SALT).isEmpty()


def compute_season_value(
    season_stats: DataFrame, draft_picks: DataFrame, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Add the fantasy value to each season row, repeating the row for each matching draft pick."""
    normalized_stats = season_stats.withColumn("name", F.upper("name"))
    picks = draft_picks.select(F.col("player").alias("name"), "fantasy_team")
    return (
        salted_join(normalized_stats, picks, "name")
        .select(
            *sorted(season_stats.columns),
            "fantasy_team",
            scoring.points_per_10m(weights).alias("points10m"),
            scoring.minutes_played().alias("minutes_played"),
            scoring.season_points(weights).alias("total_points"),
        )
        .fillna(FREE_AGENT)
    )


def filter_available_to(season_values: DataFrame, owner: str) -> DataFrame:
    """Filter to the owner's players and the free agents."""
    return season_values.where(F.col("fantasy_team").isin(owner, FREE_AGENT))


def build_leaderboard(season_values: DataFrame) -> DataFrame:
    """Rank all players by season value. Ties share a rank, and nulls sort last."""
    columns = ["player_id", "name", "role", "fantasy_team", "total_points"]
    ranked = with_rank(
        season_values.select(columns), round_for_comparison("total_points")
    )
    return ranked.select("place", *columns).orderBy("place", "name")


def compute_replacement_value(
    season_stats: DataFrame, ownership: DataFrame, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Compare each player's season value with that of the best unowned player in the same role."""
    players = season_stats.select(
        "player_id",
        F.upper("name").alias("name"),
        "role",
        scoring.season_points(weights).alias("total_points"),
    )
    owned_names = ownership.select("name", F.lit(True).alias("owned")).distinct()
    player_pool = skew_join(
        players.dropna().distinct(), owned_names, "name", "left"
    ).fillna(False)
    ranked = with_rank_stats(player_pool, round_for_comparison("total_points"), "role")
    replacement_levels = (
        player_pool.where(~F.col("owned"))
        .groupBy("role")
        .agg(F.max("total_points").alias("replacement_points"))
    )
    num_at_or_below = F.col("field_size") - F.col("place") + 1
    return skew_join(ranked, replacement_levels, "role", "left").select(
        "player_id",
        "role",
        "owned",
        "total_points",
        "replacement_points",
        snap_to_zero(F.col("total_points") - F.col("replacement_points"), 1e-4).alias(
            "surplus"
        ),
        (num_at_or_below / F.col("field_size")).alias("role_percentile"),
    )
