"""Jobs for fantasy owners: scores, standings, and analysis for lineup and roster decisions."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.scoring import Weights
from scoreloom.league import League
from scoreloom.operators import form, maps, owners, participation, players


def owner_weekly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each owner's points per week from their players' best matches."""
    league = League.from_tables(spark, data_dir)
    return owners.sum_weekly_totals(league.weekly_scores, league.ownership)


def owner_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fantasy standings, with every owner playing every other owner each week."""
    return owners.compute_standings(owner_weekly_scores(spark, data_dir))


def owner_points_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum points per owner and week, using player ownership as of each match's start time."""
    league = League.from_tables(spark, data_dir)
    return owners.attribute_points_as_of(
        league.match_totals, league.fixtures, league.roster_moves
    )


def owner_trade_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season points each owner gained or lost relative to their drafted roster."""
    league = League.from_tables(spark, data_dir)
    draft_ownership = players.ownership(league.table("draft_picks"))
    return owners.compute_trade_gains(
        league.weekly_scores, draft_ownership, league.ownership
    )


def best_weekly_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each owner's best possible lineup for each week, with two players per role."""
    league = League.from_tables(spark, data_dir)
    return owners.select_best_lineups(
        league.weekly_scores, league.ownership, league.roles
    )


def top_free_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top ten unowned players per role and week."""
    league = League.from_tables(spark, data_dir)
    return owners.select_top_free_agents(
        league.weekly_scores, league.ownership, league.roles
    )


def value_over_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's value over the best free agent in the same role."""
    league = League.from_tables(spark, data_dir)
    return players.compute_replacement_value(
        league.table("season_stats"), league.ownership
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players' weekly scores with the previous score, three-week mean and running total."""
    return form.compute_weekly_form(League.from_tables(spark, data_dir).weekly_scores)


def player_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the floor, median, ceiling and spread of each player's points per map."""
    return form.compute_consistency(League.from_tables(spark, data_dir).lines)


def play_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend in each player's share of playing time."""
    shares = participation.compute_weekly_shares(
        League.from_tables(spark, data_dir).appearances()
    )
    return form.compute_share_trend(shares)


def rescore_with_weights(
    spark: SparkSession, data_dir: str, schemes: dict[str, Weights] | None = None
) -> DataFrame:
    """Compute season totals and ranks per scoring scheme, using the first as the baseline."""
    league = League.from_tables(spark, data_dir)
    tagged_lines = maps.join_on_map_key(league.lines, league.counting_maps("tag"))
    return form.rescore(tagged_lines, league.directory, schemes or form.SCORING_SCHEMES)


def upcoming_player_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's unplayed matches by week, with their typical points per match."""
    league = League.from_tables(spark, data_dir)
    return form.get_upcoming_matches(
        league.schedule, league.matches, league.directory, league.lines
    )
