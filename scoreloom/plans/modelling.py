"""Jobs that fit models to season data: ratings, forecasts, clusters and recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.league import League
from scoreloom.models import forecasts, odds, profiles, ratings, trades
from scoreloom.operators import facts, owners

LAST_STAGE_START = datetime(2024, 6, 10)


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's strength from its results, adjusted for opponent strength."""
    return ratings.fit_team_strengths(League.from_tables(spark, data_dir).team_results)


def team_weekly_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating for each week of the season."""
    return ratings.compute_weekly_elo(League.from_tables(spark, data_dir).team_results)


def opponent_adjusted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate players' points per map against an average opponent, removing schedule effects."""
    league = League.from_tables(spark, data_dir)
    points_by_opponent = facts.sum_points_by_opponent(
        league.appearances(), league.team_results
    )
    return ratings.adjusted_points(points_by_opponent)


def predict_match_winner(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_STAGE_START
) -> DataFrame:
    """Predict the home win probability of each last-stage match, training on earlier results."""
    return forecasts.predict_home_win_probabilities(
        League.from_tables(spark, data_dir).results, cutoff
    )


def forecast_weekly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's weekly score in stage 4, training on stages 1 to 3."""
    league = League.from_tables(spark, data_dir)
    return forecasts.forecast_weekly_scores(
        league.weekly_scores,
        forecasts.count_scheduled_matches(
            league.fixtures, league.matches, league.directory
        ),
        is_training=F.col("tag").rlike("^S[123]"),
        is_test=F.col("tag").startswith("S4"),
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest replacements: each player's five approximate nearest neighbours by season rates."""
    return profiles.find_similar_players(
        League.from_tables(spark, data_dir).table("season_stats")
    )


def classify_player_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing player roles from season rates.

    Players whose ID is divisible by five are held out of training and also scored, for evaluation.
    """
    season_stats = League.from_tables(spark, data_dir).table("season_stats")
    return profiles.predict_roles(season_stats, held_out=F.col("player_id") % 5 == 0)


def cluster_play_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six play styles by their season rates."""
    return profiles.cluster_players(
        League.from_tables(spark, data_dir).table("season_stats")
    )


def suggest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend non-conflicting trades that raise both owners' expected lineup scores."""
    league = League.from_tables(spark, data_dir)
    return trades.recommend_swaps(league.weekly_scores, league.ownership, league.roles)


def owner_title_odds(
    spark: SparkSession, data_dir: str, weeks: int = odds.WEEKS_LEFT
) -> DataFrame:
    """Estimate each owner's expected wins and probability of finishing first or in the top half."""
    league = League.from_tables(spark, data_dir)
    return odds.simulate_title_odds(
        owners.sum_weekly_totals(league.weekly_scores, league.ownership), weeks
    )
