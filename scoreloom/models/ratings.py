"""Opponent-adjusted ratings for teams (from match results) and players (from points)."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.models.descent import minimise
from scoreloom.operators.joins import (
    MAX_BROADCAST_BYTES,
    skew_join,
    repartition_for_compute,
)
from scoreloom.sources.tables import create_empty_table
from scoreloom.sources.workspace import cached, materialize, materialize_with_metrics

# Elo: the initial rating, the maximum change per match, and the rating gap for odds of 10 to 1.
ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 32
ELO_SCALE = 400

# A gradient below this fraction of its summed terms is indistinguishable from rounding error.
_SUM_PRECISION = 1e-14


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_team_strengths(team_results: DataFrame, prior_draws: int = 4) -> DataFrame:
    """Fit Bradley-Terry strengths to within 0.5%, where s beats o with probability s / (s + o).

    As a prior, every team is credited with ``prior_draws`` draws against a team of strength 1.
    This fixes the scale and keeps the strength of an unbeaten team finite.
    """
    head_to_head = materialize(_aggregate_head_to_head(team_results))
    teams = head_to_head.groupBy("team_name").agg(
        F.sum("meetings").alias("matches"), F.sum("scored").alias("result_points")
    )

    def compute_gradients(params: DataFrame) -> DataFrame:
        opponents = params.select(
            F.col("team_name").alias("opponent"), F.col("value").alias("rival")
        )
        win_prob = logistic(F.col("value") - F.col("rival"))
        prior_win_prob = logistic(F.col("value"))
        expected = F.col("meetings") * win_prob
        gradient = (
            F.sum(expected)
            - F.col("result_points")
            + prior_draws * (prior_win_prob - 0.5)
        )
        prior_curvature = prior_draws * prior_win_prob * (1 - prior_win_prob)
        return (
            skew_join(
                skew_join(head_to_head, opponents, "opponent"), params, "team_name"
            )
            .groupBy(*params.columns)
            .agg(
                gradient.alias("gradient"),
                (F.sum(expected * (1 - win_prob)) + prior_curvature).alias("curvature"),
                (F.abs(gradient) / prior_curvature).alias("error"),
            )
        )

    log_strengths = minimise(teams, compute_gradients, tolerance=0.005, max_move=1.0)
    return log_strengths.select(*teams.columns, F.exp("value").alias("strength"))


def compute_weekly_elo(team_results: DataFrame) -> DataFrame:
    """Compute each team's Elo rating before and after every calendar week in which it played.

    All matches in a week use the ratings from the start of that week, and a team's rating moves by
    the mean of their changes. Weeks are processed sequentially, each as one parallel job.
    """
    week_start = F.trunc(F.col("start_time").cast("date"), "week")
    dated_results = team_results.withColumn("week_start", week_start).dropna(
        subset="week_start"
    )
    # Sort by week before writing so that each week's scan can skip the other weeks' files.
    head_to_head, metrics = materialize_with_metrics(
        _aggregate_head_to_head(dated_results, "week_start").orderBy(
            "week_start", "team_name", "opponent"
        ),
        weeks=F.concat_ws(
            " ", F.sort_array(F.collect_set("week_start")).cast("array<string>")
        ),
    )
    schema = (
        "team_name string, week_start date, matches bigint, rating_before double, "
        "rating_after double"
    )
    latest_ratings = create_empty_table(team_results.sparkSession, schema)
    history = [latest_ratings]
    for week in metrics["weeks"].split():
        in_week = F.col("week_start") == F.lit(week).cast("date")
        updated = _update_elo_ratings(head_to_head.where(in_week), latest_ratings)
        unchanged = latest_ratings.join(
            head_to_head.where(in_week), "team_name", "left_anti"
        )
        latest_ratings = materialize(updated.unionByName(unchanged))
        history.append(latest_ratings.where(in_week))
    return reduce(DataFrame.unionByName, history)


def adjusted_points(points_by_opponent: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Estimate each player's points per map against an average opponent.

    Points per map are modelled as the overall mean plus a player effect and an opponent effect,
    fitted by least squares with a ridge ``penalty``. Given the opponent effects, the player effects
    have a closed form, so only the opponent effects are optimised iteratively.
    """
    matchups, metrics = materialize_with_metrics(
        points_by_opponent.groupBy("player_id", "opponent").agg(
            F.sum("maps").alias("maps"), F.sum("points").alias("points")
        ),
        mean=F.coalesce(F.sum("points") / F.sum("maps"), F.lit(0.0)),
    )
    maps, mean = F.col("maps"), metrics["mean"]
    weight = F.sum(maps) + penalty
    residual = F.col("points") - maps * (mean + F.col("value"))
    teams, team_metrics = materialize_with_metrics(
        matchups.select("opponent").distinct(),
        size=F.zeroifnull(F.sum(64 + F.octet_length("opponent"))),
    )
    # This partitioning is reused by every iteration, as long as the effects can be broadcast.
    by_player = repartition_for_compute(matchups, "player_id").sortWithinPartitions(
        "player_id"
    )

    def join_opponent_effects(df: DataFrame, opponents: DataFrame) -> DataFrame:
        effects = opponents.select("opponent", "value")
        if team_metrics["size"] <= MAX_BROADCAST_BYTES:
            return df.join(F.broadcast(effects), "opponent")
        return skew_join(df, effects, "opponent")

    def compute_gradients(params: DataFrame) -> DataFrame:
        player_window = Window.partitionBy("player_id")
        player_effect = F.sum(residual).over(player_window) / (
            F.sum(maps).over(player_window) + penalty
        )
        fitted = maps * F.col("adjusted_points")
        excess = F.sum(fitted - F.col("points"))
        rounding_error = _SUM_PRECISION * F.sum(F.abs(fitted) + F.abs("points"))
        return (
            join_opponent_effects(by_player, params)
            .withColumn("adjusted_points", mean + player_effect)
            .groupBy("opponent")
            .agg(
                excess.alias("excess"),
                rounding_error.alias("noise"),
                weight.alias("curvature"),
            )
            .join(params, "opponent")
            .withColumn(
                "gradient", F.col("excess") + F.col("curvature") * F.col("value")
            )
            .withColumn("error", (F.abs("gradient") - F.col("noise")) / penalty)
        )

    with cached(by_player):
        opponents = minimise(teams, compute_gradients, tolerance=1e-4)
    return (
        join_opponent_effects(matchups, opponents)
        .groupBy("player_id")
        .agg(
            F.sum(maps).alias("maps"),
            (F.sum("points") / F.sum(maps)).alias("mean_points"),
            (mean + F.sum(residual) / weight).alias("adjusted_points"),
        )
    )


def _aggregate_head_to_head(team_results: DataFrame, *period_cols: str) -> DataFrame:
    return team_results.groupBy(*period_cols, "team_name", "opponent").agg(
        F.count("*").alias("meetings"), F.sum("result").alias("scored")
    )


def _update_elo_ratings(
    head_to_head: DataFrame, latest_ratings: DataFrame
) -> DataFrame:
    ratings = latest_ratings.select("team_name", "rating_after")
    team_rating = F.col("rating_before")
    opponent_rating = F.col("rival")
    expected = F.col("meetings") / (
        1 + F.pow(10.0, (opponent_rating - team_rating) / ELO_SCALE)
    )
    change = ELO_K_FACTOR * F.sum(F.col("scored") - expected) / F.sum("meetings")
    with_opponent_rating = skew_join(
        head_to_head, ratings.toDF("opponent", "rival"), "opponent", "left"
    )
    return (
        skew_join(
            with_opponent_rating,
            ratings.toDF("team_name", "rating_before"),
            "team_name",
            "left",
        )
        .fillna(ELO_INITIAL_RATING, subset=["rating_before", "rival"])
        .groupBy("team_name", "week_start", team_rating)
        .agg(
            F.sum("meetings").alias("matches"),
            (team_rating + change).alias("rating_after"),
        )
    )
