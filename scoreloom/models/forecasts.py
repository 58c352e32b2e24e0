"""Forecast late-season match winners and weekly scores from early-season data."""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.matches import utc_literal
from scoreloom.models.ratings import logistic, fit_team_strengths
from scoreloom.operators.matches import team_results
from scoreloom.sources.workspace import materialize_with_metrics

# Shrink each player's skill level toward the league mean with a prior worth this many weeks.
_PRIOR_WEIGHT_WEEKS = 2
_FEATURES = ["level", "workload"]


def predict_home_win_probabilities(results: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the home win probability of each decided match at or after ``cutoff``.

    The model is trained on earlier matches. The log-odds are the difference between the teams'
    log-strengths plus the league-wide home advantage. Unseen teams default to average strength.
    """
    is_training = F.col("start_time") < utc_literal(cutoff)
    home_won = F.col("winner") == F.col("home")
    results, metrics = materialize_with_metrics(
        results,
        home_edge=F.log(
            (F.count_if(is_training & home_won) + 1)
            / (F.count_if(is_training & ~home_won) + 1)
        ),
    )
    strengths = fit_team_strengths(team_results(results.where(is_training)))
    log_strengths = strengths.select("team_name", F.log("strength"))
    log_odds = F.col("home_level") - F.col("away_level") + metrics["home_edge"]
    return (
        results.where(~is_training & F.col("winner").isNotNull())
        .join(log_strengths.toDF("home", "home_level"), "home", "left")
        .join(log_strengths.toDF("away", "away_level"), "away", "left")
        .fillna(0.0, subset=["home_level", "away_level"])
        .select(
            "match_id",
            "home",
            "away",
            home_won.alias("home_won"),
            logistic(log_odds).alias("home_probability"),
        )
    )


def count_scheduled_matches(
    fixtures: DataFrame, matches: DataFrame, player_directory: DataFrame
) -> DataFrame:
    """Count scheduled matches per upper-cased player name and week, taking the max across teams."""
    team_weeks = (
        fixtures.select("match_id", "tag")
        .distinct()
        .join(matches, "match_id")
        .select(F.explode(F.array_distinct("competitors")).alias("team_name"), "tag")
        .groupBy("team_name", "tag")
        .count()
    )
    members = player_directory.select(
        F.upper("name").alias("name"), "team_name"
    ).distinct()
    by_player = members.join(team_weeks, "team_name").groupBy("name", "tag")
    return by_player.agg(F.max("count").alias("scheduled"))


def forecast_weekly_scores(
    scores: DataFrame, scheduled: DataFrame, is_training: Column, is_test: Column
) -> DataFrame:
    """Return the actual and predicted score for each player and test week.

    Fits a linear regression on the player's skill level in the training weeks and the number of
    scheduled matches, of which only the best counts toward the score. The level is computed
    leave-one-out for training weeks, so the model learns how well it generalises to unseen weeks.
    """
    training_points = F.when(is_training, F.col("points"))
    player_weeks, metrics = materialize_with_metrics(
        scores.join(scheduled, ["name", "tag"], "left"),
        mean=F.coalesce(F.avg(training_points), F.lit(0.0)),
        varies=F.min(training_points) < F.max(training_points),
    )
    output_columns = [
        "name",
        "tag",
        F.col("points").alias("actual_points"),
        "predicted_points",
    ]
    if not metrics["varies"]:
        baseline = player_weeks.withColumn("predicted_points", F.lit(metrics["mean"]))
        return baseline.where(is_test).select(output_columns)

    residual = training_points - metrics["mean"]
    player_stats = player_weeks.groupBy("name").agg(
        F.sum(residual).alias("edge"), F.count(residual).alias("weeks")
    )
    other_weeks = F.col("weeks") - is_training.cast("int")
    level = (F.zeroifnull("edge") - F.zeroifnull(residual)) / (
        other_weeks + _PRIOR_WEIGHT_WEEKS
    )
    features = player_weeks.join(player_stats, "name").withColumns(
        {"level": level, "workload": F.log(F.greatest("scheduled", F.lit(1)))}
    )
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        features
    )
    regression = LinearRegression(
        labelCol="points",
        predictionCol="predicted_points",
        solver="normal",
        regParam=1e-3,
    )
    model = regression.fit(examples.where(is_training))
    return model.transform(examples.where(is_test)).select(output_columns)
