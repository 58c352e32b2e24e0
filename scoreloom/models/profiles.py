"""Role prediction, play-style clustering and similarity search on players' six season rates."""

import warnings
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.scoring import snap_to_zero
from scoreloom.models.neighbours import find_nearest_neighbours
from scoreloom.sources.schemas import RATE_COLUMNS
from scoreloom.sources.workspace import materialize_with_metrics

_SEED = 1


class _Profiles(NamedTuple):
    """Players with a ``profile``, the size of the scaling sample, and whether any rate varies in it."""

    players: DataFrame
    size: int
    varies: bool


def find_similar_players(season_stats: DataFrame, k: int = 5) -> DataFrame:
    """Find approximate nearest neighbours by standardised rates for players with all six rates."""
    players, num_players, _ = _build_complete_profiles(season_stats)
    points = players.select(
        F.col("player_id").alias("id"), F.col("profile").alias("point")
    )
    neighbours = find_nearest_neighbours(points, num_players, len(RATE_COLUMNS), k)
    return neighbours.withColumnRenamed("id", "player_id")


def cluster_players(
    season_stats: DataFrame, num_clusters: int = 6, max_iter: int = 100
) -> DataFrame:
    """Return each player's k-means cluster by standardised rates and distance to its centroid."""
    players, _, has_variance = _build_complete_profiles(season_stats)
    if has_variance:
        features_df = players.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(k=num_clusters, seed=_SEED, maxIter=max_iter, tol=0.01)
        model = kmeans.setPredictionCol("style").fit(features_df)
        if model.summary.numIter >= max_iter:
            warnings.warn(
                f"The play styles had not settled after {max_iter} steps.", stacklevel=2
            )
        clustered = model.transform(features_df)
    else:
        clustered = players.withColumn("style", F.lit(0))

    # The model's centroids lag one iteration behind its assignments, so recompute them.
    axes = range(len(RATE_COLUMNS))
    profile = F.col("profile")
    centroid = F.col("centre")
    means = F.array(*[F.avg(profile[i]) for i in axes])
    centroids = clustered.groupBy("style").agg(means.alias("centre"))
    distance = snap_to_zero(
        F.sqrt(sum((profile[i] - centroid[i]) ** 2 for i in axes)), 1e-12
    )
    with_centroids = clustered.join(F.broadcast(centroids), "style")
    return with_centroids.select("player_id", "style", distance.alias("distance"))


def predict_roles(season_stats: DataFrame, held_out: Column) -> DataFrame:
    """Predict the role of each held-out or unlabelled player, training on the remaining players.

    The model is a multinomial logistic regression. Missing rates are imputed with the mean.
    """
    is_training = F.col("role").isNotNull() & ~held_out
    players, training_size, _ = _build_profiles(
        season_stats.select("player_id", "role", *RATE_COLUMNS).distinct(), is_training
    )
    predicted_role = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    inference_df = players.where(~is_training)
    if training_size:
        roles, logits = _fit_role_classifier(players.where(is_training))
        inference_df = inference_df.withColumn("logits", logits)
        max_logit = F.array_max("logits")
        predicted_role = F.get(
            F.lit(roles), F.array_position("logits", max_logit).cast("int") - 1
        )
        confidence = 1 / sum(
            F.exp(F.col("logits")[i] - max_logit) for i in range(len(roles))
        )
    return inference_df.select(
        "player_id",
        "role",
        predicted_role.alias("predicted_role"),
        confidence.alias("confidence"),
    )


def _fit_role_classifier(training_df: DataFrame) -> tuple[list[str], Column]:
    """Fit the classifier and return the role labels and an expression for each role's logit."""
    indexer = StringIndexer(inputCol="role", outputCol="label").fit(training_df)
    if len(indexer.labels) == 1:
        return indexer.labels, F.lit([0.0])
    features_df = indexer.transform(training_df).withColumn(
        "features", array_to_vector("profile")
    )
    model = LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-4).fit(
        features_df
    )
    coefficients = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    logits = [
        intercept
        + sum(F.col("profile")[i] * coefficient for i, coefficient in enumerate(row))
        for row, intercept in zip(coefficients.tolist(), intercepts.tolist())
    ]
    return indexer.labels, F.array(*logits)


def _build_complete_profiles(season_stats: DataFrame) -> _Profiles:
    return _build_profiles(
        season_stats.select("player_id", *RATE_COLUMNS).dropna().distinct(), F.lit(True)
    )


def _build_profiles(players: DataFrame, is_training: Column) -> _Profiles:
    """Add a ``profile`` array of rates, standardised using statistics from the training rows.

    A rate that is missing, or constant across the training rows, becomes 0.
    """
    metric_exprs = {"size": F.count_if(is_training)}
    for rate in RATE_COLUMNS:
        training_rate = F.when(is_training, F.col(rate))
        metric_exprs[f"mean_{rate}"] = F.avg(training_rate)
        metric_exprs[f"spread_{rate}"] = F.when(
            F.min(training_rate) < F.max(training_rate), F.stddev_pop(training_rate)
        )
    players, metrics = materialize_with_metrics(players, **metric_exprs)
    standardised = [
        F.zeroifnull(
            (F.col(rate) - metrics[f"mean_{rate}"]) / metrics[f"spread_{rate}"]
        )
        for rate in RATE_COLUMNS
    ]
    has_variance = any(metrics[f"spread_{rate}"] for rate in RATE_COLUMNS)
    return _Profiles(
        players.withColumn("profile", F.array(standardised)),
        metrics["size"],
        has_variance,
    )
