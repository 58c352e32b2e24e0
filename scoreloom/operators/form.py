"""Player performance metrics: form, consistency, playing-time trends and upcoming matches.

The windows here run over one row per player and week, so the season's length bounds their size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.scoring import (
    STANDARD_WEIGHTS,
    Weights,
    round_for_comparison,
    stat_line_points,
    snap_to_zero,
)
from scoreloom.operators import maps
from scoreloom.operators.ordering import with_rank
from scoreloom.operators.quantiles import exact_quantiles
from scoreloom.sources.schemas import STATS
from scoreloom.sources.workspace import materialize

SCORING_SCHEMES = {
    "standard": STANDARD_WEIGHTS,
    "slayer": Weights(eliminations=1.0, healing=0.5),
    "survivor": Weights(deaths=-1.0),
}


def compute_weekly_form(scores: DataFrame, recent_weeks: int = 3) -> DataFrame:
    """Add the previous score, rolling mean and running total to each weekly score."""
    season_window = Window.partitionBy("name").orderBy("tag")
    rolling_window = season_window.rowsBetween(1 - recent_weeks, Window.currentRow)
    cumulative_window = season_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return scores.withColumns(
        {
            "previous_points": F.lag("points").over(season_window),
            "recent_mean": F.avg("points").over(rolling_window),
            "running_points": F.sum("points").over(cumulative_window),
        }
    )


def compute_consistency(lines: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and exact p10/p50/p90 of each player's points per map."""
    scores = materialize(maps.sum_map_scores(lines).select("player_id", "points"))
    moments = scores.groupBy("player_id").agg(
        F.count("*").alias("maps"),
        F.avg("points").alias("mean_points"),
        snap_to_zero(F.stddev_samp("points"), 1e-4).alias("spread"),
    )
    quantiles = {"floor_points": 0.1, "median_points": 0.5, "ceiling_points": 0.9}
    return moments.join(
        exact_quantiles(scores, "player_id", "points", quantiles), "player_id"
    )


def compute_share_trend(weekly_shares: DataFrame) -> DataFrame:
    """Compute each player's latest share of team maps, earlier mean share and trend slope."""
    newest_first = Window.partitionBy("name", "team_name").orderBy(F.desc("tag"))
    weeks_ago = F.col("weeks_ago")
    share = F.col("percent_play")
    return (
        weekly_shares.withColumn("weeks_ago", F.row_number().over(newest_first) - 1)
        .groupBy("name", "team_name")
        .agg(
            F.count("*").alias("weeks"),
            F.max("tag").alias("latest_tag"),
            F.min_by(share, weeks_ago).alias("latest_share"),
            F.avg(F.when(weeks_ago > 0, share)).alias("earlier_share"),
            snap_to_zero(F.regr_slope(share, -weeks_ago), 1e-9).alias("slope"),
        )
    )


def rescore(
    tagged_lines: DataFrame, directory: DataFrame, schemes: dict[str, Weights]
) -> DataFrame:
    """Compute season totals and ranks under each scheme, and the rank change from the first scheme.

    Points are linear in the stats, so the lines are summed per match once for all schemes. Teams
    do not affect the result, so the directory is only used to filter players at the end.
    """
    per_match = tagged_lines.groupBy("player_id", "tag", "match_id").agg(
        *[F.sum(stat).alias(stat) for stat in STATS]
    )
    best_per_scheme = [
        F.struct(
            F.lit(name).alias("scheme"),
            F.max(stat_line_points(weights)).alias("points"),
        )
        for name, weights in schemes.items()
    ]
    season_totals = (
        per_match.groupBy("player_id", "tag")
        .agg(F.array(*best_per_scheme).alias("best"))
        .select("player_id", F.inline("best"))
        .groupBy("scheme", "player_id")
        .agg(snap_to_zero(F.sum("points"), 1e-4).alias("points"))
        .join(directory, "player_id", "left_semi")
        .select("scheme", "player_id", "points")
    )
    baseline_rank = F.max(
        F.when(F.col("scheme") == next(iter(schemes)), F.col("place"))
    )
    return with_rank(
        season_totals, round_for_comparison("points"), "scheme"
    ).withColumn(
        "places_gained",
        baseline_rank.over(Window.partitionBy("player_id")) - F.col("place"),
    )


def get_upcoming_matches(
    schedule: DataFrame, matches: DataFrame, directory: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count each player's unplayed matches per team and week, and add their mean points per match."""
    unplayed_matches = schedule.where(F.col("games") <= 0).select(
        "match_id", "tag", "start_time"
    )
    team_weeks = (
        unplayed_matches.distinct()
        .join(matches, "match_id")
        .withColumn("team_name", F.explode(F.array_distinct("competitors")))
        .groupBy("team_name", "tag")
        .agg(
            F.count("*").alias("open_matches"), F.min("start_time").alias("first_start")
        )
    )
    player_means = (
        maps.sum_map_scores(lines)
        .join(schedule.where(F.col("games") > 0), "match_id", "left_semi")
        .groupBy("player_id")
        .agg((F.sum("points") / F.count_distinct("match_id")).alias("mean_points"))
    )
    members = directory.select("player_id", "team_name").distinct()
    return members.join(team_weeks, "team_name").join(player_means, "player_id", "left")
