"""Point-in-time snapshots of the player season standings, one for each Monday.

The season is not rescored for each snapshot. A download is valid from the first Monday after it
until the first Monday after the next one, so it is flattened and scored once and carries that
validity interval. Only a player's few scores per match are then exploded across the Mondays they
cover. They are repartitioned by name first, so the exploded rows are aggregated without a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.matches import games_played
from scoreloom.functions.scoring import STANDARD_WEIGHTS, Weights, round_for_comparison
from scoreloom.operators import facts, maps, matches, participation
from scoreloom.operators.joins import skew_join, repartition_for_compute
from scoreloom.operators.maps import MAP_KEY
from scoreloom.operators.ordering import with_rank
from scoreloom.operators.selection import (
    latest,
    get_latest_without_shuffle,
    filter_top_scoring,
)
from scoreloom.sources.schemas import FETCH_ORDER
from scoreloom.sources.workspace import materialize_with_metrics

# Target average number of (appearance, Monday) pairs per task.
_PAIRS_PER_TASK = 2_000_000


def build_season_history(
    map_stats: DataFrame,
    match_details: DataFrame,
    fixtures: DataFrame,
    directory: DataFrame,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Compute points, participation and rank per ``as_of`` Monday and upper-cased name.

    A snapshot is taken on each Monday that follows a week with a download, using only data fetched
    before that day. ``previous_place`` is null for a name missing from the previous snapshot.
    """
    valid_from = F.unix_date(F.next_day(F.col("fetched_at").cast("date"), "Mon"))
    downloads = [
        df.withColumn("since", valid_from) for df in (map_stats, match_details)
    ]
    weeks = (
        downloads[0]
        .select("since")
        .union(downloads[1].select("since"))
        .dropna()
        .distinct()
    )
    snapshot_days = sorted(row.since for row in weeks.collect())
    mondays = F.lit(snapshot_days).cast("array<int>")

    tags = fixtures.select("match_id", "tag").distinct()
    versions = _build_score_versions(*downloads, weights).join(tags, "match_id")
    named_versions, metrics = materialize_with_metrics(
        skew_join(versions, directory.dropna(subset="name"), "player_id"),
        count=F.count("*"),
    )
    num_tasks = metrics["count"] * len(snapshot_days) // _PAIRS_PER_TASK + 1
    snapshots = _build_weekly_snapshots(
        repartition_for_compute(named_versions, F.upper("name"), at_least=num_tasks),
        mondays,
    )
    points = F.sum("points").alias("points")
    week_key = ["monday", "player", *facts.PLAYER_WEEK_KEY]
    reportable = facts.filter_reportable(snapshots).withColumn(
        "player", F.upper("name")
    )
    match_totals = reportable.groupBy(*week_key, "team_name", "match_id").agg(points)
    season_totals = (
        filter_top_scoring(match_totals, week_key)
        .groupBy("monday", F.col("player").alias("name"))
        .agg(points)
    )
    standings = season_totals.join(
        participation.count_player_participation(snapshots, "monday"),
        ["monday", "name"],
    )

    player_window = Window.partitionBy("name").orderBy("monday")
    in_previous_snapshot = F.lag("monday").over(player_window) == F.col("monday") - 1
    return with_rank(standings, round_for_comparison("points"), "monday").select(
        F.date_from_unix_date(mondays[F.col("monday")])
        .cast("timestamp_ntz")
        .alias("as_of"),
        "name",
        "points",
        "matches_played",
        "maps_played",
        "place",
        F.when(in_previous_snapshot, F.lag("place").over(player_window)).alias(
            "previous_place"
        ),
    )


def _build_score_versions(
    map_stats: DataFrame, match_details: DataFrame, weights: Weights
) -> DataFrame:
    """Collect the ``versions`` of each map's points per match and player, with validity intervals."""

    def valid_until(*key: str) -> Column:
        return F.lead("since").over(Window.partitionBy(*key).orderBy("since"))

    downloads = maps.map_deliveries(map_stats)
    version_key = [*MAP_KEY, "since"]
    documents = get_latest_without_shuffle([downloads], version_key, FETCH_ORDER)
    lines = maps.build_hero_lines(documents, "since", weights=weights)

    details = matches.filter_valid_details(match_details)
    match_versions = latest(details, ["match_id", "since"], FETCH_ORDER).select(
        "match_id",
        games_played("games").alias("games"),
        F.col("since").alias("first"),
        valid_until("match_id").alias("end"),
    )
    valid_intervals = (
        downloads.select(version_key)
        .distinct()
        .withColumn("until", valid_until(*MAP_KEY))
        .join(match_versions, "match_id")
        .where(F.col("game").between(1, F.col("games")))
        .withColumns(
            {"first": F.greatest("since", "first"), "end": F.least("until", "end")}
        )
        .where(F.col("end").isNull() | (F.col("first") < F.col("end")))
    )
    return (
        lines.join(valid_intervals.hint("shuffle_hash"), version_key)
        .groupBy(*version_key, "player_id", "first", "end")
        .agg(F.sum("points").alias("points"))
        .groupBy("match_id", "player_id")
        .agg(
            F.collect_list(F.struct("game", "points", "first", "end")).alias("versions")
        )
    )


def _build_weekly_snapshots(versions: DataFrame, mondays: Column) -> DataFrame:
    """Return each appearance with its ``points`` and ``games`` as of each ``monday`` index."""

    def is_current(version: Column) -> Column:
        day = F.col("day")
        return (version["first"] <= day) & (
            version["end"].isNull() | (day < version["end"])
        )

    total_points = F.aggregate("current.points", F.lit(0.0), lambda acc, x: acc + x)
    return (
        versions.select("*", F.posexplode(mondays).alias("monday", "day"))
        .withColumn("current", F.filter("versions", is_current))
        .where(F.size("current") > 0)
        .withColumns({"points": total_points, "games": F.col("current.game")})
    )
