"""Feed monitoring jobs: match status, map completeness and hourly traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.matches import games_played, truncate_to_hour, match_status
from scoreloom.operators.maps import map_deliveries
from scoreloom.operators.matches import filter_valid_details
from scoreloom.sources import schemas
from scoreloom.sources.schemas import FETCH_ORDER
from scoreloom.sources.workspace import cached
from scoreloom.stores.table import StoredTable, partition_by_day, partition_by_range
from scoreloom.streaming.job import LiveJob


class MatchStatus(LiveJob):
    """Tracks each match's current status and when it was first seen as played."""

    inputs = {"match_details": schemas.TABLE_SCHEMAS["match_details"]}
    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = (
            f"match_id bigint, {schemas.FETCH_METADATA_SCHEMA}, status string, games int, "
            "first_played_at timestamp_ntz"
        )
        self._statuses = StoredTable(
            spark, f"{base_dir}/statuses", schema, partition_by_range("match_id")
        )

    def prepare(self, match_details: DataFrame) -> DataFrame:
        status = match_status("games")
        games = F.greatest(games_played("games"), F.lit(0))
        state = F.struct(*FETCH_ORDER, status.alias("status"), games.alias("games"))
        played_at = F.when(status == "played", F.col("fetched_at"))
        return (
            filter_valid_details(match_details)
            .groupBy("match_id")
            .agg(
                F.max(state).alias("current"), F.min(played_at).alias("first_played_at")
            )
            .select("match_id", "current.*", "first_played_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates:
            self._statuses.replace_keys(updates.select("match_id"), updates)

    def read(self) -> DataFrame:
        return self._statuses.read()


class MatchCompleteness(LiveJob):
    """Tracks how many of each played match's maps have arrived and when the last one did."""

    inputs = {
        "match_details": schemas.TABLE_SCHEMAS["match_details"],
        "map_stats": schemas.MAP_METADATA_SCHEMA,
    }

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        # Each match has one row per received map, plus one with a null game for its latest details.
        self._arrivals = StoredTable(
            spark,
            f"{base_dir}/arrivals",
            "match_id bigint, game int, landed_at timestamp_ntz, "
            "detail struct<fetched_at timestamp_ntz, fetch_id bigint, games int>",
            partition_by_range("match_id"),
        )
        self._matches = self._arrivals.companion(
            f"{base_dir}/matches",
            "match_id bigint, games int, maps_landed bigint, complete boolean, "
            "maps_ready_at timestamp_ntz",
        )

    def prepare(self, match_details: DataFrame, map_stats: DataFrame) -> DataFrame:
        detail = F.struct(*FETCH_ORDER, games_played("games").alias("games"))
        details = filter_valid_details(match_details).select(
            "match_id", detail.alias("detail")
        )
        map_arrivals = map_deliveries(map_stats).select(
            "match_id", "game", F.col("fetched_at").alias("landed_at")
        )
        return map_arrivals.unionByName(details, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as batch_df:
            affected_matches = batch_df.select("match_id").distinct()
            partitions = self._arrivals.partitions_of(batch_df)
            merged = (
                self._arrivals.read_keys(affected_matches, partitions)
                .unionByName(batch_df)
                .groupBy("match_id", "game")
                .agg(
                    F.min("landed_at").alias("landed_at"),
                    F.max("detail").alias("detail"),
                )
            )
            self._arrivals.replace_keys(affected_matches, merged, partitions)
            completeness = _compute_completeness(
                self._arrivals.read_keys(affected_matches, partitions)
            )
            self._matches.replace_keys(affected_matches, completeness, partitions)

    def read(self) -> DataFrame:
        return self._matches.read()


class HourlyFetches(LiveJob):
    """Tracks hourly map feed metrics: duplicate deliveries, empty documents and excessive polling."""

    inputs = {"map_stats": schemas.MAP_PLAYERS_SCHEMA}

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._fetches = StoredTable(
            spark,
            f"{base_dir}/fetches",
            "hour_start timestamp_ntz, fetch_id bigint, match_id bigint, is_empty boolean, "
            "deliveries bigint",
            partition_by_day("hour_start"),
        )
        self._hours = self._fetches.companion(
            f"{base_dir}/hours",
            "hour_start timestamp_ntz, deliveries bigint, fetches bigint, empty_fetches bigint, "
            "matches bigint, top_match_fetches bigint",
        )

    def prepare(self, map_stats: DataFrame) -> DataFrame:
        return map_stats.select(
            truncate_to_hour("fetched_at").alias("hour_start"),
            "fetch_id",
            F.col("esports_match_id").alias("match_id"),
            (F.zeroifnull(F.array_size("teams")) == 0).alias("is_empty"),
            F.lit(1).alias("deliveries"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as batch_df:
            affected_hours = batch_df.select("hour_start").distinct()
            partitions = self._fetches.partitions_of(batch_df)
            # Summing counts is not idempotent, so detect a replayed batch by its id.
            if not self._fetches.has_batch(batch_id):
                merged = (
                    self._fetches.read_keys(affected_hours, partitions)
                    .unionByName(batch_df)
                    .groupBy("hour_start", "fetch_id", "match_id", "is_empty")
                    .agg(F.sum("deliveries").alias("deliveries"))
                )
                self._fetches.replace_keys(affected_hours, merged, partitions, batch_id)
            traffic = _aggregate_hourly_traffic(
                self._fetches.read_keys(affected_hours, partitions)
            )
            self._hours.replace_keys(affected_hours, traffic, partitions)

    def read(self) -> DataFrame:
        return self._hours.read()


def _compute_completeness(arrivals: DataFrame) -> DataFrame:
    played_matches = arrivals.select("match_id", "detail.games").where(
        F.col("games") > 0
    )
    expected_map_landed_at = F.when(
        F.col("game").between(1, F.col("games")), F.col("landed_at")
    )
    is_complete = F.count(expected_map_landed_at) == F.col("games")
    return (
        arrivals.join(played_matches, "match_id")
        .groupBy("match_id", "games")
        .agg(
            F.count(expected_map_landed_at).alias("maps_landed"),
            is_complete.alias("complete"),
            F.when(is_complete, F.max(expected_map_landed_at)).alias("maps_ready_at"),
        )
    )


def _aggregate_hourly_traffic(fetches: DataFrame) -> DataFrame:
    count_cols = ["deliveries", "fetches", "empty_fetches"]
    by_match = fetches.groupBy("hour_start", "match_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("fetches"),
        F.count_if("is_empty").alias("empty_fetches"),
    )
    match_fetches = F.when(F.col("match_id").isNotNull(), F.col("fetches")).otherwise(0)
    return by_match.groupBy("hour_start").agg(
        *[F.sum(col_name).alias(col_name) for col_name in count_cols],
        F.count("match_id").alias("matches"),
        F.max(match_fetches).alias("top_match_fetches"),
    )
