"""Live scoring: points per match and each player's best match of the week.

A correction can lower a total or retract a match, which a running sum or maximum cannot undo.
These jobs therefore store the current stat lines and re-aggregate whatever a batch affects.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.functions.matches import games_played
from scoreloom.functions.scoring import round_for_comparison
from scoreloom.league import League
from scoreloom.operators import facts, maps, matches
from scoreloom.operators.joins import broadcast_if_small, skew_join
from scoreloom.sources import schemas
from scoreloom.sources.schemas import FETCH_ORDER
from scoreloom.sources.workspace import materialize
from scoreloom.stores.lines import LineStore
from scoreloom.stores.table import Layout, StoredTable, partition_by_week_and_hash
from scoreloom.streaming.job import LiveJob

_MEASURES_SCHEMA = ", ".join(f"{measure} double" for measure in facts.MEASURE_COLUMNS)


class MapPoints(LiveJob):
    """Tracks each player's map count, stats and points per match, including matches in progress."""

    inputs = {"map_stats": schemas.MAP_READINGS_SCHEMA}

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._lines = LineStore(spark, f"{base_dir}/lines")
        self._scores = self._lines.table.companion(
            f"{base_dir}/scores",
            f"match_id bigint, player_id bigint, maps bigint, {_MEASURES_SCHEMA}",
        )

    def prepare(self, map_stats: DataFrame) -> DataFrame:
        return maps.map_deliveries(map_stats)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self._lines.merge(batch)
        by_player = self._lines.read_partitions(partitions).groupBy(
            "match_id", "player_id"
        )
        scores = by_player.agg(
            F.size(F.collect_set("game")).cast("bigint").alias("maps"),
            *[F.sum(measure).alias(measure) for measure in facts.MEASURE_COLUMNS],
        )
        self._scores.replace_partitions(partitions, scores)

    def read(self) -> DataFrame:
        return self._scores.read()


class WeeklyBest(LiveJob):
    """Tracks each player's top-scoring played match of each week, including ties.

    The league supplies the calendar, matches, players and teams, which must remain static.

    Match totals are stored twice. One table is partitioned by match, to find the players affected
    by a correction. The other is ranked, and partitioned by week and by the hash of ``home``, the
    team that sorts first for a player name. All rows for a name and week are then in one partition,
    and the players of one match span about two partitions.
    """

    inputs = {
        "match_details": schemas.TABLE_SCHEMAS["match_details"],
        "map_stats": schemas.MAP_READINGS_SCHEMA,
    }

    def __init__(self, spark: SparkSession, base_dir: str, league: League):
        super().__init__(spark, base_dir)
        self._league = league
        self._lines = LineStore(spark, f"{base_dir}/lines", league.weights)
        self._details = self._lines.table.companion(
            f"{base_dir}/details",
            f"match_id bigint, {schemas.FETCH_METADATA_SCHEMA}, games int",
        )
        totals_schema = f"name string, tag string, team_name string, match_id bigint, {_MEASURES_SCHEMA}"
        self._totals = self._lines.table.companion(
            f"{base_dir}/totals", f"{totals_schema}, home string"
        )
        self._ranked = StoredTable(
            spark,
            f"{base_dir}/ranked",
            f"{totals_schema}, home string, is_best boolean",
            partition_by_week_and_hash("home"),
            Layout.configured(spark, league.table("team_list").count()),
        )

    def prepare(self, match_details: DataFrame, map_stats: DataFrame) -> DataFrame:
        details = matches.filter_valid_details(match_details).select(
            "match_id", *FETCH_ORDER, games_played("games").alias("games")
        )
        return details.unionByName(
            maps.map_deliveries(map_stats), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_detail = F.col("game").isNull()
        metadata = materialize(batch.drop("teams"))
        partitions = self._details.partitions_of(metadata)
        self._lines.merge(batch.where(~is_detail))
        self._details.keep_newest(
            partitions, metadata.where(is_detail), ["match_id"], FETCH_ORDER
        )
        self._rescore(
            broadcast_if_small(metadata.select("match_id").distinct()), partitions
        )

    def read(self) -> DataFrame:
        return self._ranked.read().where("is_best").drop("home", "is_best")

    def _rescore(self, affected_matches: DataFrame, partitions: list[str]) -> None:
        """Recompute the totals of the affected matches and re-rank their players' weekly bests."""
        fixtures = self._match_weeks.join(affected_matches, "match_id", "left_semi")
        schedule = fixtures.join(self._details.read(partitions), "match_id")
        played_lines = matches.filter_to_played_maps(
            self._lines.read_partitions(partitions), schedule, "tag"
        )
        by_player = facts.sum_measures(played_lines, "match_id", "player_id", "tag")
        enriched = skew_join(by_player, self._directory, "player_id")
        new_totals = materialize(facts.match_totals(enriched, "home"))

        stored_totals = self._totals.read(partitions)
        changed_totals = stored_totals.join(
            affected_matches, "match_id", "semi"
        ).unionByName(new_totals)
        ranked_partitions = self._ranked.partitions_of(changed_totals)
        # A partition is rewritten in full, so re-ranking all of it is cheaper than filtering players.
        unaffected = self._ranked.read(ranked_partitions).join(
            affected_matches, "match_id", "anti"
        )
        rank_window = Window.partitionBy(facts.PLAYER_WEEK_KEY).orderBy(
            round_for_comparison("points").desc()
        )
        candidates = unaffected.drop("is_best").unionByName(new_totals)
        ranked = candidates.withColumn("is_best", F.rank().over(rank_window) == 1)
        # Write the ranks first: without the old totals, a replay could not tell whose total dropped.
        self._ranked.replace_partitions(ranked_partitions, ranked)
        retained_totals = stored_totals.join(affected_matches, "match_id", "anti")
        self._totals.replace_partitions(
            partitions, retained_totals.unionByName(new_totals)
        )

    @cached_property
    def _match_weeks(self) -> DataFrame:
        return materialize(self._league.fixtures.select("match_id", "tag"))

    @cached_property
    def _directory(self) -> DataFrame:
        directory = facts.filter_reportable(self._league.directory)
        home_teams = directory.groupBy("name").agg(F.min("team_name").alias("home"))
        return materialize(skew_join(directory, home_teams, "name"))
