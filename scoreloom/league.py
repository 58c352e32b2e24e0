"""A season's input tables and the derived DataFrames shared by most jobs."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.scoring import STANDARD_WEIGHTS, Weights
from scoreloom.operators import facts, gathering, maps, matches, players
from scoreloom.sources import responses, schemas, sheets, tables
from scoreloom.sources.buckets import BucketSpec
from scoreloom.sources.landing import LandingZone
from scoreloom.sources.workspace import materialize

# Takes a table name and a read schema, and returns the table as a DataFrame.
SourceReader = Callable[[str, str], DataFrame]


@dataclass(frozen=True)
class League:
    """A season's data with one set of scoring weights. Tables are read lazily."""

    source: SourceReader
    weights: Weights = STANDARD_WEIGHTS

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, weights: Weights = STANDARD_WEIGHTS
    ) -> Self:
        """Create a league from a directory of ``NAME.parquet`` tables."""
        return cls(partial(tables.read_table, spark, data_dir), weights)

    @classmethod
    def from_landing(
        cls, landing: LandingZone, weights: Weights = STANDARD_WEIGHTS
    ) -> Self:
        """Create a league from the JSON responses and CSV files in a landing zone."""
        return cls(landing.read, weights)

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return self.source(name, schemas.TABLE_SCHEMAS[name])

    def narrowed(self, **transforms: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy that filters or transforms the named input tables on read."""

        def read_transformed(name: str, schema: str) -> DataFrame:
            df = self.source(name, schema)
            return transforms[name](df) if name in transforms else df

        return replace(self, source=read_transformed)

    @cached_property
    def matches(self) -> DataFrame:
        """The deduplicated match list."""
        return matches.deduplicate_matches(self.table("match_list"))

    @cached_property
    def details(self) -> DataFrame:
        """The latest valid details for each match."""
        return matches.get_latest_details(
            matches.filter_valid_details(self.table("match_details"))
        )

    @cached_property
    def calendar_weeks(self) -> DataFrame:
        """The distinct week tags of each match, whether or not it is in the match list."""
        return matches.calendar_weeks(self.table("match_calendar"))

    @cached_property
    def fixtures(self) -> DataFrame:
        """The matches that the calendar assigns to a scoring week."""
        return matches.fixtures(self.matches, self.table("match_calendar"))

    @cached_property
    def schedule(self) -> DataFrame:
        """The fixtures with their number of games played."""
        return matches.schedule(self.fixtures, self.details)

    @cached_property
    def results(self) -> DataFrame:
        """The teams, score and winner of each finished match."""
        return matches.results(self.matches, self.details)

    @cached_property
    def team_results(self) -> DataFrame:
        """The match results with one row per team and match."""
        return matches.team_results(self.results)

    @cached_property
    def directory(self) -> DataFrame:
        """Each player's team memberships."""
        return players.directory(self.table("player_list"), self.table("team_list"))

    @cached_property
    def roles(self) -> DataFrame:
        """One role per upper-cased player name."""
        return players.single_roles(self.table("season_stats"))

    @cached_property
    def ownership(self) -> DataFrame:
        """The owner-to-player mapping from the rosters."""
        return players.ownership(self.table("rosters"))

    @cached_property
    def roster_moves(self) -> DataFrame:
        """The signings, trades and releases in the uploaded roster files."""
        return sheets.roster_moves(self.table("sheet_uploads"))

    @cached_property
    def season_values(self) -> DataFrame:
        """The provider's season stats with each player's fantasy value and draft owner."""
        return players.compute_season_value(
            self.table("season_stats"), self.table("draft_picks"), self.weights
        )

    def map_deliveries(self, schema: str = schemas.MAP_READINGS_SCHEMA) -> DataFrame:
        """Return every download of a known map, reading only the fields in ``schema``."""
        return maps.map_deliveries(self.source("map_stats", schema))

    @cached_property
    def map_responses(self) -> DataFrame:
        """The accepted map responses in ``feed_responses``, parsed into download records."""
        return maps.map_deliveries(
            responses.documents(self.table("feed_responses"), "map_stats")
        )

    def map_documents(self, schema: str = schemas.MAP_READINGS_SCHEMA) -> DataFrame:
        """Return the latest document for each map, reading only the fields in ``schema``."""
        return maps.current_documents(self.map_deliveries(schema))

    @cached_property
    def lines(self) -> DataFrame:
        """One scored stat line per map, player and hero, including maps ineligible for scoring."""
        return maps.build_hero_lines(self._documents, weights=self.weights)

    def counting_maps(self, *schedule_cols: str) -> DataFrame:
        """Return the downloaded maps of played matches, with the given schedule columns."""
        return matches.counting_maps(
            self.map_deliveries(), self.schedule, *schedule_cols
        )

    @cached_property
    def facts(self) -> DataFrame:
        """The stat lines of played matches, enriched with player name, team and scoring week."""
        return facts.scored_facts(self.lines, self.counting_maps("tag"), self.directory)

    def facts_by_match(self, buckets: int) -> DataFrame:
        """Return the facts hash-partitioned by match id, each bucket in as few tasks as fit it."""
        num_partitions = buckets * math.ceil(self._tasks / buckets)
        plan = self._gathering(
            gathering.make_match_partitioner(num_partitions), num_partitions
        )
        return facts.scored_facts(
            self.lines, self.counting_maps("tag"), self.directory, plan
        )

    def appearances(
        self, *line_fields: str, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Aggregate the facts to one row per player and match, keeping each line's given fields.

        With :attr:`name_buckets` as ``buckets``, lines are partitioned directly by player name.
        """
        if buckets is None:
            return facts.appearances(
                self.lines, self.schedule, self.directory, *line_fields
            )
        directory_df = materialize(gathering.with_name_partition_id(self.directory))
        plan = self._gathering(
            gathering.make_player_partitioner(directory_df), buckets.count
        )
        return facts.appearances(
            self.lines, self.schedule, directory_df, *line_fields, gathering=plan
        )

    @cached_property
    def name_buckets(self) -> BucketSpec | None:
        """A bucket spec that co-locates rows by player name, or None if any name is skewed."""
        input_dfs = [
            self.table(name) for name in ("player_list", "season_stats", "rosters")
        ]
        if players.has_skewed_name(*input_dfs):
            return None
        parallelism = input_dfs[0].sparkSession.sparkContext.defaultParallelism
        return BucketSpec(gathering.PARTITION_COLUMN, max(parallelism, self._tasks))

    @cached_property
    def match_totals(self) -> DataFrame:
        """Each player's totals per match."""
        return facts.match_totals(self.appearances())

    @cached_property
    def weekly_scores(self) -> DataFrame:
        """Each player's fantasy score per week."""
        return facts.weekly_scores(self.match_totals)

    @cached_property
    def _documents(self) -> DataFrame:
        return self.map_documents()

    @cached_property
    def _tasks(self) -> int:
        """The number of tasks needed to bound the number of matches processed by each."""
        return max(
            1, math.ceil(self.table("match_list").count() / gathering.MATCHES_PER_TASK)
        )

    def _gathering(
        self, partitioner: gathering.Partitioner, num_partitions: int
    ) -> gathering.PartitionPlan:
        return gathering.PartitionPlan(
            maps.lineups(self._documents), partitioner, num_partitions, self.weights
        )
