"""Jobs that build the CSV reports from stored tables, plus two views of the player-value report."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.league import League
from scoreloom.operators import players, reports
from scoreloom.operators.facts import LINE_FIELDS
from scoreloom.plans.publishing import player_totals, publish_from_responses
from scoreloom.sources.buckets import allow_subset_key_joins, materialize_bucketed
from scoreloom.sources.tables import save_csv
from scoreloom.sources.workspace import new_scratch_path, materialize

DEFAULT_OWNER = "Velvet Otters"


def report_player_value(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each player's season fantasy value and draft owner."""
    return save_csv(League.from_tables(spark, data_dir).season_values, output)


def report_fantasy_weekly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each player's best match per week, with role, owner, playing time and main hero."""
    league = League.from_tables(spark, data_dir)
    bucket_spec = league.name_buckets
    lookups = [league.table("season_stats"), league.table("rosters")]
    with allow_subset_key_joins(spark):
        appearances = materialize_bucketed(
            bucket_spec, league.appearances("hero", "points", buckets=bucket_spec)
        )
        context = reports.week_context(appearances, *lookups)
        return save_csv(reports.fantasy_weekly(appearances, context), output)


def report_fantasy_season(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sum of each player's weekly best matches, with role, owner and playing time."""
    league = League.from_tables(spark, data_dir)
    appearances = materialize(league.appearances())
    report = reports.fantasy_season(
        appearances, league.table("season_stats"), league.table("rosters")
    )
    return save_csv(report, output)


def report_full_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write scored stats per player, map and hero, with role, owner, playing time and main hero."""
    league = League.from_tables(spark, data_dir)
    bucket_spec = league.name_buckets
    lookups = [league.table("season_stats"), league.table("rosters")]
    with allow_subset_key_joins(spark):
        appearances = materialize_bucketed(
            bucket_spec, league.appearances(*LINE_FIELDS, buckets=bucket_spec)
        )
        context = reports.week_context(appearances, *lookups)
        return save_csv(reports.full_stats(appearances, context), output, gzip=True)


def report_season_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the provider's season rates and value, with computed playing time and roster owner."""
    league = League.from_tables(spark, data_dir)
    appearances = league.appearances()
    report = reports.season_rates(
        appearances, league.season_values, league.table("rosters")
    )
    return save_csv(report, output)


def league_reports_from_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the valid raw responses, publish all five reports, and return totals per player."""
    league = League.from_tables(spark, data_dir)
    output = output or new_scratch_path(spark, "reports")
    report_store = publish_from_responses(
        league.table("feed_responses"), league, output, max_broken=None
    )
    return player_totals(report_store)


def available_players(
    spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Return the owner's draft picks and all free agents, with their season value."""
    return players.filter_available_to(
        League.from_tables(spark, data_dir).season_values, owner
    )


def player_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all players sorted by season fantasy value."""
    return save_csv(
        players.build_leaderboard(League.from_tables(spark, data_dir).season_values),
        output,
    )
