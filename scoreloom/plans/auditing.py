"""Data-quality jobs that find input problems causing dropped, merged or incorrect report rows."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.league import League
from scoreloom.operators import audits, names


def missing_map_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the maps of played matches that need to be fetched or refetched."""
    league = League.from_tables(spark, data_dir)
    return audits.missing_maps(league.schedule, league.map_deliveries())


def dropped_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stat lines that the reports silently drop, by reason."""
    league = League.from_tables(spark, data_dir)
    return audits.dropped_lines(
        league.lines,
        league.matches,
        league.schedule,
        league.table("player_list"),
        league.directory,
    )


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar errors that drop matches or assign them to the wrong week."""
    league = League.from_tables(spark, data_dir)
    return audits.calendar_problems(league.matches, league.table("match_calendar"))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct players that the reports merge because their upper-cased names collide."""
    league = League.from_tables(spark, data_dir)
    return names.find_name_collisions(
        league.table("player_list"), league.table("season_stats")
    )


def repeated_names_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names whose duplicate season or roster rows cause join fan-out in the reports."""
    league = League.from_tables(spark, data_dir)
    return names.find_duplicate_names(
        league.table("season_stats"), league.table("rosters")
    )


def team_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose points the reports attribute to a team that was not in the match."""
    league = League.from_tables(spark, data_dir)
    return audits.stray_appearances(league.appearances(), league.matches)


def roster_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest player names within one edit of each unmatched roster name."""
    league = League.from_tables(spark, data_dir)
    return names.suggest_name_corrections(
        league.table("rosters"), league.table("player_list")
    )


def draft_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players kept, traded, dropped or picked up between the draft and the rosters."""
    league = League.from_tables(spark, data_dir)
    return names.find_owner_changes(
        league.table("draft_picks"), league.table("rosters")
    )


def season_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each player's season value from the provider with the points computed from maps."""
    league = League.from_tables(spark, data_dir)
    return audits.reconcile_season(league.table("season_stats"), league.lines)


def stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose points changed between the first and latest download of each map."""
    return audits.corrections(League.from_tables(spark, data_dir).map_deliveries())


def stat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stat lines whose points are outliers for the hero, before they affect weekly results."""
    return audits.outliers(League.from_tables(spark, data_dir).lines)


def best_points_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches returned when each weekly maximum is looked up by score alone."""
    return audits.score_collisions(League.from_tables(spark, data_dir).match_totals)
