"""Jobs that transform downloaded data into the fantasy scoring tables used by the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.league import League
from scoreloom.operators import facts, maps, participation, wide
from scoreloom.sources.tables import append_table, save_csv, save_table
from scoreloom.sources.workspace import new_scratch_path, materialize


def match_schedule(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each match's label, start time, scoring week and number of played maps as CSV."""
    return save_csv(League.from_tables(spark, data_dir).schedule, output)


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team memberships, with the team's name and abbreviation."""
    return League.from_tables(spark, data_dir).directory


def stat_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest document of each played map to one row per stat reading."""
    league = League.from_tables(spark, data_dir)
    return maps.explode_readings(
        maps.current_documents(league.map_deliveries(), league.counting_maps())
    )


def map_hero_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scored stat line per map, player and hero, whether or not the match counts."""
    return League.from_tables(spark, data_dir).lines


def wide_stats_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stat lines pivoted to one column per stat, and return a summary of those columns.

    Columns are split across the tables ``group-1``, ``group-2`` and so on. The ``stats`` table
    maps each column to its group.
    """
    output = output or new_scratch_path(spark, "wide")
    group_dfs = wide.pivot_stats(League.from_tables(spark, data_dir).map_documents())
    for group_number, group_df in enumerate(group_dfs, start=1):
        summary_df = wide.describe_stats(
            save_table(group_df, f"{output}/group-{group_number}")
        )
        write_table = save_table if group_number == 1 else append_table
        stats_df = write_table(
            summary_df.withColumn("group", F.lit(group_number)), f"{output}/stats"
        )
    return stats_df.drop("group")


def scored_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table: points per player, map and hero for played matches."""
    return save_table(League.from_tables(spark, data_dir).facts, output)


def match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stats and points per match, summed over maps and heroes."""
    return League.from_tables(spark, data_dir).match_totals


def weekly_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each player's top-scoring match per week, which determines their weekly score."""
    return facts.select_best_matches(League.from_tables(spark, data_dir).match_totals)


def weekly_hero_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum points per player, week and hero across all matches."""
    return facts.sum_hero_points(League.from_tables(spark, data_dir).facts)


def weekly_main_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each player's main hero per week: the one that earned them the most points."""
    return facts.select_main_heroes(League.from_tables(spark, data_dir).facts)


def match_play_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the team's maps that each player played in each match."""
    return participation.compute_match_shares(
        League.from_tables(spark, data_dir).appearances()
    )


def weekly_play_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the team's maps that each player played in each week."""
    return participation.compute_weekly_shares(
        League.from_tables(spark, data_dir).appearances()
    )


def player_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches and maps each player played over the season."""
    return participation.count_player_participation(
        League.from_tables(spark, data_dir).appearances()
    )


def team_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches and maps each team played over the season."""
    return participation.count_team_participation(
        League.from_tables(spark, data_dir).appearances()
    )


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and maps per player and week."""
    return participation.compute_weekly_workload(
        League.from_tables(spark, data_dir).facts
    )


def facts_with_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to its player's match and map counts for every week of the season."""
    return participation.join_weekly_workloads(
        materialize(League.from_tables(spark, data_dir).facts)
    )
