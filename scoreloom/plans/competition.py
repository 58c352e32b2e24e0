"""Jobs for the real league's matches, teams, heroes and line-ups."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.matches import games_played
from scoreloom.league import League
from scoreloom.operators import facts, heroes, maps, matches, teammates, teams
from scoreloom.sources import schemas
from scoreloom.sources.tables import save_table


def match_opponents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each team's fixtures: one row per competitor with its opponent, sorted by match."""
    fixtures = matches.pair_opponents(League.from_tables(spark, data_dir).matches)
    return save_table(fixtures.orderBy("match_id", "pos"), output)


def match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's latest scores, one row per side."""
    league = League.from_tables(spark, data_dir)
    return matches.explode_scores(league.matches, league.details)


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sides, score and winner of every played match."""
    return League.from_tables(spark, data_dir).results


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the league standings, with map records and longest winning streaks."""
    return teams.compute_standings(League.from_tables(spark, data_dir).team_results)


def points_allowed_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fantasy points each team allows per match by role, to find favourable match-ups."""
    league = League.from_tables(spark, data_dir)
    points_by_opponent = facts.sum_points_by_opponent(
        league.appearances(), league.team_results
    )
    return teams.compute_points_allowed(
        points_by_opponent, league.table("season_stats")
    )


def points_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up points by team, week and hero, with subtotals and a grand total for drill-down."""
    return teams.points_rollup(League.from_tables(spark, data_dir).facts)


def hero_pick_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's weekly pick rate and points."""
    league = League.from_tables(spark, data_dir)
    return heroes.compute_pick_rates(league.lines, league.calendar_weeks)


def frequent_hero_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hero combinations used by at least 2% of sides."""
    return heroes.find_frequent_hero_sets(
        _load_sides(spark, data_dir, schemas.MAP_HEROES_SCHEMA)
    )


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate points quantiles per hero, as benchmarks for typical, good and exceptional scores."""
    return heroes.estimate_points_quantiles(League.from_tables(spark, data_dir).lines)


def approx_hero_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write weekly sketches of each hero's players, and estimate distinct players from them alone."""
    league = League.from_tables(spark, data_dir)
    sketches = heroes.build_reach_sketches(league.lines, league.calendar_weeks)
    return heroes.estimate_reach(save_table(sketches, output))


def approx_top_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common starting compositions, with approximate counts."""
    return heroes.estimate_top_compositions(
        _load_sides(spark, data_dir, schemas.MAP_HEROES_SCHEMA)
    )


def composition_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matches and maps won by the teams that started each composition."""
    league = League.from_tables(spark, data_dir)
    played_games = league.details.select(
        "match_id", games_played("games").alias("games")
    )
    lineups = league.map_deliveries(schemas.MAP_LINEUPS_SCHEMA)
    sides = maps.sides(
        maps.current_documents(lineups, matches.counting_maps(lineups, played_games))
    )
    return heroes.composition_results(sides, league.results, league.directory)


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of players connected through shared line-ups, across loans and transfers."""
    return teammates.find_teammate_groups(
        _load_sides(spark, data_dir, schemas.MAP_PLAYERS_SCHEMA)
    )


def _load_sides(spark: SparkSession, data_dir: str, schema: str) -> DataFrame:
    return maps.sides(League.from_tables(spark, data_dir).map_documents(schema))
