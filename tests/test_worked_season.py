"""Tests for the scoring rules, using a small season with hand-calculated results."""

from datetime import datetime

import pytest

from scoreloom import League, Weights
from scoreloom.plans import auditing, reports, scoring
from tests.comparing import assert_rows_equal
from tests.seasons import (
    SEASON_START,
    make_match_detail,
    make_map_document,
    make_season_stats,
    make_player_line,
    match,
    make_player,
    make_calendar_entry,
    make_example_season,
    write_season,
)


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    return write_season(tmp_path_factory.mktemp("worked"), **make_example_season())


def test_weekly_report_keeps_tied_matches_and_tied_main_heroes(spark, worked):
    report = reports.report_fantasy_weekly(spark, worked)
    assert_rows_equal(
        report.select(
            "name", "tag", "points", "played_maps", "total_maps", "percent_play", "main"
        ),
        [
            ("ANN", "S1W1", 11.0, 3, 6, 0.625, "h1"),
            ("ANN", "S1W1", 11.0, 3, 6, 0.625, "h2"),
            ("ANN", "S1W2", 2.0, 1, 1, 1.0, "h1"),
            ("BOB", "S1W1", 8.0, 5, 6, 0.75, "h3"),
            ("BOB", "S1W1", 8.0, 5, 6, 0.75, "h3"),
            ("CY", "S1W1", 11.0, 1, 1, 1.0, "h1"),
        ],
    )


def test_season_report_counts_tied_matches_but_not_tied_main_heroes(spark, worked):
    report = reports.report_fantasy_season(spark, worked)
    assert_rows_equal(
        report.drop("eliminations", "damage", "healing"),
        [
            ("ANN", "support", "Alpha", 3, 3, 4, 7, 13.0, "ANN", "Owner1"),
            ("BOB", "tank", "Alpha", 2, 3, 5, 7, 16.0, "FreeAgent", "FreeAgent"),
            ("CY", "FreeAgent", "Beta", 1, 1, 1, 1, 11.0, "FreeAgent", "FreeAgent"),
        ],
    )


def test_player_with_unknown_team_has_facts_but_no_report_rows(spark, worked):
    assert scoring.scored_facts(spark, worked).count() == 11
    counts_by_name = reports.report_full_stats(spark, worked).groupBy("name").count()
    assert_rows_equal(counts_by_name, [("ANN", 7), ("BOB", 5), ("CY", 1)])


def test_rates_report_requires_facts_and_takes_owners_from_rosters(spark, worked):
    report = reports.report_season_rates(spark, worked)
    assert_rows_equal(
        report.select("name", "fantasy_team"), [("ANN", "Owner1"), ("BOB", "FreeAgent")]
    )


def test_available_players_are_own_picks_and_free_agents(spark, worked):
    for owner, expected_names in {
        "Owner1": ["ANN", "ZED"],
        "Owner2": ["ANN", "BOB", "ZED"],
    }.items():
        assert_rows_equal(
            reports.available_players(spark, worked, owner).select("name"),
            zip(expected_names),
        )


def test_lookup_by_points_only_matches_other_players_with_equal_points(spark, worked):
    mismatched_df = auditing.best_points_lookup(spark, worked).where("NOT is_own")
    assert_rows_equal(
        mismatched_df.select("name", "found_name"), [("Ann", "Cy"), ("Cy", "Ann")]
    )


def test_custom_weights_change_best_match(spark, worked):
    league = League.from_tables(spark, worked, Weights(eliminations=0.0, damage=2.0))
    assert_rows_equal(
        league.weekly_scores.where("name = 'BOB'"), [("BOB", "S1W1", 8.0)]
    )


def test_player_on_two_teams_counts_for_both(spark, tmp_path):
    season = make_example_season() | {"player_list": [make_player(20, "Cy", 1, 2, 2)]}
    season_dir = write_season(tmp_path, **season)
    best_match_df = scoring.weekly_best_match(spark, season_dir)
    assert_rows_equal(
        best_match_df.select("team_name", "points"), [("Alpha", 11.0), ("Beta", 11.0)]
    )
    assert reports.report_fantasy_weekly(spark, season_dir).count() == 4


def test_schedule_uses_max_game_number_and_pairs_teams_within_match(spark, tmp_path):
    detail_with_gaps = make_match_detail(1, 2) | {
        "games": [{"number": 5, "state": "pending"}, {"number": 1}]
    }
    season_dir = write_season(
        tmp_path,
        match_list=[match(1, "Alone"), match(2, "A", "B", "C", hour=1), match(3)],
        match_calendar=[
            make_calendar_entry(1, 1, 1),
            make_calendar_entry(2, 1, 1),
            make_calendar_entry(3, 1, 1),
        ],
        match_details=[detail_with_gaps],
    )
    assert_rows_equal(
        scoring.match_schedule(spark, season_dir).select(
            "match_id", "start_time", "contest", "games"
        ),
        [(1, SEASON_START, None, 0), (2, datetime(2024, 3, 10, 3, 30), "A vs. B", 5)],
    )


def test_max_int_game_number_does_not_inflate_fact_row_count(spark, tmp_path):
    max_int_detail = make_match_detail(1, 102) | {
        "games": [{"number": 2**31 - 1, "state": "DONE"}]
    }
    season_dir = write_season(
        tmp_path, **make_example_season() | {"match_details": [max_int_detail]}
    )
    assert scoring.scored_facts(spark, season_dir).count() == 1


def test_deduplication_keeps_latest_document_even_if_empty(spark, tmp_path):
    season_dir = write_season(
        tmp_path,
        map_stats=[
            make_map_document(9, 1, 1, make_player_line(1, "h", damage=1000), hour=0),
            make_map_document(2, 1, 1, hour=1),
            make_map_document(3, 1, 2, make_player_line(1, "h", damage=1000)),
            make_map_document(
                4, 1, 2, make_player_line(1, "h", damage=3000, Damage=50)
            ),
        ],
    )
    assert_rows_equal(
        scoring.map_hero_lines(spark, season_dir).select("game", "points"), [(2, 3.0)]
    )


def test_season_value_is_exact_and_propagates_nulls(spark, tmp_path):
    rates = {
        "eliminations_avg_per_10m": 13.37,
        "healing_avg_per_10m": 10101.7,
        "hero_damage_avg_per_10m": 8123.3,
        "deaths_avg_per_10m": None,
        "time_played_total": 7777.7,
    }
    season_dir = write_season(
        tmp_path,
        season_stats=[
            make_season_stats(1, "Straße", None, **rates),
            make_season_stats(2, None, "tank", healing_avg_per_10m=None),
        ],
        draft_picks=[
            {"player": "STRASSE", "fantasy_team": "Owner1"},
            {"fantasy_team": "Owner2"},
        ],
    )
    report = reports.report_player_value(spark, season_dir).orderBy("player_id")
    expected_points = (13.37 * 0.5 + 10101.7 / 1000 + 8123.3 / 1000) * (
        7777.7 / 60 / 10
    )
    assert report.select("name", "role", "fantasy_team", "total_points").collect() == [
        ("STRASSE", "FreeAgent", "Owner1", expected_points),
        ("FreeAgent", "tank", "FreeAgent", None),
    ]


def test_season_value_matches_reference_values_exactly(spark, tmp_path):
    rates = {
        "eliminations_avg_per_10m": 13.45945816364658,
        "healing_avg_per_10m": 10726.855378192657,
        "hero_damage_avg_per_10m": 8185.050609642676,
        "time_played_total": 7801.205570340157,
    }
    season_dir = write_season(
        tmp_path, season_stats=[make_season_stats(1, "Ann", "support", **rates)]
    )
    report = reports.report_player_value(spark, season_dir)
    assert report.select("points10m", "minutes_played", "total_points").collect() == [
        (25.641635069658623, 130.02009283900261, 333.39277723008394)
    ]
