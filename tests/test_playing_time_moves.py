"""Playing-time aggregation by ``home_id``, and the weekly report's storage footprint."""

import csv
import gzip
import random

import pytest

from scoreloom import sql
from scoreloom.operators import participation
from scoreloom.operators.facts import filter_reportable
from scoreloom.sources.schemas import TABLE_SCHEMAS
from scoreloom.sources.workspace import materialize
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def tangled(spark):
    """Appearances with many nulls and duplicates, name collisions and shared ``home_id`` values."""
    rng = random.Random(1)
    players = [
        ("Ann", 1),
        ("ANN", 1),
        ("Bob", 1),
        ("Cy", 2),
        ("Dee", 3),
        (None, 1),
        (None, 4),
    ]
    domains = [
        range(40),
        ["S1W1", "S1W2"],
        ["Alpha", "Beta", None],
        ["ALP", "BET", None],
    ]
    rows = [
        (
            *rng.choice(players),
            *map(rng.choice, domains),
            rng.sample(range(4), rng.randint(1, 3)),
        )
        for _ in range(400)
    ]
    player_match_fields = "name string, home_id bigint, match_id bigint, tag string"
    schema = f"{player_match_fields}, team_name string, abbrev string, games array<int>"
    return materialize(spark.createDataFrame(rows, schema))


def test_preaggregated_sides_give_same_match_shares(tangled):
    actual_df = participation.compute_match_shares(
        tangled, participation.aggregate_team_sides(tangled)
    )
    assert_rows_equal(actual_df, participation.compute_match_shares(tangled).collect())


@pytest.mark.parametrize("team", ["team_name", "abbrev"])
def test_preaggregated_sides_give_same_season_counts(tangled, team):
    all_sides = participation.aggregate_team_sides(tangled)
    for appearances, sides in [
        (tangled, all_sides),
        (filter_reportable(tangled), all_sides.where("is_named")),
    ]:
        share_dfs = [
            participation.compute_season_shares(appearances, team, sides_arg)
            for sides_arg in (sides, None)
        ]
        player_totals = [
            participation.sum_shares_by_player(shares) for shares in share_dfs
        ]
        team_totals = [
            participation.sum_shares_by_team(shares, team) for shares in share_dfs
        ]
        assert_rows_equal(player_totals[0], player_totals[1].collect())
        assert_rows_equal(team_totals[0], team_totals[1].collect())
