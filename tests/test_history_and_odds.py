"""Compare weekly snapshots with hand-computed rows, and title odds with exhaustive enumeration."""

from datetime import datetime
from itertools import product

import numpy as np
import pytest

from scoreloom.models.odds import simulate_title_odds
from scoreloom.plans import maintenance, modelling
from tests.comparing import assert_rows_equal, query_definition
from tests.seasons import (
    make_match_detail,
    make_map_document,
    make_player_line,
    make_example_season,
    write_season,
)

WEEK_HOURS = 168
SCORE_HISTORY = {
    "A": [9.0, 1.0, 5.0],
    "B": [5.0, 5.0 + 1e-12],
    "C": [0.0, 7.0, 7.0],
    "D": [6.0],
}


def test_monday_snapshots_include_only_earlier_downloads(spark, tmp_path):
    season = make_example_season()
    # Fetched exactly at the first Monday's cutoff, so it first appears in the second snapshot.
    season["map_stats"].append(
        make_map_document(
            20, 102, 1, make_player_line(20, "h1", damage=9000), hour=21.5
        )
    )
    season["match_details"] += [
        make_match_detail(20, 100, "PENDING", hour=3 * WEEK_HOURS),
        make_match_detail(21, 102, "PENDING", hour=3 * WEEK_HOURS),
        make_match_detail(22, 102, "DONE", hour=4 * WEEK_HOURS),
    ]
    data_dir = write_season(tmp_path / "season", **season)
    output_dir = str(tmp_path / "history")
    maintenance.replay_season_history(spark, data_dir, output_dir)
    snapshots = {
        (3, 11): [("ANN", 13.0, 3, 4, 2, None), ("BOB", 16.0, 2, 5, 1, None)]
        + [("CY", 11.0, 1, 1, 3, None)],
        (3, 18): [
            ("ANN", 11.0, 2, 3, 3, 2),
            ("BOB", 16.0, 2, 5, 2, 1),
            ("CY", 20.0, 2, 2, 1, 3),
        ],
        (4, 1): [("ANN", 5.0, 1, 1, 2, 3), ("BOB", 8.0, 1, 4, 1, 2)],
        (4, 8): [
            ("ANN", 5.0, 1, 1, 3, 2),
            ("BOB", 8.0, 1, 4, 2, 1),
            ("CY", 9.0, 1, 1, 1, None),
        ],
    }
    expected = [
        (datetime(2024, *month_day), *row)
        for month_day, rows in snapshots.items()
        for row in rows
    ]
    assert_rows_equal(spark.read.parquet(output_dir), expected)


@pytest.mark.parametrize("weeks", [0, 3])
def test_title_odds_approximate_exhaustive_enumeration(spark, weeks):
    rows = [
        (team, str(tag), points)
        for team in SCORE_HISTORY
        for tag, points in enumerate(SCORE_HISTORY[team])
    ]
    totals_df = spark.createDataFrame(
        rows, "fantasy_team string, tag string, points double"
    )
    actual = np.array(
        [row[1:] for row in sorted(simulate_title_odds(totals_df, weeks).collect())]
    )

    scores = np.array(list(product(*SCORE_HISTORY.values()))).round(9)
    weekly_wins = (scores[:, :, None] > scores[:, None, :]).sum(axis=2)
    current_wins = np.array([3, 2, 3, 2])
    final_wins = np.array(
        [
            current_wins + sum(future_wins)
            for future_wins in product(weekly_wins, repeat=weeks)
        ]
    )
    ranks = 1 + (final_wins[:, None, :] > final_wins[:, :, None]).sum(axis=2)
    expected = [
        current_wins,
        final_wins.mean(axis=0),
        (ranks == 1).mean(axis=0),
        (ranks <= 2).mean(axis=0),
    ]
    assert (abs(actual - np.transpose(expected)) <= [0, 0.1, 0.03, 0.03]).all()


def test_title_odds_match_independent_monte_carlo_simulation(spark, any_dir):
    result_pdf = (
        modelling.owner_title_odds(spark, any_dir).toPandas().set_index("fantasy_team")
    )
    standings_pdf = query_definition(any_dir, "owner_standings").set_index(
        "fantasy_team"
    )
    assert result_pdf.wins.to_dict() == standings_pdf.wins.to_dict()
    if result_pdf.empty:
        return
    past_scores = (
        query_definition(any_dir, "owner_weekly_scores")
        .round(9)
        .groupby("fantasy_team")
        .points
    )
    rng = np.random.default_rng(0)
    scores = np.stack(
        [
            rng.choice(past_scores.get_group(team), (5, 10_000))
            for team in result_pdf.index
        ]
    )
    final_wins = result_pdf[["wins"]].to_numpy() + (scores[:, None] > scores).sum(
        axis=(1, 2)
    )
    ranks = 1 + (final_wins[:, None] < final_wins).sum(axis=1)
    assert (
        abs(result_pdf.expected_wins - final_wins.mean(axis=1))
        <= 0.1 * (len(result_pdf) - 1)
    ).all()
    for column, max_rank in [
        ("title_chance", 1),
        ("top_half_chance", (len(result_pdf) + 1) // 2),
    ]:
        assert (
            abs(result_pdf[column] - (ranks <= max_rank).mean(axis=1)) <= 0.03
        ).all()
