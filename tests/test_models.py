"""Validate fitted models against direct solutions, brute-force results or held-out accuracy."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scoreloom import League
from scoreloom.functions.matches import utc_literal
from scoreloom.models import forecasts, ratings, trades
from scoreloom.plans import modelling
from scoreloom.sources.schemas import RATE_COLUMNS
from tests.comparing import assert_rows_equal, query_definition
from tests.seasons import make_match_detail, make_season_stats, match, write_season


def test_strengths_solve_bradley_terry_equations(spark, any_dir):
    _assert_strengths(spark, any_dir)


def test_strengths_converge_when_unbeaten_team_plays_most_matches(spark, tmp_path):
    matches = [
        match(i, "Hot" if i < 300 else "T0", f"T{1 + i % 7}") for i in range(330)
    ]
    details = [make_match_detail(i, i, "DONE") for i in range(330)]
    _assert_strengths(
        spark, write_season(tmp_path, match_list=matches, match_details=details)
    )


def test_elo_matches_sequential_weekly_updates(spark, any_dir):
    games_pdf = _load_team_results(any_dir).dropna(subset="start_time")
    elo, expected = defaultdict(lambda: 1500.0), []
    for week_start, week_games in games_pdf.groupby(
        games_pdf.start_time.dt.to_period("W").dt.start_time
    ):
        previous_elo = elo.copy()
        for team, team_games in week_games.groupby("team_name"):
            elo_diffs = np.array(
                [
                    previous_elo[opponent] - previous_elo[team]
                    for opponent in team_games.opponent
                ]
            )
            elo[team] += float(
                np.mean(32 * (team_games.result - 1 / (1 + 10 ** (elo_diffs / 400))))
            )
            expected.append(
                (
                    team,
                    week_start.date(),
                    len(team_games),
                    previous_elo[team],
                    elo[team],
                )
            )
    assert_rows_equal(modelling.team_weekly_elo(spark, any_dir), expected)


def test_adjusted_points_solve_ridge_normal_equations(spark, any_dir):
    lines_pdf = query_definition(any_dir, "opposed_lines")
    observations = lines_pdf.groupby(
        ["player_id", "match_id", "game", "opponent"], as_index=False
    ).points.sum()
    design_matrix = pd.get_dummies(
        observations[["player_id", "opponent"]], columns=["player_id", "opponent"]
    )
    x = design_matrix.to_numpy(float)
    mean = observations.points.mean()
    effects = np.linalg.solve(
        x.T @ x + 20 * np.eye(x.shape[1]), x.T @ (observations.points - mean)
    )
    player_stats = observations.groupby("player_id").points.agg(["size", "mean"])

    result_pdf = (
        modelling.opponent_adjusted_points(spark, any_dir)
        .orderBy("player_id")
        .toPandas()
    )
    assert list(result_pdf.player_id) == list(player_stats.index)
    assert list(result_pdf.maps) == list(player_stats["size"])
    np.testing.assert_allclose(result_pdf.mean_points, player_stats["mean"])
    np.testing.assert_allclose(
        result_pdf.adjusted_points, mean + effects[: len(player_stats)], atol=1e-4
    )


def test_adjusted_points_converge_when_sums_are_too_large_for_tolerance(spark):
    rows = [(1, "A", 3, 7e15), (1, "B", 2, 1e15), (2, "A", 4, 3e15), (3, "B", 1, 2e15)]
    large_df = spark.createDataFrame(rows, ["player_id", "opponent", "maps", "points"])
    scaled_df = large_df.withColumn("points", F.col("points") / 1e9)
    fits = [
        ratings.adjusted_points(df).sort("player_id").toPandas()
        for df in (large_df, scaled_df)
    ]
    np.testing.assert_allclose(fits[0].adjusted_points / 1e9, fits[1].adjusted_points)


def test_win_probabilities_beat_baseline_brier_score_on_held_out_matches(
    spark, large_season_dir
):
    predictions_pdf = modelling.predict_match_winner(spark, large_season_dir).toPandas()
    results_pdf = query_definition(large_season_dir, "match_results").dropna(
        subset="winner"
    )
    assert sorted(predictions_pdf.match_id) == sorted(
        results_pdf[results_pdf.start_time >= "2024-06-10"].match_id
    )
    assert predictions_pdf.home_probability.between(0, 1).all()
    assert (
        (predictions_pdf.home_probability - predictions_pdf.home_won) ** 2
    ).mean() <= 0.22


def test_win_probabilities_have_no_target_leakage(spark, season_dir):
    results_df = League.from_tables(spark, season_dir).results
    cutoff = modelling.LAST_STAGE_START
    is_test = F.col("start_time") >= utc_literal(cutoff)
    probability_dfs = []
    for side in ("home", "away"):
        overrides = {"winner": F.col(side), f"{side}_score": F.lit(9)}
        altered_df = results_df.where(is_test).withColumns(overrides)
        predictions_df = forecasts.predict_home_win_probabilities(
            results_df.where(~is_test).union(altered_df), cutoff
        )
        probability_dfs.append(predictions_df.drop("home_won"))
    assert not probability_dfs[0].isEmpty()
    assert_rows_equal(probability_dfs[0], probability_dfs[1].collect())


def test_teams_unseen_in_training_get_equal_win_probability(spark, tmp_path):
    data_dir = write_season(
        tmp_path,
        match_list=[match(1, "A", "B", hour=2600)],
        match_details=[make_match_detail(1, 1, "DONE")],
    )
    assert_rows_equal(
        modelling.predict_match_winner(spark, data_dir), [(1, "A", "B", True, 0.5)]
    )


def test_forecasts_beat_training_mean_baseline(spark, season_dir):
    scores_pdf = query_definition(season_dir, "weekly_scores")
    baseline = scores_pdf[scores_pdf.tag.str.match("S[123]")].points.mean()
    forecast_df = modelling.forecast_weekly_points(spark, season_dir)
    test_pdf = scores_pdf[scores_pdf.tag.str.startswith("S4")]
    assert_rows_equal(
        forecast_df.drop("predicted_points"), test_pdf.itertuples(index=False)
    )
    forecast_pdf = forecast_df.toPandas()
    mae = (
        (forecast_pdf.predicted_points - forecast_pdf.actual_points)
        .abs()
        .mean(skipna=False)
    )
    assert mae <= 0.9 * (baseline - forecast_pdf.actual_points).abs().mean()


@pytest.mark.parametrize(
    "training", [[], [7.0], [7.0, 7.0], [1.0, 5.0], [1.0, 5.0, 2.0, 9.0]]
)
def test_forecasts_are_finite_and_have_no_target_leakage(spark, training):
    scheduled_df = spark.createDataFrame(
        [("A", "test", 2)], ["name", "tag", "scheduled"]
    )
    is_test, predictions = F.col("tag") == "test", []
    for actual in (0.0, 1000.0):
        rows = [("AB"[i % 2], f"week{i}", points) for i, points in enumerate(training)]
        rows += [("A", "test", actual), ("NEW", "test", actual)]
        scores_df = spark.createDataFrame(
            rows, "name string, tag string, points double"
        )
        forecast_df = forecasts.forecast_weekly_scores(
            scores_df, scheduled_df, ~is_test, is_test
        )
        predictions.append(
            [row.predicted_points for row in forecast_df.orderBy("name").collect()]
        )
    assert len(predictions[0]) == 2 and np.isfinite(predictions).all()
    np.testing.assert_allclose(*predictions)


def test_role_classifier_is_accurate_on_held_out_players(spark, large_season_dir):
    result_pdf = modelling.classify_player_role(spark, large_season_dir).toPandas()
    players_pdf = pd.read_parquet(
        f"{large_season_dir}/season_stats.parquet"
    ).drop_duplicates()
    test_pdf = players_pdf[players_pdf.role.isna() | (players_pdf.player_id % 5 == 0)]
    assert sorted(result_pdf.player_id) == sorted(test_pdf.player_id)
    assert (
        result_pdf.confidence.between(0, 1).all()
        and result_pdf.predicted_role.notna().all()
    )
    assert (result_pdf.role == result_pdf.predicted_role)[
        result_pdf.role.notna()
    ].mean() >= 0.85


@pytest.mark.parametrize(
    "roles", [[], ["tank"], ["tank", "tank"], ["tank", "tank", "Tank "]]
)
def test_role_classifier_handles_little_or_no_training_data(spark, tmp_path, roles):
    null_rates = dict.fromkeys(RATE_COLUMNS)
    players = [
        make_season_stats(i, "P", role, healing_avg_per_10m=None)
        for i, role in enumerate(roles, 1)
    ]
    players += [
        make_season_stats(5, "Held", "support"),
        make_season_stats(6, "Blank", None, **null_rates),
    ]
    result_df = modelling.classify_player_role(
        spark, write_season(tmp_path, season_stats=players)
    )
    expected_prediction = ("tank", True) if roles else (None, None)
    assert_rows_equal(
        result_df.select(
            "player_id", "predicted_role", F.col("confidence").between(0.5, 1)
        ),
        [(5, *expected_prediction), (6, *expected_prediction)],
    )


@pytest.mark.parametrize("tables", ["season_dir", "large_season_dir"])
def test_style_clusters_are_compact_and_assign_players_to_nearest_centroid(
    spark, request, tables
):
    profiles, styles, distances = _compute_styles(
        spark, request.getfixturevalue(tables)
    )
    assigned_distances = distances[np.arange(len(styles)), styles]
    assert set(styles) == set(range(6))
    assert (distances.argmin(axis=1) == styles).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.42 * (profiles.to_numpy() ** 2).sum()


@pytest.mark.parametrize("players", [0, 1, 3, 40])
def test_identical_players_have_zero_centroid_and_neighbour_distances(
    spark, tmp_path, players
):
    rows = [make_season_stats(i, "P", None) for i in range(players)]
    data_dir = write_season(tmp_path, season_stats=rows * 2)
    clustered_df = modelling.cluster_play_styles(spark, data_dir)
    assert_rows_equal(clustered_df.drop("style"), [(i, 0.0) for i in range(players)])
    similar_df = modelling.similar_players(spark, data_dir).where(
        "player_id <> neighbour_id"
    )
    ranks = range(1, min(players - 1, 5) + 1)
    assert_rows_equal(
        similar_df.drop("neighbour_id"), itertools.product(range(players), ranks, [0.0])
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_season_dir"])
@pytest.mark.usefixtures("many_partitions")
def test_similar_players_have_high_nearest_neighbour_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = _compute_profiles(data_dir)
    result_pdf = (
        modelling.similar_players(spark, data_dir)
        .orderBy("player_id", "place")
        .toPandas()
    )
    assert list(result_pdf.player_id) == list(profiles.index.repeat(5))
    true_neighbour_count = 0
    for player_id, neighbours in result_pdf.groupby("player_id"):
        distances = np.linalg.norm(
            profiles.to_numpy() - profiles.loc[player_id].to_numpy(), axis=1
        )
        assert (
            list(neighbours.place) == [1, 2, 3, 4, 5]
            and neighbours.distance.is_monotonic_increasing
        )
        assert len({player_id, *neighbours.neighbour_id}) == 6
        assert np.allclose(
            neighbours.distance,
            distances[profiles.index.get_indexer(neighbours.neighbour_id)],
        )
        true_neighbour_count += (
            neighbours.distance <= np.partition(distances, 5)[5] + 1e-9
        ).sum()
    assert true_neighbour_count >= 0.95 * len(result_pdf)


def test_trades_benefit_both_owners_and_form_maximal_matching(spark, any_dir):
    points = (
        query_definition(any_dir, "weekly_scores")
        .groupby("name")
        .points.mean()
        .to_dict()
    )
    roles = dict(query_definition(any_dir, "single_roles").itertuples(index=False))
    ownership = list(query_definition(any_dir, "ownership").itertuples(index=False))
    _assert_trades(
        modelling.suggest_trades(spark, any_dir).collect(), points, roles, ownership
    )


def test_trades_handle_arbitrary_roles_and_scores_across_owner_groups(spark):
    rng = random.Random(3)
    names = [f"P{i}" for i in range(60)]
    points = {name: rng.uniform(-10, 20) for name in names}
    roles = {name: rng.choice(["tank", "flex"]) for name in names}
    ownership = [(name, f"Owner{rng.randrange(12)}") for name in [*names, "P0", "P1"]]
    swaps = trades.recommend_swaps(
        spark.createDataFrame(points.items(), ["name", "points"]),
        spark.createDataFrame(set(ownership), ["name", "fantasy_team"]),
        spark.createDataFrame(roles.items(), ["name", "role"]),
        owners_per_table=3,
    ).collect()
    assert len(swaps) >= 3
    _assert_trades(swaps, points, roles, set(ownership))


def _assert_trades(swaps, points, roles, ownership):
    rosters = defaultdict(set)
    owners = defaultdict(list)
    for name, owner in ownership:
        if name in points and name in roles:
            rosters[owner].add(name)
            owners[name].append(owner)

    def score_lineup(roster):
        scores_by_role = [
            [points[n] for n in roster if roles[n] == r]
            for r in {roles[n] for n in roster}
        ]
        return sum(sum(sorted(scores)[-2:]) for scores in scores_by_role)

    def compute_gain(outgoing, incoming):
        roster = rosters[owners[outgoing][0]]
        return score_lineup(roster - {outgoing} | {incoming}) - score_lineup(roster)

    trading_owners = [
        owner for swap in swaps for owner in (swap.fantasy_team, swap.partner)
    ]
    assert len(trading_owners) == len(set(trading_owners))
    for swap in swaps:
        assert [swap.fantasy_team, swap.partner] == owners[swap.gives] + owners[
            swap.gets
        ]
        assert 1 < swap.gain == pytest.approx(compute_gain(swap.gives, swap.gets))
        assert (
            1 < swap.partner_gain == pytest.approx(compute_gain(swap.gets, swap.gives))
        )
    available_players = [
        name
        for name, teams in owners.items()
        if len(teams) == 1 and teams[0] not in trading_owners
    ]
    for a, b in itertools.combinations(available_players, 2):
        assert (
            owners[a] == owners[b] or min(compute_gain(a, b), compute_gain(b, a)) <= 1
        )


def _load_team_results(data_dir):
    games_pdf = query_definition(data_dir, "team_results")
    return games_pdf.assign(result=(np.sign(games_pdf.own - games_pdf.other) + 1) / 2)


def _assert_strengths(spark, data_dir):
    games_pdf = _load_team_results(data_dir)
    teams_pdf = games_pdf.groupby("team_name").result.agg(["size", "sum"])
    team_idx = teams_pdf.index.get_indexer(games_pdf.team_name)
    opponent_idx = teams_pdf.index.get_indexer(games_pdf.opponent)
    expected = np.ones(len(teams_pdf))
    wins = teams_pdf["sum"].to_numpy()
    for _ in range(20_000):
        expected = (wins + 2) / (
            4 / (expected + 1)
            + np.bincount(team_idx, 1 / (expected[team_idx] + expected[opponent_idx]))
        )

    result_df = modelling.team_strength(spark, data_dir).orderBy("team_name")
    assert_rows_equal(result_df.drop("strength"), teams_pdf.itertuples())
    np.testing.assert_allclose(
        [row.strength for row in result_df.collect()], expected, rtol=0.006
    )


def _compute_profiles(data_dir):
    players_pdf = pd.read_parquet(f"{data_dir}/season_stats.parquet").drop_duplicates(
        "player_id"
    )
    rates = players_pdf.set_index("player_id")[RATE_COLUMNS].dropna().sort_index()
    return ((rates - rates.mean()) / rates.std(ddof=0)).fillna(0)


def _compute_styles(spark, data_dir):
    profiles = _compute_profiles(data_dir)
    result_pdf = (
        modelling.cluster_play_styles(spark, data_dir).orderBy("player_id").toPandas()
    )
    assert list(result_pdf.player_id) == list(profiles.index)
    styles = result_pdf["style"].to_numpy()
    centroids = profiles.groupby(styles).mean().to_numpy()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, np.newaxis] - centroids, axis=2
    ).round(12)
    np.testing.assert_allclose(
        result_pdf.distance, distances[np.arange(len(styles)), styles]
    )
    return profiles, styles, distances
