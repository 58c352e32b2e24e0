"""Compare frequent itemsets, sketch estimates and teammate groups with brute-force results."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from scoreloom import League, sql
from scoreloom.operators import heroes, maps
from scoreloom.plans import competition
from tests.comparing import assert_rows_equal, query_definition, connect_duckdb
from tests.seasons import make_map_document, make_player_line, write_season


def test_frequent_hero_sets_are_all_itemsets_with_at_least_two_percent_support(
    spark, any_dir
):
    hero_sets = [
        {name for entry in side for name in _get_hero_names(entry)}
        for side in _read_lineups(any_dir)
    ]
    baskets = [names - {None} for names in hero_sets if names - {None}]
    baskets_by_hero = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for hero in basket:
            baskets_by_hero[hero].add(basket_id)

    def mine_itemsets(prefix, basket_ids):
        for hero in baskets_by_hero:
            shared_ids = basket_ids & baskets_by_hero[hero]
            if (not prefix or hero > prefix[-1]) and len(shared_ids) * 50 >= len(
                baskets
            ):
                itemset, support = [*prefix, hero], len(shared_ids) / len(baskets)
                if prefix:
                    independent_support = math.prod(
                        len(baskets_by_hero[item]) / len(baskets) for item in itemset
                    )
                    yield itemset, len(
                        shared_ids
                    ), support, support / independent_support
                yield from mine_itemsets(itemset, shared_ids)

    assert_rows_equal(
        competition.frequent_hero_sets(spark, any_dir),
        mine_itemsets([], set(range(len(baskets)))),
    )


def test_itemset_at_exactly_min_support_is_frequent(spark, tmp_path):
    lineups = ["ab"] * 7 + ["ac"] * 6 + ["a"] * 337
    rows = [
        make_map_document(i, i, 1, *[make_player_line(1, hero) for hero in side])
        for i, side in enumerate(lineups)
    ]
    result_df = competition.frequent_hero_sets(
        spark, write_season(tmp_path, map_stats=rows)
    )
    assert_rows_equal(result_df, [(["a", "b"], 7, 0.02, 1.0)])


def test_composition_counts_are_exact_for_small_season(spark, any_dir):
    expected = [
        (list(composition), count)
        for composition, count in _count_compositions(any_dir).items()
    ]
    assert_rows_equal(competition.approx_top_compositions(spark, any_dir), expected)


@pytest.mark.parametrize("one_in", [1000, 5000])
def test_finds_heavy_hitter_compositions_at_high_cardinality(
    spark, large_season_dir, one_in
):
    exact_counts = _count_compositions(large_season_dir)
    threshold = exact_counts.total() / one_in
    sides_df = maps.sides(League.from_tables(spark, large_season_dir).map_documents())
    top_df = heroes.estimate_top_compositions(sides_df, one_in)
    estimates = {tuple(row.heroes): row.sides for row in top_df.collect()}
    assert (
        estimates.keys()
        >= {key for key, count in exact_counts.items() if count >= threshold}
        != set()
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= threshold / 2 >= abs(estimate - exact_counts[key])


def test_approx_quantiles_are_within_rank_error(spark, any_dir):
    points_by_hero = (
        query_definition(any_dir, "map_hero_lines").groupby("hero").points.apply(sorted)
    )
    result_rows = competition.approx_points_quantiles(spark, any_dir).collect()
    assert {row.hero: row.lines for row in result_rows} == points_by_hero.map(
        len
    ).to_dict()
    for row, (column, q) in itertools.product(
        result_rows, {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    ):
        min_rank = max(math.floor((q - 0.002) * row.lines), 1)
        max_rank = min(math.ceil((q + 0.002) * row.lines) + 1, row.lines)
        points = points_by_hero[row.hero]
        assert points[min_rank - 1] - 1e-9 <= row[column] <= points[max_rank - 1] + 1e-9


def test_hero_reach_approximates_distinct_players_per_week_and_season(spark, any_dir):
    picks = defaultdict(list)
    for row in query_definition(any_dir, "tagged_lines").itertuples():
        picks[row.hero, row.tag].append(row.player_id)
        picks[row.hero, None].append(row.player_id)
    result_df = competition.approx_hero_reach(spark, any_dir)
    assert_rows_equal(
        result_df.drop("players"),
        [(*key, len(players)) for key, players in picks.items()],
    )
    for row in result_df.collect():
        assert row.players == pytest.approx(
            len(set(picks[row.hero, row.tag])), rel=0.05, abs=2
        )


def test_teammate_groups_are_connected_components_of_shared_lineups(spark, any_dir):
    adjacency = defaultdict(set)
    for side in _read_lineups(any_dir):
        player_ids = {entry["esports_player_id"] for entry in side} - {None}
        for player_id in player_ids:
            adjacency[player_id] |= player_ids

    expected, unvisited = [], set(adjacency)
    while unvisited:
        group, frontier = set(), {unvisited.pop()}
        while frontier:
            group |= frontier
            frontier = (
                set().union(*[adjacency[player_id] for player_id in frontier]) - group
            )
        expected += [
            (member, min(group), len(group), len(adjacency[member]) - 1)
            for member in group
        ]
        unvisited -= group
    assert_rows_equal(competition.teammate_groups(spark, any_dir), expected)


def _read_lineups(data_dir):
    with connect_duckdb(data_dir) as connection:
        documents = (
            connection.sql(sql.build_statement("current_documents"))
            .select("teams")
            .fetchall()
        )
    sides = [side for (teams,) in documents for side in teams or [] if side]
    return [[entry for entry in side["players"] or [] if entry] for side in sides]


def _get_hero_names(player_entry):
    return [hero and hero["name"] for hero in player_entry["heroes"] or []]


def _count_compositions(data_dir):
    starters = [
        [name for entry in side for name in _get_hero_names(entry)[:1]]
        for side in _read_lineups(data_dir)
    ]
    compositions = [
        tuple(sorted(name for name in side if name is not None)) for side in starters
    ]
    return Counter(filter(None, compositions))
