"""Compare the generic operators with brute-force results, using a hot key that spans partitions."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreloom import sql
from scoreloom.operators import names
from scoreloom.operators.components import connected_components
from scoreloom.operators.joins import KeyBloomFilter, salted_join
from scoreloom.operators.ordering import OrderedRows, with_rank, with_rank_stats
from scoreloom.operators.quantiles import exact_quantiles
from scoreloom.plans.catalog import JOBS
from tests.comparing import assert_matches_sql, assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "b", None]
    values = [None, 0.0, 0.0, 0.0, -1.5, *map(float, range(40))]
    return [(i, rng.choice(groups), rng.choice(values)) for i in range(600)] + [
        (600, "one", 1.0)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "id bigint, team string, value double")


def test_running_aggregates_carry_across_slices(frame, rows):
    ordered = OrderedRows.of(frame, ["team"], ["id"])
    assert ordered.sliced.where("team = 'hot'").select("_slice").distinct().count() > 3

    def compute_expected(row):
        values = [
            (i, value)
            for i, team, value in rows
            if team == row[1] and value is not None
        ]
        preceding = [value for i, value in values if i < row[0]]
        following = [value for i, value in values if i > row[0]]
        return (
            *row,
            sum(preceding) if preceding else None,
            min(following, default=None),
        )

    result = ordered.before("sum", F.sum, F.col("value")).after(
        "min", F.min, F.col("value")
    )
    assert_rows_equal(result.rows, map(compute_expected, rows))


def test_rank_stats_count_higher_and_tied_scores_with_nulls_last(frame, rows):
    def compute_expected(row):
        scores = [
            -np.inf if value is None else value
            for _, team, value in rows
            if team == row[1]
        ]
        score = -np.inf if row[2] is None else row[2]
        return (
            *row,
            1 + sum(value > score for value in scores),
            scores.count(score),
            len(scores),
        )

    ranked_df = with_rank_stats(frame, F.col("value"), "team")
    assert_rows_equal(
        ranked_df.select(*frame.columns, "place", "tied", "field_size"),
        map(compute_expected, rows),
    )


def test_ranks_globally_without_group_keys(frame, rows):
    ranked_df = with_rank(frame, -F.col("id")).select("id", "place")
    assert_rows_equal(ranked_df, [(i, i + 1) for i, _, _ in rows])


@pytest.mark.parametrize("small_group", [0, 100, 1000])
def test_quantiles_are_exact_for_any_small_group_threshold(frame, rows, small_group):
    levels = {"least": 0.0, "low": 0.1, "median": 0.5, "odd": 0.777, "most": 1.0}

    def compute_expected(group):
        values = [
            value for _, team, value in rows if team == group and value is not None
        ]
        return (group, *np.quantile(values, list(levels.values())).tolist())

    result_df = exact_quantiles(frame.dropna(), "team", "value", levels, small_group)
    assert_rows_equal(result_df, map(compute_expected, ["hot", "a", "b", "one"]))


def test_quantiles_are_exact_for_group_above_default_threshold(spark):
    squares_df = spark.range(150_000).select(
        F.lit("hot").alias("team"), F.pow("id", 2).alias("value")
    )
    expected = np.quantile(np.arange(150_000.0) ** 2, [0.5, 0.9]).tolist()
    result_df = exact_quantiles(
        squares_df, "team", "value", {"median": 0.5, "high": 0.9}
    )
    assert_rows_equal(result_df, [("hot", *expected)])


def test_salted_join_matches_left_join_and_distributes_hot_key(frame, rows):
    left_df = frame.select("team", "id").where("id < 50")
    right_df = frame.selectExpr("team", "id AS other")
    joined_df = salted_join(left_df, right_df, "team", rows_per_salt=10)
    pairs = itertools.product(rows[:50], rows)
    matched = [(a[1], a[0], b[0]) for a, b in pairs if a[1] and a[1] == b[1]]
    assert_rows_equal(
        joined_df,
        matched + [(None, i, None) for i, team, _ in rows[:50] if team is None],
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_salted_join_keeps_duplicates_and_unmatched_rows_with_empty_salt_buckets(spark):
    left_df = spark.createDataFrame([("hot",), ("rare",), ("missing",)], ["name"])
    lookup_df = spark.createDataFrame(
        [("hot", None)] * 200 + [("rare", "tank")], ["name", "role"]
    )
    joined_df = salted_join(left_df, lookup_df, "name", rows_per_salt=1)
    assert_rows_equal(joined_df, [*lookup_df.collect(), ("missing", None)])


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = range(500)
    star = range(1000, 1200)
    isolated = [-5, 2**62]
    edges = [
        *itertools.pairwise(chain),
        *[(1100, n) for n in star],
        *zip(isolated, isolated),
        (1, 0),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert_rows_equal(
        components_df.select("nodes"), zip([list(chain), list(star), [-5], [2**62]])
    )


def test_suggests_all_names_at_edit_distance_one(spark):
    alphabet = "AB 😀"
    words = [
        "".join(word)
        for size in range(5)
        for word in itertools.product(alphabet, repeat=size)
    ]
    rng = random.Random(5)
    known_names = {*rng.sample(words, 90), "A" * 300 + "B"}
    input_names = {*rng.sample(words, 90), "", "A" * 301, "XYZXYZ"}

    def compute_expected(name):
        splits = [(name[:i], name[i:]) for i in range(len(name) + 1)]
        edits = {
            a + c + b[skip:]
            for a, b in splits
            for c in [*alphabet, ""]
            for skip in (0, 1)
        }
        suggestions = edits & known_names
        return [
            (name, suggestion, len(suggestions)) for suggestion in suggestions or [None]
        ]

    result_df = names.suggest_name_corrections(
        spark.createDataFrame(zip(input_names), "player string"),
        spark.createDataFrame(zip(known_names), "name string"),
    )
    assert_rows_equal(
        result_df,
        [row for name in input_names - known_names for row in compute_expected(name)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "roster_history",
        "owner_points_as_of",
        "team_standings",
        "value_over_replacement",
    ],
)
def test_ordered_jobs_match_sql_when_groups_span_slices(spark, awkward_dir, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), awkward_dir, sql.build_statement(name)
    )


@pytest.mark.parametrize("words, by_chance", [(1 << 21, 0), (512, 500), (1, 17_500)])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(spark, words, by_chance):
    df = spark.range(20_000).selectExpr("id", "if(id = 0, NULL, id) AS key")
    bloom_filter = KeyBloomFilter(df.where("id % 8 = 0"), "key", words)
    candidates_df = bloom_filter.possible(df)
    excluded_df = bloom_filter.ruled_out(df)
    assert_rows_equal(candidates_df.union(excluded_df), df.collect())
    assert (
        excluded_df.where("id % 8 = 0").isEmpty()
        and candidates_df.count() <= 2500 + by_chance
    )


def test_empty_bloom_filter_excludes_all_rows(spark):
    df = spark.range(100)
    assert_rows_equal(KeyBloomFilter(df.limit(0), "id").ruled_out(df), df.collect())
