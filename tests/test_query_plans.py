"""Tests for the physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from scoreloom import League
from scoreloom.operators import owners
from scoreloom.operators.joins import skew_join
from scoreloom.plans import competition, scoring
from scoreloom.sources import responses


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def as_if_every_table_were_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_hero_lines_avoid_shuffling_documents_and_prune_stat_ids(spark, awkward_dir):
    # Only the version metadata is shuffled. That shuffle has already run, leaving a bitmap of the latest documents.
    plan = get_executed_plan(scoring.map_hero_lines(spark, awkward_dir))
    above_exchange, below_exchange = plan.split("Exchange")
    assert "Generate" in above_exchange and "Generate" not in below_exchange
    assert above_exchange.endswith("Broadcast") and "teams" not in below_exchange
    assert not re.search("Sort|Window|Aggregate", plan)
    assert "stats:array<struct<name:string,value:double>>" in above_exchange


def test_schedule_join_does_not_shuffle_documents(spark, awkward_dir):
    plan = get_executed_plan(scoring.stat_readings(spark, awkward_dir))
    assert (
        plan.index("BroadcastHashJoin")
        < plan.index("map_stats")
        < plan.index("Exchange")
    )
    assert (
        plan.count("Exchange") == plan.count("BroadcastExchange") == 1
        and "Sort" not in plan
    )


def test_composition_jobs_prune_stats_column(spark, awkward_dir):
    assert "stats:array" not in get_executed_plan(
        competition.approx_top_compositions(spark, awkward_dir)
    )


def test_ingestion_pushes_down_filters_and_validates_and_parses_each_body_once(
    spark, awkward_dir
):
    responses_df = League.from_tables(spark, awkward_dir).table("feed_responses")
    plan = get_executed_plan(responses.documents(responses_df, "map_stats"))
    assert "EqualTo(feed,map_stats)" in plan and "EqualTo(http_status,200)" in plan
    parse_plan, validation_plan = plan.split("Union")
    # Unique and duplicate deliveries use separate branches, and only the duplicates are shuffled.
    assert parse_plan.count("from_json(") == 1
    assert re.sub("FileScan.*", "", validation_plan).count("from_json(") == 2
    assert (
        validation_plan.count("Exchange hashpartitioning") == 1 and "Sort" not in plan
    )


def test_rollup_expands_only_preaggregated_rows(spark, awkward_dir):
    above_expand, below_expand = get_executed_plan(
        competition.points_rollup(spark, awkward_dir)
    ).split("Expand")
    assert below_expand.index("HashAggregate") < below_expand.index("Window")


def test_match_totals_scan_documents_once(spark, awkward_dir):
    assert (
        get_executed_plan(scoring.match_totals(spark, awkward_dir)).count(
            "map_stats.parquet"
        )
        == 1
    )


@pytest.fixture
def small_skew_limits(configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.fixture
def crowd(spark):
    """A skewed DataFrame in which nearly every row has ``key`` 500."""
    return spark.range(20_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(500))
    )


@pytest.mark.usefixtures("small_skew_limits", "many_partitions")
def test_lineups_use_skew_join_for_widely_owned_player(crowd):
    ownership = crowd.selectExpr("string(key) AS name", "string(id) AS fantasy_team")
    players = crowd.where("id <= 500").selectExpr("string(id) AS name")
    scores = players.withColumns({"tag": F.lit("S1W1"), "points": F.lit(1.0)})
    lineups = owners.select_best_lineups(
        scores, ownership, players.withColumn("role", F.lit("tank"))
    )
    assert len(lineups.collect()) == 20_000
    assert get_executed_plan(lineups).count("Join(skew=true) [name") == 2


def test_free_agents_deduplicate_widely_owned_player_before_join(crowd):
    ownership = crowd.where("key > 1").selectExpr(
        "string(key) AS name", "id AS fantasy_team"
    )
    players = crowd.where("id <= 500").selectExpr("string(id) AS name")
    scores = players.withColumns({"tag": F.lit("S1W1"), "points": F.lit(1.0)})
    free_agents = owners.select_top_free_agents(
        scores, ownership, players.withColumn("role", F.lit("tank"))
    )
    assert re.search(
        r"Exchange hashpartitioning\(name.*\n.*HashAggregate",
        get_executed_plan(free_agents),
    )
    assert sorted(row.name for row in free_agents.collect()) == ["0", "1"]


@pytest.mark.usefixtures("small_skew_limits")
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(crowd):
    joined = skew_join(crowd, crowd.groupBy("key").agg(F.max("id").alias("top")), "key")
    gaps = joined.groupBy("key").agg(F.sum(F.col("top") - F.col("id")))
    assert dict(gaps.collect()) == dict.fromkeys(range(500), 0) | {
        500: sum(range(19_500))
    }
    assert "skew=true" in get_executed_plan(gaps)
