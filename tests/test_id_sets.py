"""Tests for filtering rows by a set of IDs."""

from scoreloom.operators.ranges import IdSet
from scoreloom.sources.workspace import materialize
from tests.comparing import assert_rows_equal
from tests.measuring import shuffled


def test_select_and_exclude_split_rows_exactly_for_boundary_ids(spark):
    included_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    excluded_ids = [None, -64, -2, 1, 62, 127, 2**40]
    df = spark.createDataFrame(
        [(n,) for n in 2 * (included_ids + excluded_ids)], "n bigint"
    )
    id_set = IdSet.of(
        spark.createDataFrame([(n,) for n in [*included_ids, None]], "id bigint"), 1
    )
    assert_rows_equal(id_set.select(df, "n"), [(n,) for n in 2 * included_ids])
    assert_rows_equal(id_set.exclude(df, "n"), [(n,) for n in 2 * excluded_ids])


def test_selected_rows_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    id_set = IdSet.of(spark.range(0, 1000, 2))
    df = spark.range(50_000).selectExpr("id % 1000 AS n")
    with shuffled(spark) as shuffle_metrics:
        selected_df = materialize(id_set.select(df, "n"))
    assert selected_df.count() == 25_000 and shuffle_metrics.rows < 1000
