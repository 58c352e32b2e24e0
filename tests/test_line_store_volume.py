"""Tests for the shuffle volume of line store merges."""

from scoreloom import League
from scoreloom.stores.lines import LineStore
from tests.comparing import assert_rows_equal
from tests.measuring import shuffled


def test_merge_shuffles_lines_once_without_shuffling_documents(
    spark, season_dir, tmp_path
):
    league = League.from_tables(spark, season_dir)
    store = LineStore(spark, str(tmp_path))
    store.merge(league.map_deliveries().where("fetch_id % 2 = 0"))
    with shuffled(spark) as merge_metrics:
        store.merge(league.map_deliveries().where("fetch_id % 2 = 1"))
    with shuffled(spark) as baseline_metrics:
        store.table.read().repartition(8).write.format("noop").mode("append").save()
    assert merge_metrics.bytes < 1.3 * baseline_metrics.bytes
    assert_rows_equal(store.read().drop("origin"), league.lines.collect())
