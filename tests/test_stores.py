"""Tests that updates to stored tables are atomic, incremental and idempotent."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scoreloom import League, sql
from scoreloom.cli import main
from scoreloom.functions.matches import utc_literal
from scoreloom.operators.ranges import IdSet
from scoreloom.sources import responses, sheets
from scoreloom.sources.workspace import materialize
from scoreloom.stores.downloads import DownloadArchive
from scoreloom.stores.facts import FactStore, compare_weekly_scores
from scoreloom.stores.lines import LineStore
from scoreloom.stores.rosters import RosterStore
from scoreloom.stores.season import SeasonStore
from scoreloom.stores.table import (
    Layout,
    StoredTable,
    partition_by_hash,
    partition_by_range,
    partition_by_week,
)
from scoreloom.stores.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.seasons import (
    at,
    make_single_week_season,
    make_match_detail,
    make_map_document,
    make_player_line,
    make_upload,
    make_calendar_entry,
    make_example_season,
    write_season,
)

SCHEMA = "tag string, value bigint"
ROWS = [("S1W1", 1), ("s1w1", 2), ("S1W1 ", 3), ("", 4), ("../a=b", 5), ("x" * 400, 6)]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "facts [old]"), SCHEMA, partition_by_week()
    )
    stored_table.overwrite(spark.createDataFrame(ROWS, SCHEMA))
    return stored_table


def test_replace_keys_can_empty_a_partition_without_rewriting_others(spark, table):
    before_df = table.read()
    keys = spark.createDataFrame([("S1W1",), ("",), ("new",)], "tag string")
    table.replace_keys(keys, spark.createDataFrame([("", 40), ("new", 7)], SCHEMA))
    assert_rows_equal(table.read(), [*ROWS[1:3], *ROWS[4:], ("", 40), ("new", 7)])
    assert len(set(before_df.inputFiles()) & set(table.read().inputFiles())) == 4
    assert_rows_equal(before_df, ROWS)


def test_failed_update_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", F.raise_error("made-up failure").cast("bigint")
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert_rows_equal(table.read(), ROWS)


def test_updates_alternate_between_two_copies(table, tmp_path):
    for _ in range(3):
        table.overwrite(table.read().withColumn("value", F.col("value") + 1))
    assert_rows_equal(table.read(), [(tag, value + 3) for tag, value in ROWS])
    assert len(list(tmp_path.rglob("*.parquet"))) == 2 * len(ROWS)
    table.overwrite(table.read().limit(0))
    assert table.read().isEmpty()


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    StoredTable(
        spark, str(tmp_path), SCHEMA, partition_by_hash("value"), Layout(buckets=2)
    ).overwrite(df)
    reopened = StoredTable(
        spark, str(tmp_path), SCHEMA, partition_by_hash("value"), Layout(buckets=64)
    )
    reopened.replace_keys(df.select("value"), df)
    assert_rows_equal(reopened.read(), ROWS)


def test_merging_recent_matches_rewrites_few_files(spark, tmp_path):
    def make_deliveries(name, match_ids, damage, hour):
        player_line = make_player_line(1, "h", damage=damage)
        documents = [
            make_map_document(hour + i, i, 1, player_line, hour=hour) for i in match_ids
        ]
        data_dir = write_season(tmp_path / name, map_stats=documents)
        return League.from_tables(spark, data_dir).map_deliveries()

    store = LineStore(spark, str(tmp_path / "lines"))
    store.start(make_deliveries("season", range(10_000), 1000, hour=0))
    files_before = set(store.read().inputFiles())
    store.merge(make_deliveries("recent", range(9_900, 10_000), 3000, hour=10_000))
    assert (
        len(files_before) >= 20
        and len(files_before - set(store.read().inputFiles())) == 1
    )
    assert_rows_equal(
        store.read().groupBy("points").count(), [(1.0, 9_900), (3.0, 100)]
    )


def test_large_partition_is_merged_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    wide_layout = Layout(range_width=10**9)
    table = StoredTable(
        spark,
        str(tmp_path),
        "id bigint, version int",
        partition_by_range("id"),
        wide_layout,
    )
    table.overwrite(spark.range(40_000).withColumn("version", F.lit(1)))
    table.keep_newest(
        ["0"], spark.range(9).withColumn("version", F.lit(2)), ["id"], ["version"]
    )
    assert len(table.read().inputFiles()) > 2
    assert_rows_equal(table.read().groupBy("version").count(), [(1, 39_991), (2, 9)])


def test_append_does_not_rewrite_files_or_restore_deleted_rows(spark, table):
    keys = spark.createDataFrame(ROWS[:2], SCHEMA).select("tag")
    table.replace_keys(keys, spark.createDataFrame(ROWS[1:2], SCHEMA))
    files_before = set(table.read().inputFiles())
    new_df = spark.createDataFrame(
        [("S1W1", 7), ("s1w1", 8), ("", 9), ("new", 10)], SCHEMA
    )
    table.append(table.partitions_of(new_df), new_df)
    assert files_before < set(table.read().inputFiles())
    assert_rows_equal(table.read(), ROWS[1:] + new_df.collect())


def test_season_upsert_handles_late_and_duplicate_batches(spark, awkward_dir, tmp_path):
    league = League.from_tables(spark, awkward_dir)
    store = SeasonStore(spark, str(tmp_path))
    store.start(league.table("season_stats"))
    for batch in _make_out_of_order_batches(
        responses.parse_season_records(league.table("feed_responses"))
    ):
        store.upsert(batch)
    assert_matches_sql(
        store.read(), awkward_dir, sql.build_statement("upsert_season_stats")
    )


def test_map_merge_handles_late_and_duplicate_batches(spark, awkward_dir, tmp_path):
    league = League.from_tables(spark, awkward_dir)
    store = LineStore(spark, str(tmp_path))
    store.start(league.map_deliveries())
    for batch in _make_out_of_order_batches(league.map_responses):
        store.merge(batch)
    assert_matches_sql(
        store.read(), awkward_dir, sql.build_statement("upsert_map_lines")
    )


def test_applying_roster_moves_is_idempotent(spark, awkward_dir, tmp_path):
    league = League.from_tables(spark, awkward_dir)
    store = RosterStore(spark, str(tmp_path))
    store.start(league.table("rosters"))
    store.apply(league.roster_moves)
    expected = store.read().collect()
    store.apply(league.roster_moves)
    assert_rows_equal(store.read(), expected)


def test_stale_upload_does_not_revert_trade_or_release(spark, tmp_path):
    uploads = [
        make_upload(1, "rosters", "player,fantasyTeam\nann,New\nbob,", hour=2),
        make_upload(
            2, "rosters", "player,fantasyTeam\nann,Old\nbob,Old\ncy,Old", hour=1
        ),
    ]
    league = League.from_tables(
        spark, write_season(tmp_path / "season", sheet_uploads=uploads)
    )
    store = RosterStore(spark, str(tmp_path / "rosters"))
    for upload_id in (1, 2):
        store.apply(league.roster_moves.where(F.col("upload_id") == upload_id))
    assert_rows_equal(store.read(), [("ANN", "New", 1), ("CY", "Old", 2)])


def test_calendar_corrections_reschedule_matches_regardless_of_arrival_order(
    spark, tmp_path
):
    header = "id,stage,week,tag\n"
    newer_rows = "102,1,1,S1W1\n102,2,1,S2W1\n105,2,1,S2W1\n100,1,2,x"
    uploads = [
        make_upload(1, "calendar", header + newer_rows, hour=2),
        make_upload(2, "calendar", header + "102,1,3,S1W3", hour=1),
    ]
    season = make_example_season() | {"sheet_uploads": uploads}
    league = League.from_tables(spark, write_season(tmp_path / "season", **season))
    store = FactStore(spark, str(tmp_path / "facts"))
    store.rebuild(league)
    before_df = materialize(store.read())
    first_week_files = {path for path in store.read().inputFiles() if "S1W1" in path}
    lines = sheets.parse_calendar_lines(league.table("sheet_uploads"))
    for upload_id in (1, 2):
        store.correct_calendar(league, lines.where(F.col("upload_id") == upload_id))

    season["match_calendar"][2:] = [
        make_calendar_entry(102, 2, 1),
        make_calendar_entry(105, 2, 1),
    ]
    corrected_dir = write_season(tmp_path / "corrected", **season)
    assert_matches_sql(store.read(), corrected_dir, sql.build_statement("scored_facts"))
    assert first_week_files < set(store.read().inputFiles())
    assert_rows_equal(
        compare_weekly_scores(before_df, store.read()).where("name = 'ANN'"),
        [
            ("ANN", "S1W1", 11.0, 11.0, "kept"),
            ("ANN", "S1W2", 2.0, None, "removed"),
            ("ANN", "S2W1", None, 26.0, "added"),
        ],
    )


def test_refresh_rewrites_only_affected_weeks_and_reports_changes(spark, tmp_path):
    season = make_example_season()
    season["match_details"] += [
        make_match_detail(20, 102, "PENDING", hour=5),
        make_match_detail(21, 103, "DONE", "DONE", hour=5),
    ]
    season["map_stats"] += [
        make_map_document(20, 103, 2, make_player_line(11, "h3", damage=500), hour=6)
    ]
    league = League.from_tables(spark, write_season(tmp_path / "season", **season))
    store = FactStore(spark, str(tmp_path / "facts"))
    store.rebuild(_filter_downloads(league, _fetched_before(5)))
    first_week_files = [path for path in store.read().inputFiles() if "S1W1" in path]

    unchanged_week = ("S1W1", 10, 10, 0, 0, 0, 45.0)
    batch = _filter_downloads(league, ~_fetched_before(5))
    assert_rows_equal(
        store.refresh(league, batch), [unchanged_week, ("S1W2", 1, 2, 2, 1, 0, 26.5)]
    )
    assert_rows_equal(
        store.refresh(league, batch), [unchanged_week, ("S1W2", 2, 2, 0, 0, 0, 26.5)]
    )
    assert first_week_files and set(first_week_files) <= set(store.read().inputFiles())


def test_refresh_with_late_data_matches_full_rebuild(spark, awkward_dir, tmp_path):
    league = League.from_tables(spark, awkward_dir)
    store = FactStore(spark, str(tmp_path))
    is_late = F.col("fetch_id") % 7 == 0
    store.rebuild(_filter_downloads(league, ~is_late))
    store.refresh(league, _filter_downloads(league, is_late))
    assert_matches_sql(store.read(), awkward_dir, sql.build_statement("scored_facts"))


@pytest.mark.usefixtures("many_partitions")
def test_id_ranges_exclude_widest_gaps_and_are_pushed_down(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    target_ids = [-(2**63), 1, 2, 4, 50, 51, 2**63 - 1]
    id_set = IdSet.of(
        spark.createDataFrame([(i,) for i in [*target_ids, 2, None]], "key long"), 4
    )
    assert id_set.ranges == [(-(2**63),) * 2, (1, 4), (50, 51), (2**63 - 1,) * 2]
    filtered_df = id_set.select(materialize(spark.range(100)), "id")
    assert (
        "GreaterThanOrEqual(id,50)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(filtered_df, [(i,) for i in target_ids[1:-1]])
    assert IdSet.of(spark.range(0)).select(spark.range(9), "id").isEmpty()


def test_refreshing_one_match_reads_and_rewrites_few_files(spark, tmp_path, configure):
    configure({"spark.scoreloom.rangeWidth": "20"})
    season = make_single_week_season(400)
    correction = make_map_document(
        999, 7, 1, make_player_line(14, "h", damage=9000), hour=1
    )
    league = League.from_tables(spark, write_season(tmp_path / "season", **season))
    archive = DownloadArchive(spark, str(tmp_path / "downloads"))
    archive.start(league)
    store = FactStore(spark, str(tmp_path / "facts"))
    store.rebuild(archive.behind(league))
    files_before = set(store.read().inputFiles())

    # Deliberately corrupt the other partitions: zero out their data but keep the Parquet footers.
    other_files = list(tmp_path.glob("downloads/*/copy=0/part=[!0]*/*.parquet"))
    for path in other_files:
        content = path.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.write_bytes(
            content[:4] + bytes(len(content) - 4 - footer_size) + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    batch = League.from_tables(
        spark, write_season(tmp_path / "arrived", map_stats=[correction])
    )
    assert archive.add(batch) == ["0"] and len(other_files) == 38
    summary = store.refresh(archive.behind(league), batch)

    assert_rows_equal(summary, [("S1W1", 800, 799, 0, 1, 1, 807.0)])
    assert (
        len(files_before) > 10
        and len(files_before - set(store.read().inputFiles())) == 1
    )
    season["map_stats"].append(correction)
    corrected_dir = write_season(tmp_path / "corrected", **season)
    assert_matches_sql(store.read(), corrected_dir, sql.build_statement("scored_facts"))


def test_rescheduling_one_match_reads_only_its_archive_partition(
    spark, tmp_path, configure, capsys
):
    configure({"spark.scoreloom.rangeWidth": "20"})
    season = make_single_week_season(100)
    store_dir = str(tmp_path / "store")
    data_dir = write_season(tmp_path / "season", **season)
    warehouse = Warehouse(spark, store_dir, League.from_tables(spark, data_dir))
    warehouse.start()
    files_before = set(warehouse.facts.read().inputFiles())

    # Deliberately corrupt the other partitions so that opening any of their files fails.
    other_files = list(tmp_path.glob("store/downloads/*/copy=0/part=[!0]*/*.parquet"))
    for path in other_files:
        path.write_bytes(b"not Parquet")
    calendar_upload = make_upload(
        1, "calendar", "id,stage,week,tag\n7,2,1,S2W1\n90,1,2,x", hour=1
    )
    batch_dir = write_season(tmp_path / "arrived", sheet_uploads=[calendar_upload])
    main(["backfill", "--data", data_dir, "--arrived", batch_dir, "--store", store_dir])

    assert len(
        other_files
    ) == 8 and "|S2W1|added|2|" in capsys.readouterr().out.replace(" ", "")
    assert (
        len(files_before) > 5
        and len(files_before - set(warehouse.facts.read().inputFiles())) == 1
    )
    season["match_calendar"][7] = make_calendar_entry(7, 2, 1)
    corrected_dir = write_season(tmp_path / "corrected", **season)
    assert_matches_sql(
        warehouse.facts.read(), corrected_dir, sql.build_statement("scored_facts")
    )


def test_roster_bucket_count_scales_and_small_upload_rewrites_few_buckets(
    spark, tmp_path
):
    def make_roster_moves(num_players, upload_id):
        return spark.range(num_players).selectExpr(
            "concat('P', id) AS player",
            f"'Owner{upload_id}' AS fantasy_team",
            "'assign' AS action",
            f"{upload_id}L AS upload_id",
            "TIMESTAMP_NTZ '2024-03-01' AS uploaded_at",
            "2 AS line_no",
        )

    store = RosterStore(spark, str(tmp_path))
    store.start(make_roster_moves(3, 0).select("player", "fantasy_team"))
    assert len(store.read().inputFiles()) == 1
    store.apply(make_roster_moves(10_000, 1))
    files_before = set(store.read().inputFiles())
    store.apply(make_roster_moves(3, 2))
    assert (
        len(files_before) > 50
        and len(files_before - set(store.read().inputFiles())) <= 3
    )
    assert_rows_equal(
        store.read().groupBy("fantasy_team").count(), [("Owner1", 9997), ("Owner2", 3)]
    )


def _make_out_of_order_batches(df):
    is_recent = F.col("fetched_at") > utc_literal(at(10))
    return [df.where(is_recent), df.where(~is_recent), df, df.where(~is_recent)]


def _fetched_before(hour):
    return F.col("fetched_at") < utc_literal(at(hour))


def _filter_downloads(league, condition):
    def apply_filter(df):
        return df.where(condition)

    return league.narrowed(match_details=apply_filter, map_stats=apply_filter)
