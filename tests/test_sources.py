"""Tests for parsing and writing data. All malformed JSON and CSV inputs are synthetic."""

import csv
import json
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scoreloom import sql
from scoreloom.plans import competition, ingestion, maintenance, reports, scoring
from scoreloom.sources import files
from scoreloom.sources.tables import read_csv, read_csv_parallel, save_csv
from scoreloom.sources.workspace import (
    materialize,
    eager_shuffle_cleanup,
    get_checkpoint_dir,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.seasons import (
    make_map_document,
    make_player_line,
    make_response,
    make_upload,
    write_season,
)

VERDICT_CASES = [
    ("news", '{"content": []}', 500, "unknown_feed", None),
    ("match_list", '{"content": []}', None, "failed", None),
    ("match_list", None, 200, "empty", None),
    ("match_list", " \t\r\n", 200, "empty", None),
    ("match_list", "\xa0", 200, "malformed", None),
    ("match_list", "null", 200, "malformed", None),
    ("match_list", '{"content": [{"id": 1}', 200, "malformed", None),
    ("match_list", '{"content": []} and more', 200, "malformed", None),
    ("match_list", '{"content": []}, {"content": []}', 200, "malformed", None),
    ("match_list", '{"content": []}]', 200, "malformed", None),
    ("match_list", '{"content": [],}', 200, "malformed", None),
    ("match_list", "{'content': []}", 200, "malformed", None),
    ("match_list", '{"content": [], "x": NaN}', 200, "malformed", None),
    ("match_list", '[{"content": []}]', 200, "malformed", None),
    ("match_list", '{"Content": []}', 200, "no_payload", None),
    ("match_list", '{"content": {}}', 200, "no_payload", None),
    ("match_list", '{"content": "[]"}', 200, "no_payload", None),
    ("match_list", '{"data": {"content": []}}', 200, "no_payload", None),
    ("match_details", '{"id": "7"}', 200, "no_payload", None),
    ("match_details", '{"id": 7.5}', 200, "no_payload", None),
    ("map_stats", '{"esports_match_id": 7}', 200, "no_payload", None),
    ("match_list", '\n{"x": 1, "x": 2, "content": []}\n', 200, "ok", 0),
    (
        "match_list",
        '{"content": [null, 3, {"id": "n/a", "startDate": 0}]}',
        200,
        "ok",
        3,
    ),
    ("match_details", '{"games": "n/a", "\\u0069d": 7}', 200, "ok", 1),
]


@pytest.fixture(scope="module")
def responses_dir(spark, tmp_path_factory):
    rows = [make_response(i, *case[:3]) for i, case in enumerate(VERDICT_CASES)]
    return write_season(tmp_path_factory.mktemp("responses"), feed_responses=rows * 2)


def test_validates_responses_and_quarantines_rejects(spark, responses_dir, tmp_path):
    validated_df = ingestion.validate_feed_responses(
        spark, responses_dir, str(tmp_path)
    )
    assert_rows_equal(
        validated_df, [(i, case[0], *case[3:]) for i, case in enumerate(VERDICT_CASES)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("body", "verdict"),
        [
            (body, verdict)
            for _, body, _, verdict, _ in VERDICT_CASES
            if verdict != "ok"
        ],
    )


def test_invalid_entry_does_not_drop_its_page(spark, responses_dir):
    parsed_df = ingestion.ingest_match_list(spark, responses_dir)
    assert_rows_equal(parsed_df.select("pos", "match_id", "start_date"), [(2, None, 0)])


def test_string_in_nested_numeric_field_nulls_only_that_field(spark, tmp_path):
    players = [
        make_player_line("n/a", "hé", damage=["n/a", 5]),
        None,
        make_player_line(2, "h", healing=["NaN", 7]),
    ]
    body = {"game_number": 1, "teams": [{"players": players}], "esports_match_id": 3}
    data_dir = write_season(
        tmp_path, feed_responses=[make_response(1, "map_stats", json.dumps(body))]
    )
    assert_rows_equal(
        ingestion.ingest_map_stats(spark, data_dir).select(
            "player_id", "hero", "value"
        ),
        [(None, "hé", None), (None, "hé", 5.0), (2, "h", None), (2, "h", 7.0)],
    )


def test_sheet_parsing_preserves_line_numbers_whitespace_and_quoted_text(
    spark, tmp_path
):
    lines = [
        "\ufeffplayer,fantasyTeam",
        'ann,"A, ""B"""',
        "",
        " ",
        ",x",
        "#1,y" + "," * 30_000,
    ]
    lines.append("\ufeffbo,z")
    data_dir = write_season(
        tmp_path, sheet_uploads=[make_upload(1, "rosters", "\r\n".join(lines))]
    )
    assert_rows_equal(
        ingestion.load_roster_sheets(spark, data_dir).drop("upload_id", "uploaded_at"),
        [
            (2, "ANN", 'A, "B"', "assign"),
            (4, " ", None, "release"),
            (5, None, "x", "invalid"),
            (6, "#1", "y", "assign"),
            (7, "\ufeffBO", "z", "assign"),
        ],
    )


def test_csv_round_trip_is_lossless_and_uses_standard_dialect(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "#a",
        "Ж꺤😀",
    ]
    rows = [(text, 0.1 + index / 3) for index, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, value double")
    save_csv(df.limit(2), str(tmp_path))
    assert save_csv(df, str(tmp_path)).orderBy("value").collect() == rows
    assert sorted(row["text"] for row in _read_csv_rows(tmp_path)) == sorted(
        t or "" for t in texts
    )


def test_large_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    schema = "player string, fantasy_team string"
    header = "\ufeffplayer,fantasyTeam\r\n"
    single_line_records = [
        'ann,"A, ""B"""',
        '"",',
        ' pad ,5" tall',
        "#1,Жук,extra",
        "",
        "player,fantasyTeam",
    ]
    subdir = tmp_path / "100% [new]"
    subdir.mkdir()
    (tmp_path / "large.csv").write_text(
        header + "\r\n".join(single_line_records * 2000), newline=""
    )
    partition_ids = read_csv_parallel(spark, str(tmp_path), schema).select(
        F.spark_partition_id()
    )
    assert partition_ids.distinct().count() > 5

    for index, record in enumerate(
        ['bo,"two\r\nlines"', "  ", "\ufeffcy,x", '"a"b,"c']
    ):
        (subdir / f"{index} +.csv").write_text(
            header + f"x,y\r\n{record}\r\n" * 3, newline=""
        )
    expected = read_csv(spark, str(tmp_path), schema).collect()
    assert ("bo", "two\nlines") in expected and len(expected) > 10_015
    assert_rows_equal(read_csv_parallel(spark, str(tmp_path), schema), expected)


@pytest.mark.usefixtures("many_partitions")
def test_leaderboard_is_sorted_across_part_files(spark, season_dir, tmp_path):
    reports.player_leaderboard(spark, season_dir, str(tmp_path))
    sort_keys = [(int(row["place"]), row["name"]) for row in _read_csv_rows(tmp_path)]
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert sort_keys == sorted(sort_keys)


@pytest.mark.usefixtures("many_partitions")
def test_opponents_are_sorted_across_part_files(spark, season_dir, tmp_path):
    competition.match_opponents(spark, season_dir, str(tmp_path))
    parts = [spark.read.parquet(str(part)) for part in sorted(tmp_path.glob("part-*"))]
    sort_keys = [(row.match_id, row.pos) for part in parts for row in part.collect()]
    assert len(parts) > 1
    assert sort_keys == sorted(sort_keys)


def test_compacted_documents_give_same_result_as_raw_downloads(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path / "map_stats.parquet")
    summary = maintenance.compact_map_documents(spark, awkward_dir, path)
    compacted_df = spark.read.parquet(path)
    assert compacted_df.count() == summary.count()
    assert compacted_df.exceptAll(
        spark.read.parquet(f"{awkward_dir}/map_stats.parquet")
    ).isEmpty()
    lines = scoring.map_hero_lines(spark, str(tmp_path))
    assert_matches_sql(lines, awkward_dir, sql.build_statement("map_hero_lines"))


def test_stats_exceeding_pivot_limit_are_written_in_column_groups(
    spark, tmp_path, configure
):
    configure({"spark.sql.pivotMaxValues": "2"})
    lines = [
        make_player_line(1, "h", a=[1, 3], A=-1, b=0, c=5, d=7),
        make_player_line(2, "h", a=4),
    ]
    data_dir = write_season(tmp_path, map_stats=[make_map_document(1, 1, 1, *lines)])
    assert_rows_equal(
        scoring.wide_stats_table(spark, data_dir, str(tmp_path / "wide")),
        [
            ("A", 2, 1, -1.0, 0.0),
            ("a", 2, 2, 6.0, 4.0),
            ("b", 2, 0, 0.0, 0.0),
            ("c", 2, 1, 5.0, 5.0),
            ("d", 2, 1, 7.0, 7.0),
        ],
    )
    last_group = spark.read.parquet(str(tmp_path / "wide" / "group-3"))
    assert_rows_equal(last_group, [(1, 1, 1, "h", 7.0), (1, 1, 2, "h", 0.0)])


def test_records_are_detected_by_json_type_regardless_of_field_values(spark, tmp_path):
    entries = [
        r'{"id": 1, "x": {"a": 1, "a": 2}, "name": "n\"", "big": 1e400, "id": 1, "": "12"}',
        r'"{\"id\": 2, \"hidden\": 1}"',
        r'"\u007b\"id\": 3}"',
        r'{"id": 4, "x": "[1]", "\u0062ig": null, "name": false}',
    ]
    body = f'{{"content": [{", ".join(entries)}]}}'
    data_dir = write_season(
        tmp_path, feed_responses=[make_response(1, "match_list", body)]
    )
    assert_rows_equal(
        ingestion.feed_field_census(spark, data_dir).select(
            "field", "json_type", "records"
        ),
        [
            ("id", "number", 2),
            ("x", "object", 1),
            ("x", "string", 1),
            ("name", "string", 1),
            ("name", "boolean", 1),
            ("big", "number", 1),
            ("big", "null", 1),
            ("", "string", 1),
        ],
    )
    matches = ingestion.ingest_match_list(spark, data_dir)
    assert_rows_equal(matches.select("pos", "match_id"), [(0, 1), (3, 4)])


def test_commit_log_finds_latest_entry_with_few_existence_checks(
    spark, tmp_path, monkeypatch
):
    for version in range(1, 1001):
        (tmp_path / f"{version:012d}.json").write_text(json.dumps({"number": version}))
    calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    commit_log = files.CommitLog(spark, str(tmp_path))
    assert commit_log.latest() == {"number": 1000} and len(calls) <= 20
    files.CommitLog(spark, str(tmp_path)).record({"number": 1001})
    assert commit_log.latest() == {"number": 1001}


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_eager_shuffle_cleanup_deletes_files_and_restores_config(spark):
    def list_shuffle_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            path
            for path in disk_manager.getAllFiles().mkString("\n").split("\n")
            if ".data" in path
        }

    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    files_before = list_shuffle_files()
    deadline = time.monotonic() + 30
    with eager_shuffle_cleanup(spark):
        materialized_df = materialize(spark.range(1000).repartition(5))
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert materialized_df.count() == 1000 and spark.conf.get(config_key) == "false"


def _read_csv_rows(directory):
    for part in sorted(directory.glob("part-*")):
        with part.open(encoding="utf-8", newline="") as file:
            yield from csv.DictReader(file)
