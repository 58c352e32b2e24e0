"""Tests that streaming jobs match the batch result despite arrival order, batching and crashes."""

import itertools
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from scoreloom import League, sql
from scoreloom.sources.files import CommitLog
from scoreloom.streaming.monitoring import HourlyFetches, MatchCompleteness, MatchStatus
from scoreloom.streaming.routing import FeedRouter
from scoreloom.streaming.scoring import MapPoints, WeeklyBest
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.seasons import (
    make_edge_case_season,
    make_single_week_season,
    make_match_detail,
    make_map_document,
    make_player_line,
    make_response,
    make_example_season,
    write_season,
    write_table,
)

SQL_DEFINITION_BY_JOB = {
    FeedRouter: "routed_responses",
    MatchStatus: "match_statuses",
    MatchCompleteness: "match_completeness",
    HourlyFetches: "hourly_fetches",
    MapPoints: "player_match_points",
    WeeklyBest: "weekly_best_match",
}


class Inbox:
    def __init__(self, directory, tables):
        self._folder = directory
        self._numbers = itertools.count()
        for table in tables:
            (directory / table).mkdir(parents=True)

    def deliver(self, **tables):
        for table, rows in tables.items():
            write_table(
                self._folder / table / f"{next(self._numbers)}.parquet", table, rows
            )

    def feed(self, job):
        job.follow(str(self._folder), files_per_batch=1).awaitTermination()
        return job.read()


def make_job_factory(job_class, spark, store_dir, static_dir):
    static_args = (
        [League.from_tables(spark, static_dir)] if job_class is WeeklyBest else []
    )
    return partial(job_class, spark, str(store_dir), *static_args)


@pytest.mark.parametrize("kind", SQL_DEFINITION_BY_JOB)
def test_crash_before_final_batch_commit_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    season = make_edge_case_season()
    inbox = Inbox(tmp_path / "inbox", kind.inputs)
    make_job = make_job_factory(kind, spark, tmp_path / "store", awkward_dir)
    original_record, commits, crash_at = CommitLog.record, [], None

    def record_or_crash(commit_log, entry):
        commits.append(entry)
        if len(commits) == crash_at:
            raise OSError("made-up crash")
        original_record(commit_log, entry)

    monkeypatch.setattr(CommitLog, "record", record_or_crash)
    inbox.deliver(**{table: season[table][0::3] for table in kind.inputs})
    inbox.feed(make_job())

    crash_at = 2 * len(commits)
    for offset in (1, 2):
        inbox.deliver(**{table: season[table][offset::3] for table in kind.inputs})
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inbox.feed(make_job())
    assert_matches_sql(
        inbox.feed(make_job()),
        awkward_dir,
        sql.build_statement(SQL_DEFINITION_BY_JOB[kind]),
    )


@pytest.mark.parametrize("kind", SQL_DEFINITION_BY_JOB)
def test_empty_batch_produces_empty_table(spark, empty_dir, tmp_path, kind):
    inbox = Inbox(tmp_path / "inbox", kind.inputs)
    inbox.deliver(**dict.fromkeys(kind.inputs, []))
    result = inbox.feed(make_job_factory(kind, spark, tmp_path / "store", empty_dir)())
    assert_matches_sql(
        result, empty_dir, sql.build_statement(SQL_DEFINITION_BY_JOB[kind])
    )


def test_weekly_best_falls_back_when_best_match_is_corrected_or_reopened(
    spark, tmp_path
):
    static_dir = write_season(tmp_path / "static", **make_example_season())
    job = make_job_factory(WeeklyBest, spark, tmp_path / "store", static_dir)()
    inbox = Inbox(tmp_path / "inbox", WeeklyBest.inputs)

    def run_batch(**tables):
        inbox.deliver(**tables)
        return inbox.feed(job).select("match_id", "points").collect()

    def make_scored_map(fetch_id, match_id, points, hour):
        return make_map_document(
            fetch_id,
            match_id,
            1,
            make_player_line(10, "h", damage=1000 * points),
            hour=hour,
        )

    assert (
        run_batch(
            map_stats=[
                make_scored_map(1, 100, 9, hour=1),
                make_scored_map(2, 101, 5, hour=1),
            ]
        )
        == []
    )
    assert run_batch(
        match_details=[
            make_match_detail(1, 100, "DONE"),
            make_match_detail(2, 101, "DONE"),
        ]
    ) == [(100, 9)]
    corrected_map = make_scored_map(3, 100, 2, hour=2)
    stale_map = make_scored_map(4, 101, 99, hour=0)
    assert run_batch(map_stats=[corrected_map, stale_map]) == [(101, 5)]
    assert run_batch(match_details=[make_match_detail(3, 101, "PENDING", hour=3)]) == [
        (100, 2)
    ]


def test_correcting_one_match_rewrites_few_files_in_its_week(
    spark, tmp_path, configure
):
    configure({"spark.scoreloom.rangeWidth": "40"})
    season = make_single_week_season(400)
    inbox = Inbox(tmp_path / "inbox", WeeklyBest.inputs)
    static_dir = write_season(tmp_path / "static", **season)
    job = make_job_factory(WeeklyBest, spark, tmp_path / "store", static_dir)()
    inbox.deliver(**{table: season[table] for table in WeeklyBest.inputs})
    week_files = set(inbox.feed(job).inputFiles())
    all_files = set(tmp_path.glob("store/**/*.parquet"))

    season["map_stats"].append(
        make_map_document(999, 7, 1, make_player_line(14, "h", damage=9000), hour=1)
    )
    inbox.deliver(map_stats=season["map_stats"][-1:])
    weekly_best_df = inbox.feed(job)
    assert (
        len(week_files) == 15
        and len(week_files - set(weekly_best_df.inputFiles())) <= 2
    )
    assert (
        len(set(tmp_path.glob("store/**/*.parquet")) - all_files) <= len(all_files) / 9
    )
    corrected_dir = write_season(tmp_path / "corrected", **season)
    assert_matches_sql(
        weekly_best_df, corrected_dir, sql.build_statement("weekly_best_match")
    )


def test_routed_feeds_and_quarantine_are_plain_parquet_tables(spark, tmp_path):
    rows = [
        make_response(1, "team_list", {"competitors": []}),
        make_response(2, "team_list", "<made up>"),
    ]
    inbox = Inbox(tmp_path / "inbox", FeedRouter.inputs)
    inbox.deliver(feed_responses=rows)
    inbox.deliver(feed_responses=rows)
    inbox.feed(FeedRouter(spark, str(tmp_path / "store")))
    for table, expected in {"team_list": rows[0], "quarantine": rows[1]}.items():
        stored_df = spark.read.parquet(
            str(tmp_path / "store" / "routed" / f"table={table}")
        )
        assert_rows_equal(
            stored_df.select("fetch_id", "body"),
            [(expected["fetch_id"], expected["body"])],
        )
