"""Tests for the publish job and the CLI, using landing directories written without Spark."""

import csv
import json
from datetime import datetime

import pytest

from scoreloom import sql
from scoreloom.cli import main
from scoreloom.plans.catalog import JOBS
from scoreloom.sources.landing import LandingZone
from scoreloom.sources.schemas import TABLE_SCHEMAS
from scoreloom.stores.facts import FactStore
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.seasons import (
    make_match_detail,
    make_map_document,
    make_player_line,
    make_player,
    make_response,
    make_example_season,
    write_season,
    write_table,
)

ENVELOPE_KEYS = {
    "season_stats": "data",
    "match_list": "content",
    "player_list": "content",
    "team_list": "competitors",
}
PROVIDER_FIELD_NAMES = {
    "player_id": "playerId",
    "team_id": "teamId",
    "start_date": "startDate",
    "abbreviated_name": "abbreviatedName",
}
HEADERS = {
    "match_calendar": {"id": "id", "stage": "stage", "week": "week", "tag": "tag"},
    "draft_picks": {"player": "Player", "fantasy_team": "Fantasy Team", "extra": ""},
    "rosters": {"player": "player", "fantasy_team": "fantasyTeam"},
}


class SimulatedFailure(Exception):
    pass


def raise_simulated_failure(report):
    raise SimulatedFailure


def write_landing_files(directory, season):
    directory.mkdir(exist_ok=True)
    for table in [*ENVELOPE_KEYS, "match_details", "map_stats"]:
        pages = season[table]
        if table in ENVELOPE_KEYS:
            pages = [
                {ENVELOPE_KEYS[table]: records} for records in (pages[:2], pages[2:])
            ]
        text = "".join(
            json.dumps(page, default=datetime.isoformat) + "\n" for page in pages
        )
        for internal_name, provider_name in PROVIDER_FIELD_NAMES.items():
            text = text.replace(f'"{internal_name}"', f'"{provider_name}"')
        (directory / f"{table}.json").write_text(text)
    for table, header in HEADERS.items():
        with (directory / f"{table}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            csv.DictWriter(file, header).writerows([header, *season[table]])
    return str(directory)


@pytest.mark.usefixtures("spark")
def test_missing_input_fails_before_writing_output(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["publish", "--input", str(tmp_path), "--output", str(tmp_path / "out")])
    assert exc_info.value.code == 2
    assert "rosters.csv" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_reads_files_recursively_and_rejects_each_malformed_response_once(
    spark, tmp_path
):
    def make_page(player_id, **json_options):
        return json.dumps(
            {"content": [make_player(player_id, "Ann", 1, 2)]}, **json_options
        )

    # These inputs are deliberately malformed, and the error pages are synthetic.
    html_error = "<html><body>Bad gateway</body></html>"
    json_error = '{"error": 1}'
    whole_file_cases = {
        "cut.json": (make_page(0, indent=2)[:-9], "malformed"),
        "flat.json": ('{"content": [\n{"id": 1},\n{"id": 2},\n{"id', "malformed"),
        "page.html": (
            "<!DOCTYPE html>\n" + html_error.replace("><", ">\n<"),
            "malformed",
        ),
        "error.json": ('{\n"error": 1\n}', "no_payload"),
        "two.response": (f"{make_page(0)}\n{make_page(0)}", "malformed"),
    }
    jsonl_cases = {
        "mostly_broken.json": [
            make_page(0)[:23],
            make_page(1),
            make_page(0)[:13],
            "Timeout",
        ],
        "all_broken.json": [make_page(0)[:30], make_page(0)[:40], "Timeout", "Timeout"],
        "outage.json": [html_error] * 3,
        "named.jsonl": ["[1,", "2,", "3"],
    }
    contents = {name: text for name, (text, _) in whole_file_cases.items()}
    contents |= {name: "\n".join(lines) for name, lines in jsonl_cases.items()}
    contents |= {
        "a/b/c.json": f"{make_page(2)}\n{json_error}",
        "day=1/100% [x]/d +.json": make_page(3, indent=0),
    }
    for name, text in contents.items():
        path = tmp_path / "player_list.json" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    landing = LandingZone(spark, str(tmp_path), ["player_list"])
    assert_rows_equal(
        landing.read("player_list", TABLE_SCHEMAS["player_list"]).select("id"),
        [(1,), (2,), (3,)],
    )
    rejected_lines = [
        (text, "malformed")
        for lines in jsonl_cases.values()
        for text in lines
        if text != make_page(1)
    ]
    expected = [*whole_file_cases.values(), *rejected_lines, (json_error, "no_payload")]
    assert_rows_equal(landing.rejected().select("text", "reason"), expected)


def test_multiline_response_spanning_input_splits_is_read_intact(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    page = {
        "content": [make_player(player_id, "Ann", 1, 2) for player_id in range(50_000)]
    }
    (tmp_path / "player_list.json").write_text(json.dumps(page, indent=2))
    landing = LandingZone(spark, str(tmp_path), ["player_list"])
    assert landing.rejected().isEmpty()
    assert landing.read("player_list", TABLE_SCHEMAS["player_list"]).count() == 50_000


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    data_dir = write_season(tmp_path / "data", **make_example_season())
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "available_players",
            "--data",
            data_dir,
            "--owner",
            "Owner2",
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).count() == 3


@pytest.mark.usefixtures("spark")
def test_cli_streams_from_inbox(tmp_path, capsys):
    details_dir = tmp_path / "match_details"
    details_dir.mkdir()
    write_table(
        details_dir / "1.parquet", "match_details", [make_match_detail(1, 7, "PENDING")]
    )
    main(
        [
            "follow",
            "match_status",
            "--inbox",
            str(tmp_path),
            "--store",
            str(tmp_path / "store"),
        ]
    )
    assert "pending" in capsys.readouterr().out


def test_cli_builds_and_refreshes_fact_table(spark, tmp_path, capsys):
    season = make_example_season()
    store_dir = str(tmp_path / "store")
    data_dir = write_season(tmp_path / "data", **season)
    batches = {
        "map_stats": [
            make_map_document(
                20, 103, 2, make_player_line(11, "h3", damage=500), hour=6
            )
        ],
        "match_details": [make_match_detail(21, 103, "DONE", "DONE", hour=5)],
    }
    for table, rows in batches.items():
        season[table] += rows
        batch_dir = write_season(tmp_path / table, **{table: rows})
        main(
            [
                "refresh",
                "--data",
                data_dir,
                "--arrived",
                batch_dir,
                "--store",
                store_dir,
            ]
        )
    assert "28.5" in capsys.readouterr().out
    full_season_dir = write_season(tmp_path / "whole", **season)
    facts = FactStore(spark, f"{store_dir}/facts").read()
    assert_matches_sql(facts, full_season_dir, sql.build_statement("scored_facts"))
