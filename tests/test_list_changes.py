"""Test that match, player and team list changes update stored facts by rescoring only affected matches."""

import pytest

from scoreloom import League, sql
from scoreloom.cli import main
from scoreloom.stores.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.seasons import (
    make_single_week_season,
    make_map_document,
    make_player_line,
    match,
    make_player,
    make_response,
    make_team,
    write_season,
)


@pytest.fixture
def season(configure):
    """Build 60 matches across three archive partitions. Player 5 plays but is not in the player list."""
    configure({"spark.scoreloom.rangeWidth": "20"})
    tables = make_single_week_season(60)
    tables["player_list"][5] = make_player(999, "Benched", 5)
    return tables


def test_list_changes_rescore_only_affected_matches_and_persist_across_batches(
    spark, tmp_path, season
):
    def make_batch(name, **tables):
        return League.from_tables(spark, write_season(tmp_path / name, **tables))

    data_dir = write_season(tmp_path / "season", **season)
    store_dir = str(tmp_path / "store")
    season["player_list"][2] = make_player(2, "Transferred", 9)
    season["match_list"][4] = match(4)
    responses = [
        make_response(
            1, "player_list", {"content": [season["player_list"][2]]}, hour=5
        ),
        make_response(
            2, "match_list", {"content": [{"id": 4, "competitors": []}]}, hour=5
        ),
    ]
    first_batch_dir = write_season(tmp_path / "first", feed_responses=responses)
    main(
        [
            "relist",
            "--data",
            data_dir,
            "--arrived",
            first_batch_dir,
            "--store",
            store_dir,
        ]
    )

    # Corrupt the downloads for matches 20 to 59 so that any attempt to read them fails.
    unaffected_files = list(
        tmp_path.glob("store/downloads/*/copy=0/part=[!0]*/*.parquet")
    )
    for path in unaffected_files:
        path.write_bytes(b"not Parquet")
    warehouse = Warehouse(spark, store_dir, League.from_tables(spark, data_dir))
    substitutes_doc = make_map_document(
        99,
        7,
        1,
        make_player_line(2, "h", damage=3000),
        make_player_line(5, "h", damage=4000),
        hour=6,
    )
    warehouse.apply(make_batch("second", map_stats=[substitutes_doc]))

    season["map_stats"].append(substitutes_doc)
    season["player_list"].append(make_player(5, "Newcomer", 5))
    season["team_list"][0] = make_team(0, "Renamed", "RN")
    renamed_team = {"competitor": {"id": 0, "name": "Renamed", "abbreviatedName": "RN"}}
    responses = [
        make_response(3, "player_list", {"content": season["player_list"][3:]}, hour=7),
        make_response(4, "team_list", {"competitors": [renamed_team]}, hour=7),
        make_response(
            5, "player_list", {"content": [make_player(2, "Outdated", 2)]}, hour=1
        ),
    ]
    summary_df = warehouse.apply_lists(
        make_batch("third", feed_responses=responses).table("feed_responses")
    )

    # The new player's two lines are inserted, and the renamed team's one line is replaced.
    assert_rows_equal(summary_df, [("S1W1", 116, 118, 3, 1, 0, 123.0)])
    assert len(unaffected_files) == 4
    amended_dir = write_season(tmp_path / "amended", **season)
    assert_matches_sql(
        warehouse.facts.read(), amended_dir, sql.build_statement("scored_facts")
    )
