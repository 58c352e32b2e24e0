"""Explicit schemas for the stored tables and the provider's JSON. Schema inference is not used."""

from dataclasses import dataclass

# The stats in every scored stat line, and the provider's six per-10-minute rates.
STATS = ["eliminations", "damage", "healing", "deaths"]
RATE_COLUMNS = [
    "eliminations_avg_per_10m",
    "hero_damage_avg_per_10m",
    "healing_avg_per_10m",
    "deaths_avg_per_10m",
    "final_blows_avg_per_10m",
    "ultimates_earned_avg_per_10m",
]

# Metadata on every download, and the columns that sort downloads from oldest to newest.
FETCH_METADATA_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz"
FETCH_ORDER = ["fetched_at", "fetch_id"]
# The equivalent metadata and sort order for lines of uploaded sheets.
UPLOAD_LINE_SCHEMA = "upload_id bigint, uploaded_at timestamp_ntz, line_no int"
UPLOAD_ORDER = ["uploaded_at", "upload_id", "line_no"]


def _map_document_schema(player_fields: str) -> str:
    return (
        "esports_match_id bigint, game_number int, "
        f"teams array<struct<players array<struct<{player_fields}>>>>"
    )


def _player_stats_schema(stat_fields: str) -> str:
    hero_fields = f"name string, stats array<struct<{stat_fields}>>"
    return f"esports_player_id bigint, heroes array<struct<{hero_fields}>>"


_MAP_READINGS_FIELDS = _map_document_schema(
    _player_stats_schema("name string, value double")
)
_MAP_DOCUMENT_FIELDS = _map_document_schema(
    _player_stats_schema("id string, name string, value double")
)
_MATCH_DETAIL_FIELDS = "id bigint, scores array<struct<value int>>, games array<struct<number int, state string>>"
_COMPETITORS_FIELD = "competitors array<struct<name string>>"
_PLAYER_FIELDS = "id bigint, name string, teams array<struct<team struct<id bigint>>>"
_SEASON_STAT_FIELDS = ", ".join(
    f"{column} double" for column in ["time_played_total", *RATE_COLUMNS]
)

TABLE_SCHEMAS = {
    "map_stats": f"{FETCH_METADATA_SCHEMA}, {_MAP_DOCUMENT_FIELDS}",
    "match_details": f"{FETCH_METADATA_SCHEMA}, {_MATCH_DETAIL_FIELDS}",
    "match_list": f"id bigint, start_date bigint, {_COMPETITORS_FIELD}",
    "player_list": _PLAYER_FIELDS,
    "team_list": "competitor struct<id bigint, name string, abbreviated_name string>",
    "season_stats": (
        "player_id bigint, name string, role string, team string, team_id bigint, "
        + _SEASON_STAT_FIELDS
    ),
    "match_calendar": "id bigint, stage int, week int, tag string",
    "draft_picks": "player string, fantasy_team string, extra string",
    "rosters": "player string, fantasy_team string",
    "feed_responses": f"{FETCH_METADATA_SCHEMA}, feed string, http_status int, body string",
    "sheet_uploads": "upload_id bigint, uploaded_at timestamp_ntz, sheet string, csv_text string",
}

# Pruned read schemas for map_stats. Spark cannot prune fields this deep in nested arrays,
# and every field that is read is also shuffled when selecting the latest documents.
MAP_READINGS_SCHEMA = f"{FETCH_METADATA_SCHEMA}, {_MAP_READINGS_FIELDS}"
MAP_METADATA_SCHEMA = (
    f"{FETCH_METADATA_SCHEMA}, esports_match_id bigint, game_number int"
)
MAP_PLAYERS_SCHEMA = (
    f"{FETCH_METADATA_SCHEMA}, {_map_document_schema('esports_player_id bigint')}"
)
MAP_HEROES_SCHEMA = f"{FETCH_METADATA_SCHEMA}, {_map_document_schema('heroes array<struct<name string>>')}"
_PLAYER_PICKS_FIELDS = "esports_player_id bigint, heroes array<struct<name string>>"
MAP_LINEUPS_SCHEMA = (
    f"{FETCH_METADATA_SCHEMA}, {_map_document_schema(_PLAYER_PICKS_FIELDS)}"
)


@dataclass(frozen=True)
class ListFeed:
    """A feed whose response is a page of records under a single envelope key."""

    envelope: str
    record: str


@dataclass(frozen=True)
class DocumentFeed:
    """A feed whose response is a single record with required key fields (``identity``)."""

    identity: dict[str, str]
    record: str


LIST_FEEDS = {
    "season_stats": ListFeed(
        "data",
        f"playerId bigint, name string, role string, team string, teamId bigint, {_SEASON_STAT_FIELDS}",
    ),
    "match_list": ListFeed(
        "content", f"id bigint, startDate bigint, {_COMPETITORS_FIELD}"
    ),
    "player_list": ListFeed("content", _PLAYER_FIELDS),
    "team_list": ListFeed(
        "competitors",
        "competitor struct<id bigint, name string, abbreviatedName string>",
    ),
}
DOCUMENT_FEEDS = {
    "match_details": DocumentFeed({"id": "bigint"}, _MATCH_DETAIL_FIELDS),
    "map_stats": DocumentFeed(
        {"esports_match_id": "bigint", "game_number": "int"}, _MAP_READINGS_FIELDS
    ),
}
FEEDS = [*LIST_FEEDS, *DOCUMENT_FEEDS]
# The match ID column of each match-related table.
MATCH_ID_COLUMNS = {
    "match_list": "id",
    "match_calendar": "id",
    "match_details": "id",
    "map_stats": "esports_match_id",
}
SHEETS = ["match_calendar", "draft_picks", "rosters"]
