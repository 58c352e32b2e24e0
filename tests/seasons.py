"""Small season datasets for tests. All names, stats and malformed responses are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.sources.schemas import RATE_COLUMNS, TABLE_SCHEMAS

SEASON_START = datetime(2024, 3, 10, 2, 30)
SEASON_START_MILLIS = 1_710_037_800_000
HOUR_MILLIS = 3_600_000


def write_table(path, table, rows):
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_season(output_dir, **tables):
    """Write each table (a list of dicts, empty if omitted) as Parquet and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for table in TABLE_SCHEMAS:
        write_table(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def at(hour):
    return SEASON_START + timedelta(hours=hour)


def make_team(team_id, name, abbrev):
    return {"competitor": {"id": team_id, "name": name, "abbreviated_name": abbrev}}


def make_player(player_id, name, *team_ids):
    return {
        "id": player_id,
        "name": name,
        "teams": [{"team": {"id": i}} for i in team_ids],
    }


def match(match_id, *team_names, hour=0):
    start = None if hour is None else SEASON_START_MILLIS + hour * HOUR_MILLIS
    return {
        "id": match_id,
        "start_date": start,
        "competitors": [{"name": n} for n in team_names],
    }


def make_calendar_entry(match_id, stage, week):
    return {"id": match_id, "stage": stage, "week": week, "tag": f"S{stage}W{week}"}


def make_match_detail(fetch_id, match_id, *states, hour=0, scores=(3, 1)):
    return {
        "fetch_id": fetch_id,
        "fetched_at": at(hour),
        "id": match_id,
        "scores": [{"value": score} for score in scores],
        "games": [
            {"number": n, "state": state} for n, state in enumerate(states, start=1)
        ],
    }


def make_player_line(player_id, hero, **stats):
    """Build a player entry with one hero. A list value produces one stat entry per element."""
    stat_entries = [
        {"id": "x", "name": name, "value": value}
        for name, values in stats.items()
        for value in (values if isinstance(values, list) else [values])
    ]
    return {
        "esports_player_id": player_id,
        "heroes": [{"name": hero, "stats": stat_entries}],
    }


def make_map_document(fetch_id, match_id, game, *players, hour=0):
    return {
        "fetch_id": fetch_id,
        "fetched_at": at(hour),
        "esports_match_id": match_id,
        "game_number": game,
        "teams": [{"players": list(players)}],
    }


def make_season_stats(player_id, name, role, abbrev=None, **overrides):
    rates = dict.fromkeys(RATE_COLUMNS, 10.0)
    player_fields = {"player_id": player_id, "name": name, "role": role, "team": abbrev}
    return player_fields | {"time_played_total": 600.0} | rates | overrides


def make_response(fetch_id, feed, body, status=200, hour=0):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    fetch_metadata = {"fetch_id": fetch_id, "fetched_at": at(hour)}
    return fetch_metadata | {"feed": feed, "http_status": status, "body": text}


def make_upload(upload_id, sheet, csv_text, hour=0):
    return {
        "upload_id": upload_id,
        "uploaded_at": at(hour),
        "sheet": sheet,
        "csv_text": csv_text,
    }


def make_example_season():
    """Build a season of five players and six matches, small enough to score by hand."""
    bob_line = make_player_line(11, "h3", eliminations=2, damage=1000)
    excluded_line = make_player_line(10, "h1", eliminations=50, damage=1000)
    return {
        "team_list": [make_team(1, "Alpha", "ALP"), make_team(2, "Beta", "BET")],
        "player_list": [
            make_player(10, "Ann", 1),
            make_player(11, "Bob", 1),
            make_player(20, "Cy", 2),
            make_player(30, "Dee"),
            make_player(40, "Eve", 9),
        ],
        "season_stats": [
            make_season_stats(10, "Ann", "support", "ALP"),
            make_season_stats(11, "Bob", "tank", "ALP"),
            make_season_stats(99, "Zed", "offense", "BET"),
        ],
        "rosters": [{"player": "aNn", "fantasy_team": "Owner1"}],
        "draft_picks": [{"player": "BOB", "fantasy_team": "Owner2"}],
        "match_list": [
            match(match_id, "Alpha", "Beta") for match_id in range(100, 106)
        ],
        "match_calendar": [
            make_calendar_entry(100, 1, 1),
            make_calendar_entry(101, 1, 1),
        ]
        + [make_calendar_entry(match_id, 1, 2) for match_id in (102, 103, 104)],
        "match_details": [
            make_match_detail(1, 100, "DONE", "DONE"),
            make_match_detail(2, 101, "DONE", "DONE", "DONE", "DONE"),
            make_match_detail(3, 102, "DONE"),
            make_match_detail(4, 103, "DONE", "PENDING"),
            make_match_detail(5, 104),
            make_match_detail(6, 105, "DONE"),
        ],
        "map_stats": [
            make_map_document(
                1,
                100,
                1,
                make_player_line(10, "h1", eliminations=10, damage=2000, healing=1000),
                make_player_line(11, "h3", eliminations=12, damage=2000),
                make_player_line(20, "h1", eliminations=20, damage=1000),
                make_player_line(30, "h1", eliminations=2, damage=1000),
                make_player_line(40, "h1", eliminations=2, damage=1000),
            ),
            make_map_document(
                2, 100, 2, make_player_line(10, "h2", eliminations=4, damage=1000)
            ),
            make_map_document(
                3,
                101,
                1,
                make_player_line(10, "h2", eliminations=[6, 10], damage=1000),
                bob_line,
            ),
            *[make_map_document(2 + game, 101, game, bob_line) for game in (2, 3, 4)],
            make_map_document(
                7, 102, 1, make_player_line(10, "h1", eliminations=2, damage=1000)
            ),
            make_map_document(8, 103, 1, excluded_line),
            make_map_document(9, 105, 1, excluded_line),
        ],
    }


def make_single_week_season(num_matches):
    """Build one week of `num_matches` single-map matches, each between two one-player teams."""
    sides = {i: [2 * i, 2 * i + 1] for i in range(num_matches)}
    return {
        "team_list": [
            make_team(i, f"Team{i}", f"T{i}") for i in range(2 * num_matches)
        ],
        "player_list": [
            make_player(i, f"Player{i}", i) for i in range(2 * num_matches)
        ],
        "match_list": [match(i, *(f"Team{side}" for side in sides[i])) for i in sides],
        "match_calendar": [make_calendar_entry(i, 1, 1) for i in sides],
        "match_details": [make_match_detail(i, i, "DONE") for i in sides],
        "map_stats": [
            make_map_document(
                i,
                i,
                1,
                *(make_player_line(side, "h", damage=1000) for side in sides[i]),
            )
            for i in sides
        ],
    }


def make_edge_case_season(seed=1):
    """Build a random season with many nulls, duplicates, ties, name collisions and strings that need quoting."""
    return _EdgeCaseSeasonBuilder(seed).tables()


class _EdgeCaseSeasonBuilder:
    NAMES = [
        "Ann",
        "ANN",
        "Anna",
        " Bob",
        "Bob",
        "Bo",
        "Zoë",
        "Жук",
        "꺤갏",
        'Q,"x"',
        "",
        "😀a",
        "a",
    ]
    TEAMS = ["Alpha", "Beta", "alpha", 'Ga,"mma" ', "Line\nBreak"]
    OWNERS = ["Velvet Otters", "Otters, Again", 'The "Best"', "FreeAgent", " Pad "]
    TAGS = ["S1W1", "S1W2", "S2W1", "S3W1", "S4W1", "s1w1", "S1W1 ", "", "a/b=c"]
    HEROES = ["h1", "h2", "H1", "h3", ""]
    STATS = [
        "eliminations",
        "damage",
        "healing",
        "deaths",
        "Damage",
        "damage.blocked",
        "a`b c",
    ]
    HOURS = [0, 0, 1, 2, 30, 200, 1400, 2300, 2600]

    def __init__(self, seed):
        self._random = random.Random(seed)

    def tables(self):
        table_specs = {
            "map_stats": (160, lambda i: self._stamp(i) | self._map()),
            "match_details": (60, lambda i: self._stamp(i) | self._detail()),
            "match_list": (22, lambda i: self._match(i, "start_date")),
            "player_list": (15, self._player),
            "team_list": (9, lambda i: self._team("abbreviated_name")),
            "season_stats": (14, lambda i: self._figures(i, "player_id", "team_id")),
            "match_calendar": (45, lambda i: self._calendar_row()),
            "draft_picks": (12, lambda i: self._owner_row()),
            "rosters": (10, lambda i: self._owner_row()),
            "feed_responses": (120, self._response),
        }
        tables = {}
        for table, (count, make_row) in table_specs.items():
            rows = [make_row(i) for i in range(count)]
            tables[table] = rows + self._random.choices(rows, k=count // 4)
            self._random.shuffle(tables[table])
        return tables | {"sheet_uploads": [self._upload(i) for i in range(50)]}

    def _maybe(self, value):
        return None if self._random.random() < 0.07 else value

    def _one(self, values):
        return self._maybe(self._random.choice(values))

    def _some(self, make_item, sizes):
        return self._maybe(
            [self._maybe(make_item()) for _ in range(self._random.choice(sizes))]
        )

    def _stamp(self, fetch_id):
        return {"fetch_id": fetch_id, "fetched_at": at(self._random.choice(self.HOURS))}

    def _map(self):
        def make_stat():
            value = self._one([0.0, 2.0, 2.0, 4.0, 1000.0, 1000.0, -500.0, 90000.0])
            return {"id": "x", "name": self._one(self.STATS), "value": value}

        def make_hero():
            return {
                "name": self._one(self.HEROES),
                "stats": self._some(make_stat, [0, 1, 2, 5]),
            }

        def make_player_entry():
            player_id = self._one(range(17))
            return {
                "esports_player_id": player_id,
                "heroes": self._some(make_hero, [0, 1, 2]),
            }

        return {
            "esports_match_id": self._one(range(24)),
            "game_number": self._one([0, 1, 1, 2, 2, 3, 7]),
            "teams": self._some(
                lambda: {"players": self._some(make_player_entry, [0, 3, 6])},
                [0, 2, 2, 2],
            ),
        }

    def _detail(self):
        def make_game():
            state = self._one(["DONE"] * 12 + ["LIVE", "pending", "PENDING"])
            return {"number": self._one([-1, 0, 1, 2, 3, 3, 4]), "state": state}

        return {
            "id": self._one(range(24)),
            "scores": self._some(
                lambda: {"value": self._one(range(3))}, [1] + [2] * 12
            ),
            "games": self._some(make_game, [0, 1, 3, 3, 3]),
        }

    def _match(self, match_id, date_field):
        start = self._maybe(
            SEASON_START_MILLIS + self._random.choice(self.HOURS) * HOUR_MILLIS
        )
        competitors = self._some(
            lambda: {"name": self._one(self.TEAMS)}, [0, 1, 3] + [2] * 20
        )
        return {"id": match_id, date_field: start, "competitors": competitors}

    def _player(self, player_id):
        teams = self._some(
            lambda: {"team": self._maybe({"id": self._one(range(6))})}, [0, 1, 1, 2]
        )
        return {"id": player_id, "name": self._one(self.NAMES), "teams": teams}

    def _team(self, abbrev_field):
        name_fields = {
            "name": self._one(self.TEAMS),
            abbrev_field: self._one(["A", "B", "C"]),
        }
        return {"competitor": self._maybe({"id": self._one(range(5))} | name_fields)}

    def _figures(self, player_id, id_field, team_field):
        return {
            id_field: player_id,
            "name": self._one(self.NAMES),
            "role": self._one(["tank", "support", "FreeAgent"]),
            "team": self._one(["A", "B", "D"]),
            team_field: self._one(range(5)),
            "time_played_total": self._one([0.0, 600.0, 1200.0]),
        } | {rate: self._one([2.0, 1000.0]) for rate in RATE_COLUMNS}

    def _calendar_row(self):
        stage_and_week = {"stage": self._one([1, 2]), "week": self._one([1, 2])}
        return {
            "id": self._one(range(23)),
            "tag": self._one(self.TAGS),
        } | stage_and_week

    def _owner_row(self):
        name = self._one([*self.NAMES, "BOB", "AN", "😀B", "ZOE", "NOBODY"])
        return {"player": name, "fantasy_team": self._one(self.OWNERS)}

    def _response(self, fetch_id):
        def make_page_factory(envelope_key, make_item):
            return lambda: {
                envelope_key: self._some(
                    lambda: make_item(self._one(range(20))), [0, 2, 5]
                )
            }

        def make_raw_stats(player_id):
            invalid_field = {
                self._random.choice([*RATE_COLUMNS, "new"]): self._one(
                    ["n/a", "n/a", [], {}]
                )
            }
            return (
                self._figures(player_id, "playerId", "teamId")
                | invalid_field
                | {"Active": True}
            )

        body_factories = {
            "map_stats": self._map,
            "match_details": self._detail,
            "season_stats": make_page_factory("data", make_raw_stats),
            "match_list": make_page_factory(
                "content", lambda i: self._match(i, "startDate")
            ),
            "player_list": make_page_factory("content", self._player),
            "team_list": make_page_factory(
                "competitors", lambda i: self._team("abbreviatedName")
            ),
            "news": dict,
        }
        feed = self._random.choice([*body_factories, "map_stats", "map_stats"])
        text = json.dumps(body_factories[feed](), indent=self._random.choice([None, 1]))
        malformed_bodies = [
            text[:-1],
            text + "x",
            text + text,
            f"[{text}]",
            " \n",
            "<html>",
            '{"error": 1}',
        ]
        body = self._one([text] * 20 + [f" {text}\n"] + malformed_bodies)
        status = self._one([200] * 15 + [503])
        return self._stamp(fetch_id) | {
            "feed": feed,
            "http_status": status,
            "body": body,
        }

    def _upload(self, upload_id):
        def format_csv_field(text):
            needs_quotes = set(text) & set(',"') or self._random.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        sheet = self._random.choice(["calendar", "draft", "rosters", "rosters"])
        numbers = ["1", "1", "2", " 1 ", "+1", "-2", "1.0", "x", "3000000000", "9" * 20]
        columns = (
            [numbers] * 3 + [self.TAGS]
            if sheet == "calendar"
            else [self.NAMES, self.OWNERS]
        )
        lines = ["\ufeffheader,line"]
        for _ in range(self._random.randrange(6)):
            fields = [
                format_csv_field(self._one(values) or "")
                for values in [*columns, ["a, note", ""]]
            ]
            lines.append(
                ",".join(fields[: self._random.choice([0, 1, 5, 5, 5, len(columns)])])
            )
        line_ending = self._random.choice(["\n", "\r\n"])
        text = line_ending.join(lines) + self._random.choice(["", line_ending])
        return make_upload(
            upload_id, sheet, self._maybe(text), self._random.choice(self.HOURS)
        )
