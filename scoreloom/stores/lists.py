"""Store updates to the match, player and team lists, and find the matches they affect."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoreloom.league import League
from scoreloom.operators.joins import skew_join
from scoreloom.operators.selection import latest
from scoreloom.sources.schemas import FETCH_METADATA_SCHEMA, TABLE_SCHEMAS
from scoreloom.sources.updates import RECORD_ORDER, get_latest_records, overridden
from scoreloom.sources.workspace import materialize
from scoreloom.stores.table import StoredTable, partition_by_range

# The list feeds that the fact table depends on.
LIST_FEEDS = ["match_list", "player_list", "team_list"]

# Maps each list feed to its latest record per ID within one batch of responses.
ListBatch = dict[str, DataFrame]


def parse_list_batch(raw_responses: DataFrame) -> ListBatch:
    """Parse valid list responses into the latest record per ID, ignoring records with a null ID."""
    return {feed: get_latest_records(raw_responses, feed) for feed in LIST_FEEDS}


class ListArchive:
    """Stores the latest record received for each match, player and team."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = {
            feed: StoredTable(
                spark,
                f"{path}/{feed}",
                f"record_id bigint, {FETCH_METADATA_SCHEMA}, pos int, {TABLE_SCHEMAS[feed]}",
                partition_by_range("record_id"),
            )
            for feed in LIST_FEEDS
        }

    def add(self, batch: ListBatch) -> None:
        """Upsert the newer records. Late and duplicate records are supported."""
        for feed, records in batch.items():
            table = self._tables[feed]
            table.keep_newest(
                table.partitions_of(records), records, ["record_id"], RECORD_ORDER
            )

    def over(self, league: League, batch: ListBatch | None = None) -> League:
        """Overlay the archived records and an optional, unsaved ``batch`` on the league's lists."""
        records_by_feed = {
            feed: table.read() for feed, table in self._tables.items() if table.exists()
        }
        for feed, updates in (batch or {}).items():
            combined = self._tables[feed].read().unionByName(updates)
            records_by_feed[feed] = latest(combined, ["record_id"], RECORD_ORDER)
        return league.narrowed(
            **{
                feed: partial(overridden, newest=df, feed=feed)
                for feed, df in records_by_feed.items()
            }
        )


class AppearanceIndex:
    """Maps each player to the matches in which they have had a stat line, partitioned by player ID.

    The fact table cannot serve this lookup: it is organized by match and omits unlisted players.
    Entries remain when a correction removes the stat line, which at worst causes a redundant rescore.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "player_id bigint, match_id bigint"
        self._table = StoredTable(spark, path, schema, partition_by_range("player_id"))

    def exists(self) -> bool:
        """Check whether the index has been initialized."""
        return self._table.exists()

    def start(self, league: League) -> None:
        """Rebuild the index from the league's latest downloads."""
        self._table.overwrite(_appearances(league))

    def add(self, batch: League) -> None:
        """Append new player-match pairs from a batch of downloads without rewriting any files."""
        pairs = materialize(_appearances(batch))
        existing_pairs = self._table.read(self._table.partitions_of(pairs))
        new_pairs = materialize(pairs.join(existing_pairs, pairs.columns, "left_anti"))
        self._table.append(self._table.partitions_of(new_pairs), new_pairs)

    def matches_of(self, players: DataFrame) -> DataFrame:
        """Return the ``match_id`` of every appearance by the given ``player_id`` values."""
        pairs = self._table.read(self._table.partitions_of(players))
        return skew_join(pairs, players, "player_id", "left_semi").select("match_id")


def find_affected_matches(
    before: League, after: League, appearances: AppearanceIndex
) -> DataFrame:
    """Materialize each ``match_id`` whose facts may differ between two versions of a league's lists.

    Providers resend whole pages, so unchanged records do not mark any match as affected.
    """
    changed_players = materialize(
        _find_changed_keys(before.directory, after.directory, "player_id")
    )
    scheduled_ids = [league.fixtures.select("match_id") for league in (before, after)]
    affected_ids = appearances.matches_of(changed_players).union(
        _find_changed_keys(*scheduled_ids, "match_id")
    )
    return materialize(affected_ids.distinct())


def _appearances(league: League) -> DataFrame:
    return league.lines.select("player_id", "match_id").dropna().distinct()


def _find_changed_keys(left: DataFrame, right: DataFrame, key_col: str) -> DataFrame:
    """Return the distinct non-null keys of the rows in the symmetric difference of two DataFrames."""
    row_counts = left.distinct().union(right.distinct()).groupBy(left.columns).count()
    return row_counts.where("count = 1").select(key_col).dropna().distinct()
