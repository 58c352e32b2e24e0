"""The latest download of each match and map, partitioned for lookups by match ID."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.league import League
from scoreloom.operators.selection import get_latest_without_shuffle
from scoreloom.sources.schemas import (
    FETCH_METADATA_SCHEMA,
    DOCUMENT_FEEDS,
    MATCH_ID_COLUMNS,
)
from scoreloom.stores.table import StoredTable, partition_by_range

_RECENCY_ORDER = ["fetched_at", "is_added", "fetch_id"]


class DownloadArchive:
    """Stores ``match_details`` and ``map_stats``, partitioned by the same match ID ranges.

    Raw downloads land in arrival order, so a match's rows are scattered across files and filters
    cannot skip any. The archive co-locates them, so a job that needs a few matches reads only their
    partitions. Only the latest version is kept, so refetching a match takes no extra storage.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = {
            name: StoredTable(
                spark,
                f"{path}/{name}",
                f"{FETCH_METADATA_SCHEMA}, {feed.record}, is_added boolean",
                partition_by_range(MATCH_ID_COLUMNS[name]),
            )
            for name, feed in DOCUMENT_FEEDS.items()
        }

    def start(self, league: League) -> None:
        """Overwrite the archive with the league's latest downloads."""
        for name, table in self._tables.items():
            downloads = _get_keyed_downloads(league, name, is_added=False)
            table.overwrite(
                get_latest_without_shuffle(
                    [downloads], _get_key_columns(name), _RECENCY_ORDER
                )
            )

    def add(self, batch: League) -> list[str]:
        """Upsert the newer downloads and return the partitions of all downloads in the batch.

        Late and duplicate downloads are supported. On a timestamp tie, an added download takes
        precedence over one from the initial load.
        """
        affected_partitions = set()
        for name, table in self._tables.items():
            updates = _get_keyed_downloads(batch, name, is_added=True)
            partitions = table.partitions_of(updates)
            table.keep_newest_wide(
                partitions, updates, _get_key_columns(name), _RECENCY_ORDER
            )
            affected_partitions.update(partitions)
        return sorted(affected_partitions)

    def partitions_of(self, matches: DataFrame) -> list[str]:
        """Return the partitions that hold the downloads for the given ``match_id`` values."""
        match_ids = matches.select(
            F.col("match_id").alias(MATCH_ID_COLUMNS["map_stats"])
        )
        return self._tables["map_stats"].partitions_of(match_ids.dropna())

    def behind(self, league: League, partitions: list[str] | None = None) -> League:
        """Return a league that reads downloads from the archive, optionally limited to ``partitions``."""

        def read_source(name: str, schema: str) -> DataFrame:
            if name not in self._tables:
                return league.source(name, schema)
            return self._tables[name].read(partitions, schema)

        return replace(league, source=read_source)


def _get_key_columns(feed: str) -> list[str]:
    return list(DOCUMENT_FEEDS[feed].identity)


def _get_keyed_downloads(league: League, feed: str, is_added: bool) -> DataFrame:
    downloads = league.source(
        feed, f"{FETCH_METADATA_SCHEMA}, {DOCUMENT_FEEDS[feed].record}"
    )
    return downloads.dropna(subset=_get_key_columns(feed)).withColumn(
        "is_added", F.lit(is_added)
    )
