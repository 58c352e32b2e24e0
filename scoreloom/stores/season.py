"""Store for the provider's season stats, with one row per player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.selection import latest
from scoreloom.sources import schemas
from scoreloom.sources.workspace import cached
from scoreloom.stores.table import StoredTable, partition_by_range

_RECORD_ORDER = [*schemas.FETCH_ORDER, "pos"]
_SCHEMA = f"{schemas.TABLE_SCHEMAS['season_stats']}, change string, {schemas.FETCH_METADATA_SCHEMA}, pos int"


class SeasonStore:
    """Season stats with each row's fetch metadata and its ``change`` since the initial load."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, _SCHEMA, partition_by_range("player_id"))

    def start(self, season_stats: DataFrame) -> None:
        """Overwrite the table with the given stats, dropping duplicate rows."""
        self._table.overwrite(
            season_stats.distinct().withColumn("change", F.lit("kept"))
        )

    def upsert(self, records: DataFrame) -> None:
        """Upsert each player's latest record, replacing the whole stored row unless it is newer."""
        in_initial_load = F.col("change").isin("kept", "replaced")
        change_type = F.when(in_initial_load, "replaced").otherwise("inserted")
        valid_records = records.dropna(subset="player_id")
        with cached(
            latest(valid_records, ["player_id"], _RECORD_ORDER)
        ) as latest_records:
            partitions = self._table.partitions_of(latest_records)
            existing = self._table.read(partitions).select("player_id", "change")
            updates = latest_records.join(existing, "player_id", "left").withColumn(
                "change", change_type
            )
            self._table.keep_newest(partitions, updates, ["player_id"], _RECORD_ORDER)

    def read(self) -> DataFrame:
        """Return the current stats. ``change`` is ``kept``, ``replaced`` or ``inserted``."""
        return self._table.read().drop(*_RECORD_ORDER)
