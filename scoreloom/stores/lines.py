"""Scored stat lines from the latest document of each map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.scoring import STANDARD_WEIGHTS, Weights
from scoreloom.operators import maps
from scoreloom.operators.maps import MAP_KEY
from scoreloom.sources import schemas
from scoreloom.sources.workspace import materialize
from scoreloom.stores.table import StoredTable, partition_by_range

_RECENCY_ORDER = ["fetched_at", "is_merged", "fetch_id"]
_LINE_FIELDS = {
    "player_id": "bigint",
    "hero": "string",
    **dict.fromkeys([*schemas.STATS, "points"], "double"),
}
_LINE_SCHEMA = ", ".join(f"{field} {dtype}" for field, dtype in _LINE_FIELDS.items())
_SCHEMA = (
    f"match_id bigint, game int, {schemas.FETCH_METADATA_SCHEMA}, is_merged boolean, "
    f"lines array<struct<{_LINE_SCHEMA}>>"
)


class LineStore:
    """Stores scored stat lines, upserted one whole map at a time. Downloads may arrive out of order.

    Each row holds one map's stat lines and fetch metadata. If a correction removes all of a map's
    lines, the row remains as a tombstone, so an older download cannot restore them.
    """

    def __init__(
        self, spark: SparkSession, path: str, weights: Weights = STANDARD_WEIGHTS
    ):
        self.table = StoredTable(spark, path, _SCHEMA, partition_by_range("match_id"))
        self._weights = weights

    def start(self, downloads: DataFrame) -> None:
        """Overwrite the table with the stat lines from the given downloads."""
        self.table.overwrite(
            self._scored(maps.current_documents(downloads), is_merged=False)
        )

    def merge(self, downloads: DataFrame) -> list[str]:
        """Upsert each map that has a newer download, and return the affected partitions.

        On a timestamp tie, a merged download takes precedence over one from the initial load.
        """
        updates = materialize(self._scored(downloads, is_merged=True))
        partitions = self.table.partitions_of(updates)
        self.table.keep_newest_wide(partitions, updates, MAP_KEY, _RECENCY_ORDER)
        return partitions

    def read(self) -> DataFrame:
        """Read all stat lines with their ``origin``: ``stored`` (initial load) or ``merged``."""
        origin = F.when(F.col("is_merged"), "merged").otherwise("stored")
        return self.table.read().select(
            *MAP_KEY, F.inline("lines"), origin.alias("origin")
        )

    def read_partitions(self, partitions: list[str]) -> DataFrame:
        """Read the stat lines of all matches in the given partitions."""
        return self.table.read(partitions).select(*MAP_KEY, F.inline("lines"))

    def _scored(self, documents: DataFrame, is_merged: bool) -> DataFrame:
        lines = maps.hero_lines_array(self._weights).alias("lines")
        scored = documents.select(*MAP_KEY, *schemas.FETCH_ORDER, lines)
        return scored.withColumn("is_merged", F.lit(is_merged))
