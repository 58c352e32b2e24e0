"""Store for the current rosters, with one row per owned player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.selection import latest
from scoreloom.sources.schemas import UPLOAD_LINE_SCHEMA, UPLOAD_ORDER
from scoreloom.sources.workspace import cached, materialize_with_metrics
from scoreloom.stores.table import Layout, StoredTable, partition_by_hash

_SCHEMA = f"player string, fantasy_team string, {UPLOAD_LINE_SCHEMA}"


class RosterStore:
    """Maps each upper-cased player name to its owner and the upload that set it, if any.

    A released player keeps a tombstone row with a null owner, so older moves are ignored. An upload
    rewrites only the buckets that contain its players. The bucket count scales with the table size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = StoredTable(spark, path, _SCHEMA, partition_by_hash("player"))

    def start(self, rosters: DataFrame) -> None:
        """Overwrite the table with the given rosters, keeping the owner that sorts first per player."""
        by_player = rosters.dropna().groupBy(F.upper("player").alias("player"))
        self._lay_out(by_player.agg(F.min("fantasy_team").alias("fantasy_team")))

    def apply(self, moves: DataFrame) -> None:
        """Apply each player's latest move (sign, trade or release). Moves may arrive out of order."""
        valid_moves = moves.where(F.col("action") != "invalid")
        with cached(latest(valid_moves, ["player"], UPLOAD_ORDER)) as latest_moves:
            partitions = self._table.partitions_of(latest_moves)
            self._table.keep_newest(partitions, latest_moves, ["player"], UPLOAD_ORDER)
        if partitions and self._is_outgrown(partitions):
            self._lay_out(self._table.read())

    def read(self) -> DataFrame:
        """Return the current rosters, excluding released players."""
        owned_players = self._table.read().dropna(subset="fantasy_team")
        return owned_players.select("player", "fantasy_team", "upload_id")

    def _lay_out(self, df: DataFrame) -> None:
        df, metrics = materialize_with_metrics(df, players=F.count("*"))
        self._table.overwrite(df, Layout.configured(self._spark, metrics["players"]))

    def _is_outgrown(self, partitions: list[str]) -> bool:
        """Estimate from these partitions whether the table needs more than twice its bucket count."""
        num_buckets = self._table.layout.buckets
        estimated_players = (
            self._table.read(partitions).count() * num_buckets // len(partitions)
        )
        return (
            Layout.configured(self._spark, estimated_players).buckets > 2 * num_buckets
        )


def with_change_type(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add a ``change`` column to ``after``: ``added``, ``moved`` or ``kept`` relative to ``before``."""
    previous_owner = F.col("earlier_owner")
    change_type = (
        F.when(previous_owner.isNull(), "added")
        .when(previous_owner != F.col("fantasy_team"), "moved")
        .otherwise("kept")
    )
    owners = before.select("player", F.col("fantasy_team").alias("earlier_owner"))
    return after.join(owners, "player", "left").select(
        *after.columns, change_type.alias("change")
    )
