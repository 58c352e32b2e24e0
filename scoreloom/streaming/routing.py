"""Exactly-once routing of incoming responses to their feed's table or to quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.sources import files, responses, schemas
from scoreloom.sources.tables import create_empty_table
from scoreloom.sources.workspace import cached
from scoreloom.stores.table import StoredTable, partition_by_range
from scoreloom.streaming.job import LiveJob

QUARANTINE = "quarantine"
_ROUTED_SCHEMA = f"{schemas.TABLE_SCHEMAS['feed_responses']}, verdict string, records int, table string"


class FeedRouter(LiveJob):
    """Appends each response to ``routed/table=FEED`` or ``routed/table=quarantine``.

    An append-only ledger records the batch in which each fetch id was first seen. Unlike streaming
    ``dropDuplicates``, this lets a heavily duplicated download be deduplicated before the shuffle.
    """

    inputs = {"feed_responses": schemas.TABLE_SCHEMAS["feed_responses"]}

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._routed = f"{base_dir}/routed"
        self._ledger = StoredTable(
            spark,
            f"{base_dir}/ledger",
            "fetch_id bigint, batch bigint",
            partition_by_range("fetch_id"),
        )

    def prepare(self, feed_responses: DataFrame) -> DataFrame:
        return feed_responses

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        target_table = F.when(
            F.col("verdict") == responses.OK, F.col("feed")
        ).otherwise(QUARANTINE)
        with cached(batch.dropDuplicates(["fetch_id"])) as deduplicated:
            partitions = self._ledger.partitions_of(deduplicated)
            seen_fetches = self._ledger.read(partitions).where(
                F.col("batch") < batch_id
            )
            unseen_responses = deduplicated.join(seen_fetches, "fetch_id", "left_anti")
            new_responses = unseen_responses.withColumn("batch", F.lit(batch_id))
            # Each batch writes its own partition of each table, which a replay overwrites.
            (
                responses.with_validation_result(new_responses)
                .withColumn("table", target_table)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("table", "batch")
                .parquet(self._routed)
            )
            # A replay may append duplicate ids to the ledger, which is harmless.
            self._ledger.append(partitions, new_responses)

    def routed(self) -> DataFrame:
        """Return all stored responses with their ``verdict`` and destination ``table``."""
        if not files.exists(self._spark, self._routed):
            return create_empty_table(self._spark, _ROUTED_SCHEMA)
        return (
            self._spark.read.schema(_ROUTED_SCHEMA)
            .parquet(files.escape_glob(self._routed))
            .drop("batch")
        )

    def read(self) -> DataFrame:
        """Return response and record counts and the latest fetch time, by feed and verdict."""
        by_verdict = self.routed().groupBy("feed", "verdict")
        return by_verdict.agg(
            F.count("*").alias("responses"),
            F.zeroifnull(F.sum("records")).alias("records"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
