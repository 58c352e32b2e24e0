"""Base class for streaming jobs: declared inputs, an output directory and checkpoint recovery."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class LiveJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory.

    A job started on an existing directory resumes from its checkpoint. Spark then replays any
    interrupted micro-batch, so ``apply`` must be idempotent, even after a partial run.
    """

    # Maps each input table to its read schema, in the order the streams are passed to prepare().
    inputs: ClassVar[dict[str, str]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into the one whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), or catch up and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def follow(
        self, input_dir: str, every: str | None = None, files_per_batch: int = 1000
    ) -> StreamingQuery:
        """Start the query on Parquet files arriving in each table's subdirectory of ``input_dir``."""
        reader = self._spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        streams = [
            reader.schema(schema).parquet(f"{input_dir}/{table}")
            for table, schema in self.inputs.items()
        ]
        return self.start(*streams, every=every)
