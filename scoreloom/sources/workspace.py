"""Scratch space on shared storage, so that intermediate tables survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Writer options for large tables. Zstandard output is about 20% smaller than Snappy's.
ZSTD_OPTIONS = {"compression": "zstd"}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose executors share the machine, may do without the setting.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scoreloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    app_dir = f"scoreloom-{spark.sparkContext.applicationId}"
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    Downstream steps then benefit from column pruning, and joins are planned from the table's
    actual size instead of an estimate whose error compounds with every loop iteration.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def configured(spark: SparkSession, setting: str, value: bool | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it finishes.

    Materialized steps never reuse these files. Without eager cleanup, they fill the executors' disks
    until the next JVM garbage collection, which can be half an hour away with a large heap.
    """
    return configured(spark, _SHUFFLE_CLEANUP_KEY, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
