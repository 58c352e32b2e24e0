"""Bucketed Parquet tables, which can be grouped and joined on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each table is registered as an external
table just long enough to write or open it. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoreloom.sources.workspace import (
    ZSTD_OPTIONS,
    configured,
    new_scratch_path,
    materialize,
)

# Disabling this option makes Spark treat glob characters in a table path literally.
_GLOB_PATHS_OPTION = "__globPaths__"


@dataclass(frozen=True)
class BucketSpec:
    """A table layout that hash-partitions rows by ``column`` into ``count`` bucket files."""

    column: str
    count: int

    def save(self, df: DataFrame, path: str) -> DataFrame:
        """Overwrite a table and return it. Input already partitioned this way is not shuffled."""
        writer = df.repartition(self.count, self.column).write.bucketBy(
            self.count, self.column
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.options(path=path, **ZSTD_OPTIONS).option(_GLOB_PATHS_OPTION, False)
            writer.saveAsTable(table_name, "parquet", "overwrite")
            return df.sparkSession.table(table_name)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a table that was saved with this bucket spec, by this or any other session."""
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS ('{_GLOB_PATHS_OPTION}' false) "
                f"CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS LOCATION {{path}}",
                path=path,
            )
            return spark.table(table_name)


def materialize_bucketed(bucket_spec: BucketSpec | None, df: DataFrame) -> DataFrame:
    """Materialize the DataFrame, as a bucketed table if ``bucket_spec`` is given."""
    if bucket_spec is None:
        return materialize(df)
    return bucket_spec.save(df, new_scratch_path(df.sparkSession, "step"))


def allow_subset_key_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let joins skip the shuffle for inputs partitioned by a subset of the join keys."""
    return configured(spark, "spark.sql.requireAllClusterKeysForCoPartition", False)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"scoreloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
