"""Partitioned Parquet tables with incremental, partition-level updates.

This is Spark's dynamic partition overwrite with double buffering. Each partition has two
directories, ``copy=0/part=P`` and ``copy=1/part=P``. An update overwrites the inactive copies, then
records the live ones in a commit log. As a result, a job that fails midway leaves the table
unchanged, a partition can become empty, and storage never exceeds twice the table size.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.selection import latest, get_latest_without_shuffle
from scoreloom.sources.files import CommitLog, escape_glob
from scoreloom.sources.tables import create_empty_table
from scoreloom.sources.workspace import ZSTD_OPTIONS

# Each amend() adds a file to a partition. At this file count, the next call compacts them instead.
MAX_FILES = 8


@dataclass(frozen=True)
class Layout:
    """Partitioning settings: the id range width for range partitions and the hash bucket count."""

    range_width: int = 512
    # Ranges beyond this limit wrap around, which bounds the number of partitions a job handles.
    max_ranges: int = 4096
    buckets: int = 16

    @classmethod
    def configured(cls, spark: SparkSession, num_keys: int | None = None) -> Self:
        """Build the layout for new tables from the session config, sized for ``num_keys`` if given.

        The bucket count scales with the square root of the key count. As a table grows, a
        single-key update rewrites a smaller fraction of it, while the files still get larger.
        """
        max_ranges = int(
            spark.conf.get("spark.scoreloom.maxRanges", str(cls.max_ranges))
        )
        buckets = (
            cls.buckets
            if num_keys is None
            else min(math.isqrt(num_keys) // 2 + 1, max_ranges)
        )
        return cls(
            int(spark.conf.get("spark.scoreloom.rangeWidth", str(cls.range_width))),
            max_ranges,
            int(spark.conf.get("spark.scoreloom.buckets", str(buckets))),
        )


# Maps a table's layout to the expression that computes a row's partition name.
Partitioner = Callable[[Layout], Column]


def partition_by_hash(key: str) -> Partitioner:
    """Hash-partition evenly across the buckets, for keys with no useful ordering."""
    return lambda layout: F.pmod(F.xxhash64(key), F.lit(layout.buckets)).cast("string")


def partition_by_range(key: str) -> Partitioner:
    """Partition by id range, so that a growing table gets more partitions rather than larger ones.

    When ids are assigned roughly in time order, a batch of recent rows touches few partitions.
    """
    return lambda layout: F.expr(
        f"string(pmod({key} div {layout.range_width}, {layout.max_ranges}))"
    )


def partition_by_day(timestamp_col: str) -> Partitioner:
    """Partition by the date of a ``timestamp_ntz`` column."""
    return lambda layout: F.col(timestamp_col).cast("date").cast("string")


def partition_by_week() -> Partitioner:
    """Partition by week tag. Tags are entered manually, so they are sanitized for use in paths."""
    safe_prefix = F.regexp_extract("tag", r"[A-Za-z0-9]{0,16}", 0)
    return lambda layout: F.concat_ws("-", safe_prefix, F.hex(F.xxhash64("tag")))


def partition_by_week_and_hash(key: str) -> Partitioner:
    """Partition by week and hash bucket, since week-only partitions would grow with league size."""
    return lambda layout: F.concat_ws(
        "-", partition_by_week()(layout), partition_by_hash(key)(layout)
    )


def bucket_of(partition: str) -> str:
    """Extract the hash bucket from a week-and-hash partition name."""
    return partition.rpartition("-")[2]


class StoredTable:
    """A partitioned Parquet table with a declared schema. It reads as empty until first written.

    Rows are aligned to the schema by name: missing columns become null and extra ones are dropped.
    The first write fixes the layout until the table is overwritten with a different one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioner: Partitioner,
        layout: Layout | None = None,
    ):
        self._spark = spark
        self._path = path
        self._empty = create_empty_table(spark, schema)
        self._journal = CommitLog(spark, f"{path}/_journal")
        self._first_layout = layout or Layout.configured(spark)
        self._partitioner = partitioner

    @property
    def layout(self) -> Layout:
        """The committed layout, or the initial layout if the table has not been written yet."""
        committed_layout = self._journal.latest().get("layout")
        return Layout(**committed_layout) if committed_layout else self._first_layout

    def companion(self, path: str, schema: str) -> "StoredTable":
        """Create a co-partitioned table, so each partition can be derived from its counterpart."""
        return StoredTable(self._spark, path, schema, self._partitioner, self.layout)

    def exists(self) -> bool:
        """Return whether the table has ever been written, even with no rows."""
        return bool(self._journal.latest())

    def partitions(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return list(self._live_copies())

    def read(
        self, partitions: list[str] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read all partitions or only the given ones, optionally with a narrower ``schema``.

        The returned DataFrame remains readable through the next update.
        """
        live = self._live_copies()
        selected = live.keys() if partitions is None else live.keys() & set(partitions)
        paths = [
            f"{escape_glob(self._path)}/copy={live[part]}/part={part}"
            for part in sorted(selected)
        ]
        empty_df = create_empty_table(self._spark, schema) if schema else self._empty
        return (
            self._spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def read_keys(self, keys: DataFrame, partitions: list[str]) -> DataFrame:
        """Read the rows that match ``keys``. All keys must fall within the given partitions."""
        return self.read(partitions).join(keys, keys.columns, "left_semi")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition names for ``df``: at most one per range, bucket or period."""
        partition_names = df.select(
            self._partitioner(self.layout).alias("part")
        ).distinct()
        return [row.part for row in partition_names.collect()]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        last_batch_id = self._journal.latest().get("batch_id")
        return last_batch_id is not None and last_batch_id >= batch_id

    def overwrite(
        self, df: DataFrame, layout: Layout | None = None, gathered: bool = False
    ) -> None:
        """Overwrite the whole table, and its layout if one is given.

        Set ``gathered`` to skip the shuffle when each partition's rows are already in a few tasks.
        """
        layout = layout or self.layout
        self._commit(self._balanced(df, layout, gathered), layout, self.partitions())

    def replace_partitions(
        self, partitions: list[str], df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other partitions untouched."""
        if partitions:
            self._commit(
                self._balanced(df, self.layout), self.layout, partitions, batch_id
            )

    def amend(
        self,
        partitions: list[str],
        retained_df: DataFrame,
        new_df: DataFrame,
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions with their existing rows in ``retained_df`` plus ``new_df``.

        Retained rows are rewritten without a shuffle. ``gathered`` applies only to ``new_df``.
        """
        file_counts = Counter(
            path.rpartition("/")[0]
            for path in retained_df.inputFiles()
            if "/part=" in path
        )
        if max(file_counts.values(), default=0) >= MAX_FILES:
            self.replace_partitions(
                partitions, self._fitted(retained_df).union(self._fitted(new_df))
            )
        elif partitions:
            layout = self.layout
            retained_df = self._balanced(retained_df, layout, gathered=True)
            self._commit(
                retained_df.union(self._balanced(new_df, layout, gathered)),
                layout,
                partitions,
            )

    def replace_keys(
        self,
        keys: DataFrame,
        df: DataFrame,
        partitions: list[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Delete the rows that match ``keys`` and insert ``df`` in their place.

        Every new row must match one of the keys. If the ``partitions`` that contain the keys are
        not given, they must be derivable from the key columns.
        """
        partitions = self.partitions_of(keys) if partitions is None else partitions
        retained_df = self.read(partitions).join(keys, keys.columns, "left_anti")
        self.replace_partitions(
            partitions,
            retained_df.unionByName(df.select(retained_df.columns)),
            batch_id,
        )

    def keep_newest(
        self,
        partitions: list[str],
        df: DataFrame,
        key_cols: list[str],
        order_cols: list[str],
    ) -> None:
        """Upsert ``df`` into the partitions, keeping the latest row per key by ``order_cols``.

        Rows are shuffled by key, so a large partition is merged by many tasks in parallel.
        """
        combined_df = self._fitted(self.read(partitions)).union(self._fitted(df))
        self.replace_partitions(partitions, latest(combined_df, key_cols, order_cols))

    def keep_newest_wide(
        self,
        partitions: list[str],
        df: DataFrame,
        key_cols: list[str],
        order_cols: list[str],
    ) -> None:
        """Upsert wide rows as :meth:`keep_newest` does. ``df`` must have all the table's columns.

        Only the new rows that survive deduplication are shuffled.
        """
        if partitions:
            dfs = [df.select(*self._empty.columns, F.lit(True).alias("_is_new"))]
            if self._live_copies().keys() & partitions:
                dfs.append(self.read(partitions).withColumn("_is_new", F.lit(False)))
            latest_df = get_latest_without_shuffle(dfs, key_cols, order_cols)
            is_new = F.col("_is_new")
            self.amend(partitions, latest_df.where(~is_new), latest_df.where(is_new))

    def append(self, partitions: list[str], df: DataFrame) -> None:
        """Append rows without rewriting existing data. A failure may leave a partial append."""
        live, df = self._live_copies(), self._balanced(df, self.layout)
        # A partition that is not live may still contain stale files, so it must be overwritten.
        parts_by_mode = {
            "append": live.keys() & partitions,
            "overwrite": set(partitions) - live.keys(),
        }
        in_second_copy = {part for part, copy in live.items() if copy == 1}
        for mode, parts in parts_by_mode.items():
            if parts:
                live |= self._write(
                    df.where(F.col("part").isin(parts)), in_second_copy, mode
                )
        self._record(live, self.layout)

    def _fitted(self, df: DataFrame) -> DataFrame:
        return self._empty.unionByName(df, allowMissingColumns=True).select(
            self._empty.columns
        )

    def _balanced(
        self, df: DataFrame, layout: Layout, gathered: bool = False
    ) -> DataFrame:
        """Add the partition column and, unless ``gathered``, rebalance by it to split skewed ones."""
        partitioned_df = self._fitted(df).withColumn("part", self._partitioner(layout))
        return partitioned_df if gathered else partitioned_df.hint("rebalance", "part")

    def _live_copies(self) -> dict[str, int]:
        return self._journal.latest().get("live", {})

    def _commit(
        self,
        df: DataFrame,
        layout: Layout,
        replaced_parts: list[str],
        batch_id: int | None = None,
    ) -> None:
        live = self._live_copies()
        in_first_copy = {part for part in replaced_parts if live.get(part) == 0}
        unchanged = {part: live[part] for part in live.keys() - set(replaced_parts)}
        self._record(
            unchanged | self._write(df, in_first_copy, "overwrite"), layout, batch_id
        )

    def _write(
        self, df: DataFrame, second_copy_parts: set[str], mode: str
    ) -> dict[str, int]:
        """Write each partition to one of its two copies and return the partition-to-copy mapping."""
        observation = Observation()
        (
            df.withColumn("copy", F.col("part").isin(second_copy_parts).cast("int"))
            .observe(
                observation, F.concat_ws(" ", F.collect_set("part")).alias("parts")
            )
            .write.mode(mode)
            .options(partitionOverwriteMode="dynamic", **ZSTD_OPTIONS)
            .partitionBy("copy", "part")
            .parquet(self._path)
        )
        return {
            part: int(part in second_copy_parts)
            for part in observation.get["parts"].split()
        }

    def _record(
        self, live: dict[str, int], layout: Layout, batch_id: int | None = None
    ) -> None:
        self._journal.record(
            {"layout": asdict(layout), "batch_id": batch_id, "live": live}
        )
