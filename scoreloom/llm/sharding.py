"""Balanced corpus sharding, clustered so that filters on metadata can skip most files.

Documents are sorted along a Hilbert curve over several metadata columns, and the curve is split
into ranges of equal weight. Each range is one file, a *part*, and consecutive parts form a shard.
The curve preserves locality, so each part covers a narrow range of every dimension.

Part boundaries are computed from sizes and hashes only. The texts are then shuffled once, directly
to their parts. A boundary can fall anywhere, so a heavily skewed source or text spans several parts.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.llm.hilbert import DEFAULT_BITS, Grid, weighted_bucket
from scoreloom.llm.pieces import sizes_to_offsets
from scoreloom.llm.tasks import ColumnFunction, broadcast_with_code
from scoreloom.operators.ordering import OrderedRows
from scoreloom.sources.files import CommitLog, escape_glob
from scoreloom.sources.tables import create_empty_table
from scoreloom.sources.workspace import materialize_with_metrics

PART_BYTES = 128 << 20
# Boundaries are broadcast at 40 bytes each. A corpus that would exceed this cap gets larger parts.
MAX_PARTS = 1 << 20

_LOCATION_COLUMNS = ["shard", "part", "slot"]
_SORT_KEY_COLUMNS = ["curve", "text_hash", "id_hash"]


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus one terminator byte."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


class ShardedCorpus:
    """A sharded Parquet dataset with a manifest of per-file min/max values for each dimension."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._journal = CommitLog(spark, f"{path}/_journal")

    def write(
        self,
        docs: DataFrame,
        dimensions: Sequence[str],
        shards: int,
        balance: str = "bytes",
        part_bytes: int = PART_BYTES,
        bits: int = DEFAULT_BITS,
    ) -> None:
        """Write the rows with all their columns, adding ``shard``, ``part`` and ``slot``.

        ``slot`` is a row's zero-based index within its shard, in curve order. With
        ``balance="bytes"``, shard sizes deviate from the mean by at most the size of the longest
        document. With ``"rows"``, row counts differ by at most one. Within a curve cell, rows are
        sorted by text hash and ID hash, so identical texts are adjacent and the layout does not
        depend on the input partitioning.

        Nulls sort first in each dimension, and null text counts as empty. Rows with the same cell,
        text and ID, such as duplicates, are all written but are balanced as one large document.
        Existing ``shard``, ``part`` or ``slot`` columns are replaced. Small or empty inputs leave
        shards empty. The path must be new, and becomes readable only once the write is committed.
        """
        if balance not in ("bytes", "rows") or not 1 <= shards <= MAX_PARTS:
            raise ValueError(f"Balance 'bytes' or 'rows' over 1 to {MAX_PARTS} shards.")
        curve = Grid.fit(docs, dimensions, bits).curve_index()
        sort_keys = zip(
            [curve, F.xxhash64("text"), F.xxhash64("doc_id")], _SORT_KEY_COLUMNS
        )
        position = F.struct(*[column.alias(name) for column, name in sort_keys]).alias(
            "position"
        )
        sizes, totals = materialize_with_metrics(
            docs.select(position, stored_size().alias("bytes"))
            .groupBy("position")
            .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")),
            all_bytes=F.zeroifnull(F.sum("bytes")),
            all_rows=F.zeroifnull(F.sum("rows")),
        )
        required_parts = math.ceil(totals["all_bytes"] / shards / part_bytes)
        parts_per_shard = min(max(required_parts, 1), MAX_PARTS // shards)
        boundaries = _cuts(
            sizes, balance, totals[f"all_{balance}"], shards * parts_per_shard
        )
        locate = _build_part_locator(self._spark, boundaries, parts_per_shard)

        part_window = Window.partitionBy("shard", "part").orderBy("position")
        sharded_df = (
            docs.select(
                position, F.struct("*").dropFields(*_LOCATION_COLUMNS).alias("row")
            )
            .withColumn("found", locate("position"))
            .select("position", "row", "found.*")
            .withColumn("shard", (F.col("part") / parts_per_shard).cast("int"))
            .repartitionById(shards * parts_per_shard, "part")
            .withColumn(
                "slot", F.col("first_slot") + F.row_number().over(part_window) - 1
            )
            .sortWithinPartitions("shard", "part", "position")
            .select("row.*", "slot", "shard", "part")
        )
        sharded_df.write.partitionBy("shard", "part").parquet(
            f"{self._path}/parts", compression="zstd"
        )
        written_df = self._reader(sharded_df.schema).parquet(
            f"{escape_glob(self._path)}/parts"
        )
        _compute_part_stats(written_df, dimensions).write.parquet(
            f"{self._path}/manifest"
        )
        self._journal.record({"schema": sharded_df.schema.jsonValue()})

    def manifest(self) -> DataFrame:
        """Return ``rows`` and the ``lowest``/``highest`` dimension values per shard and part."""
        self._schema()
        return self._spark.read.parquet(f"{escape_glob(self._path)}/manifest")

    def read(self, **ranges: tuple) -> DataFrame:
        """Read the rows within the given inclusive dimension ranges, or all rows if none are given.

        Parts are pruned using the manifest before being listed or opened. Nulls match no range.
        """
        if not ranges:
            return self._reader(self._schema()).parquet(
                f"{escape_glob(self._path)}/parts"
            )
        part_filters, row_filters = zip(
            *[
                (
                    (F.col("highest")[name] >= low) & (F.col("lowest")[name] <= high),
                    F.col(name).between(low, high),
                )
                for name, (low, high) in ranges.items()
            ]
        )
        matching_parts = self.manifest().where(reduce(and_, part_filters))
        return self._read_parts(matching_parts).where(reduce(and_, row_filters))

    def resume(self, shard: int, first_slot: int = 0) -> DataFrame:
        """Resume reading a shard from ``first_slot``. Returns no rows if that is past its end.

        Parts that end before that slot are not opened.
        """
        shard_window = Window.partitionBy("shard").orderBy("part")
        parts = self.manifest().where(F.col("shard") == shard)
        part_ends = parts.withColumn("end_slot", F.sum("rows").over(shard_window))
        remaining_df = self._read_parts(part_ends.where(F.col("end_slot") > first_slot))
        return remaining_df.where(F.col("slot") >= first_slot)

    def _read_parts(self, manifest_df: DataFrame) -> DataFrame:
        schema = self._schema()
        parts_dir = f"{escape_glob(self._path)}/parts"
        if not (parts := manifest_df.select("shard", "part").collect()):
            return create_empty_table(self._spark, schema.toDDL())
        paths = [f"{parts_dir}/shard={shard}/part={part}" for shard, part in parts]
        return self._reader(schema).parquet(*paths)

    def _schema(self) -> StructType:
        if not (commit := self._journal.latest()):
            raise FileNotFoundError(f"No complete sharded corpus is at {self._path}.")
        return StructType.fromJson(commit["schema"])

    def _reader(self, schema: StructType):
        return self._spark.read.schema(schema).option("basePath", f"{self._path}/parts")


def _cuts(
    sizes: DataFrame, weight_col: str, total_weight: int, num_parts: int
) -> pa.Table:
    """Return the ``first`` position and ``rows`` count of each non-empty ``part``, in order."""
    cumulative = OrderedRows.of(sizes, [], ["position"]).before(
        "before", F.sum, F.col(weight_col)
    )
    part = weighted_bucket(
        F.zeroifnull("before"), F.col(weight_col), total_weight, num_parts
    )
    return (
        cumulative.rows.groupBy(part.alias("part"))
        .agg(F.min("position").alias("first"), F.sum("rows").alias("rows"))
        .toArrow()
        .sort_by("part")
    )


def _build_part_locator(
    spark: SparkSession, boundaries: pa.Table, parts_per_shard: int
) -> ColumnFunction:
    """Build a UDF that maps a position to its ``part`` and that part's ``first_slot``."""
    parts = boundaries["part"].to_numpy()
    row_offsets = sizes_to_offsets(boundaries["rows"].to_numpy())[:-1]
    first_slots = (
        row_offsets
        - row_offsets[np.searchsorted(parts, parts - parts % parts_per_shard)]
    )
    broadcast = broadcast_with_code(
        spark, (_to_sort_keys(boundaries["first"].combine_chunks()), parts, first_slots)
    )

    def locate(positions: pa.Array) -> pa.Array:
        lower_bounds, *columns = broadcast.value
        indices = (
            np.searchsorted(lower_bounds, _to_sort_keys(positions), side="right") - 1
        )
        return pa.StructArray.from_arrays(
            [col[indices] for col in columns], ["part", "first_slot"]
        )

    return F.arrow_udf(locate, "part int, first_slot long").asNondeterministic()


def _to_sort_keys(positions: pa.StructArray) -> np.ndarray:
    return np.rec.fromarrays(
        [field.to_numpy() for field in positions.flatten()], names=_SORT_KEY_COLUMNS
    )


def _compute_part_stats(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    bounds = [
        F.struct(*[agg_func(name).alias(name) for name in dimensions]).alias(bound_name)
        for agg_func, bound_name in [(F.min, "lowest"), (F.max, "highest")]
    ]
    return df.groupBy("shard", "part").agg(F.count("*").alias("rows"), *bounds)
