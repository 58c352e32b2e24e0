"""Select the latest or top-ranked rows of each group.

Filtering on a row number or rank lets Spark apply a per-group limit in each input partition
before the shuffle, so a hot key sends only a few rows per partition to its task.
"""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.bits import bit_mask, is_bit_set, word_index
from scoreloom.functions.scoring import round_for_comparison
from scoreloom.operators.joins import MAX_BROADCAST_BYTES
from scoreloom.sources.workspace import (
    ZSTD_OPTIONS,
    materialize,
    materialize_with_metrics,
)

# Each bitmap word covers 64 rows and is broadcast with its file hash and word index.
MAX_BITMAP_WORDS = MAX_BROADCAST_BYTES // 32


def top_n_per_group(
    rows: DataFrame,
    group_cols: list[str],
    order_by: list[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return rows.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= n
    )


def latest(rows: DataFrame, group_cols: list[str], order_by: list[str]) -> DataFrame:
    """Deduplicate to one row per group, keeping the one with the greatest ``order_by`` values."""
    descending = [F.desc(column) for column in order_by]
    return top_n_per_group(rows, group_cols, descending, 1, "_recency").drop("_recency")


def get_latest_without_shuffle(
    dfs: list[DataFrame],
    group_cols: list[str],
    order_by: list[str],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`latest` to the union of ``dfs``, whose rows are too wide to sort or shuffle.

    Only the group columns, ordering columns and file positions are compared. The selected rows
    are encoded as a bitmap, which filters the scan. Any input not read from Parquet is
    materialized first. If ``keys`` is given, only the groups it contains are returned.

    Falls back to comparing the full rows if file positions are not unique or the bitmap is too
    large to broadcast.
    """

    def select_latest(rows: DataFrame) -> DataFrame:
        latest_rows = latest(rows, group_cols, order_by)
        return (
            latest_rows
            if keys is None
            else latest_rows.join(keys, group_cols, "semi").select(rows.columns)
        )

    rows = reduce(DataFrame.unionByName, map(_with_file_position, dfs))
    row_index = F.col("_row")
    narrow_rows = rows.select(*group_cols, *order_by, "_file", "_row")
    word_key = [F.col("_file").alias("_in_file"), word_index(row_index).alias("_word")]
    bits = F.bit_or(bit_mask(row_index))
    latest_words = (
        select_latest(narrow_rows).groupBy(*word_key).agg(bits.alias("_kept"))
    )
    collisions = narrow_rows.groupBy(*word_key).agg(
        (F.count("*") > F.bit_count(bits)).alias("_is_shared")
    )
    bitmap, metrics = materialize_with_metrics(
        latest_words.unionByName(
            collisions.where("_is_shared"), allowMissingColumns=True
        ),
        words=F.count("*"),
        shared=F.count("_is_shared"),
    )
    if metrics["shared"] or metrics["words"] > MAX_BITMAP_WORDS:
        return select_latest(rows.drop("_file", "_row"))
    matches_word = (F.col("_file") == F.col("_in_file")) & (
        word_index(row_index) == F.col("_word")
    )
    selected = rows.join(
        F.broadcast(bitmap),
        matches_word & is_bit_set(F.col("_kept"), row_index),
        "semi",
    )
    return selected.drop("_file", "_row")


def filter_top_scoring(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the rows with the most ``points`` in each group, including ties."""
    window = Window.partitionBy(*group_cols).orderBy(
        round_for_comparison("points").desc()
    )
    ranked = rows.withColumn("_rank", F.rank().over(window))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def _with_file_position(rows: DataFrame) -> DataFrame:
    """Add ``_file``, a hash of the source file path, and ``_row``, the row index in that file."""
    try:
        file_metadata = rows.metadataColumn("_metadata")
        is_parquet = "row_index" in rows.select(file_metadata).schema[0].dataType.names
    except AnalysisException:
        is_parquet = False
    if not is_parquet:
        rows = materialize(rows, **ZSTD_OPTIONS)
        file_metadata = rows.metadataColumn("_metadata")
    return rows.withColumns(
        {
            "_file": F.xxhash64(file_metadata["file_path"]),
            "_row": file_metadata["row_index"],
        }
    )
