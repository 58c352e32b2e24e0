"""Distributed template mining for template tree leaves that are too large for a single task.

The result is the same as mining each leaf in one task. A leaf's lines are ordered by hash, so any
prefix is a random sample. They are processed in *batches* of increasing size. Each round compares
all pending lines with the batch, and assigns those similar to one of its representatives. A very
frequent template is therefore eliminated by the first small batch, and the rest of the leaf has
fewer similar pairs each round (Blelloch, Fineman and Shun, "Greedy sequential maximal independent
set and matching are parallel on average", 2012). Only lines that share a blocking key are compared,
in tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from scoreloom.llm.tasks import rows_to_batches, make_text_udf
from scoreloom.llm.template_tree import max_mismatches, blocking_keys, tokens_of
from scoreloom.operators.joins import skew_join, repartition_for_compute
from scoreloom.sources.tables import create_empty_table
from scoreloom.sources.workspace import materialize, materialize_with_metrics

FIRST_BATCH_SIZE = 16
# Size ratio of consecutive batches. Also roughly bounds a line's number of matches in a batch.
BATCH_GROWTH_FACTOR = 32

_TILE_LINES = 256
_TILE_TOKENS = 1 << 15
_FIELD_DTYPE = np.dtype(np.uint32)
_SIGNATURE_TYPE = pa.struct({"fields": pa.binary(), "blocks": pa.list_(pa.int64())})
_EDGE_SCHEMA = pa.schema({"line": pa.int64(), "earlier": pa.int64()})


def assign_templates(lines: DataFrame, depth: int, similarity: float) -> DataFrame:
    """Map each non-representative ``line`` to the representative of its ``template``.

    ``lines`` has one row per distinct line: its ``leaf``, its hash as ``line``, and its ``text``.
    """
    compute = partial(_compute_signatures, depth=depth, similarity=similarity)
    signature_udf = make_text_udf(lines.sparkSession, compute, _SIGNATURE_TYPE)
    leaf_sizes = (
        lines.groupBy("leaf").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    )
    pending = (
        skew_join(lines, leaf_sizes, "leaf")
        .select("leaf", "line", "size", signature_udf("text").alias("signed"))
        .select("leaf", "line", "size", "signed.*")
    )
    assignments = [create_empty_table(lines.sparkSession, "line long, template long")]
    batch_size = FIRST_BATCH_SIZE
    while True:
        pending, metrics = materialize_with_metrics(pending, lines=F.count("*"))
        if not metrics["lines"]:
            return reduce(DataFrame.union, assignments)
        # Hashes are uniformly distributed, so a line's hash approximates its rank in the leaf.
        in_batch = (F.col("line") / 2.0**64 + 0.5) * F.col("size") < batch_size
        links = _find_similar_pairs(
            pending.withColumn("in_batch", in_batch), batch_size, similarity
        )
        assignments.append(materialize(_assign_first_representatives(links)))
        pending = pending.where(~in_batch).join(assignments[-1], "line", "left_anti")
        batch_size *= BATCH_GROWTH_FACTOR


def _assign_first_representatives(links: DataFrame) -> DataFrame:
    """Assign each line to the earliest representative it is linked to, if any.

    A line is a representative once all its linked earlier lines are known not to be.
    """
    links, metrics = materialize_with_metrics(links, links=F.count("*"))
    pending_links = representative_links = links
    while metrics["links"]:
        pending_lines = pending_links.select(F.col("line").alias("earlier")).distinct()
        assigned = materialize(
            skew_join(pending_links, pending_lines, "earlier", "left_anti")
            .select("line")
            .distinct()
        )
        representative_links = skew_join(
            representative_links, assigned.toDF("earlier"), "earlier", "left_anti"
        )
        unassigned_links = pending_links.join(assigned, "line", "left_anti")
        pending_links, metrics = materialize_with_metrics(
            skew_join(
                unassigned_links, assigned.toDF("earlier"), "earlier", "left_anti"
            ),
            links=F.count("*"),
        )
    return representative_links.groupBy("line").agg(F.min("earlier").alias("template"))


def _find_similar_pairs(
    lines: DataFrame, batch_size: int, similarity: float
) -> DataFrame:
    """Pair each ``line`` with every similar ``earlier`` line in the batch."""
    # Comparing a line with a whole small batch is cheaper than shuffling it to each of its blocks.
    is_small = F.least("size", F.lit(batch_size)) <= FIRST_BATCH_SIZE * F.size("blocks")
    blocks = F.when(is_small, F.array(F.lit(0))).otherwise(F.col("blocks"))
    lines_per_tile = F.ceil(_TILE_TOKENS * _FIELD_DTYPE.itemsize / F.length("fields"))
    members = lines.withColumn("block", F.explode(blocks)).select(
        "line",
        "in_batch",
        F.xxhash64("leaf", "block").alias("bucket"),
        F.least(lines_per_tile, F.lit(_TILE_LINES)).alias("side"),
    )
    grids = (
        members.groupBy("bucket", "side")
        .agg(F.count("*").alias("lines"), F.count_if("in_batch").alias("batch"))
        .where((F.col("lines") > 1) & (F.col("batch") > 0))
        .select(
            "bucket",
            F.ceil(F.col("lines") / F.col("side")).alias("rows"),
            F.ceil(F.col("batch") / F.col("side")).alias("columns"),
        )
    )
    assignments = skew_join(members, grids, "bucket").select(
        "line", F.inline(_tile_assignments())
    )
    return (
        repartition_for_compute(
            assignments.join(lines.select("line", "fields"), "line"), "tile"
        )
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_compare_tiles, similarity=similarity),
            from_arrow_schema(_EDGE_SCHEMA),
        )
        .distinct()
    )


def _tile_assignments() -> Column:
    """Assign a line to one row of its bucket's tile grid, and a batch line also to one column."""
    row, column = (F.pmod("line", count_col) for count_col in ("rows", "columns"))

    def make_assignment(row: Column, column: Column, is_earlier: bool) -> Column:
        tile = F.xxhash64("bucket", row, column)
        return F.struct(tile.alias("tile"), F.lit(is_earlier).alias("is_earlier"))

    def index_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    row_tiles = F.transform(
        index_range("columns"), lambda i: make_assignment(row, i, False)
    )
    column_tiles = F.transform(
        index_range("rows"), lambda i: make_assignment(i, column, True)
    )
    return F.when(F.col("in_batch"), F.concat(row_tiles, column_tiles)).otherwise(
        row_tiles
    )


def _compute_signatures(texts: pa.Array, depth: int, similarity: float) -> pa.Array:
    def compute_signature(tokens: list[bytes]) -> tuple:
        fields = np.fromiter(map(xxh32_intdigest, tokens), _FIELD_DTYPE).tobytes()
        return fields, [
            xxh3_64_intdigest(key) >> 1
            for key in blocking_keys(tokens, depth, similarity)
        ]

    lines = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [compute_signature(tokens_of(line)) for line in lines], _SIGNATURE_TYPE
    )


def _compare_tiles(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator:
    def find_links(records: Iterator[tuple]) -> Iterator[tuple]:
        _, lines, is_earlier, packed_fields = zip(*records)
        lines = np.array(lines)
        is_earlier = np.array(is_earlier)
        fields = np.frombuffer(b"".join(packed_fields), _FIELD_DTYPE).reshape(
            len(lines), -1
        )
        mismatches = (fields[~is_earlier, None] != fields[is_earlier]).sum(
            axis=2, dtype=np.int32
        )
        later = lines[~is_earlier]
        earlier = lines[is_earlier]
        is_similar = mismatches <= max_mismatches(fields.shape[1], similarity)
        rows, columns = np.nonzero(is_similar & (later[:, None] > earlier))
        return zip(later[rows].tolist(), earlier[columns].tolist())

    names = ["tile", "line", "is_earlier", "fields"]
    records = (
        record
        for batch in batches
        for record in zip(*batch.select(names).to_pydict().values())
    )
    tiles = groupby(records, itemgetter(0))
    return rows_to_batches(
        (link for _, tile in tiles for link in find_links(tile)), _EDGE_SCHEMA
    )
