"""Represent conversations as sequences of turn ids, split into segments of bounded length.

A turn id is a 128-bit hash of the turn's position, role and text. The id of a conversation prefix
is the XOR of its turn ids. Unlike a chained hash, XOR can be combined from partial results, so even
a single huge conversation can be indexed, segmented and linked in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.ordering import OrderedRows
from scoreloom.sources.workspace import materialize, materialize_with_metrics

ID_BYTES = 16

_ID_HALF_COLUMNS = ["high", "low"]


def build_turn_segments(
    turns: DataFrame,
    conv_ids: DataFrame | None,
    token_count: Column,
    turns_per_segment: int,
) -> DataFrame:
    """Return one row per ``conv_id`` and segment; a conversation with no turns gets a single row.

    ``start`` is the number of turns before the segment and ``stem`` is the id of that prefix.
    ``key`` is ``stem`` followed by the segment's turn ids, big-endian, and ``tokens`` holds those
    turns' token counts. ``tip`` is the prefix id including this segment, and ``continues`` is true
    if another segment follows.
    """
    indexed_turns = _index_turns(turns, token_count)
    if conv_ids is not None:
        placeholders = conv_ids.select(
            F.col("conv_id").cast("long"), F.lit(0).alias("at")
        )
        indexed_turns = indexed_turns.unionByName(
            placeholders, allowMissingColumns=True
        )
    position, high, low = map(F.col, ["at", *_ID_HALF_COLUMNS])
    start = position - position % turns_per_segment
    in_segment = F.col("place") == 0
    # Also emit a segment's first turn to the previous segment, to set its `continues` flag.
    is_boundary = (position == start) & (position > 0)
    starts = F.when(is_boundary, F.array(start, start - turns_per_segment)).otherwise(
        F.array(start)
    )
    turn_struct = F.when(
        in_segment & high.isNotNull(), F.struct("at", *_ID_HALF_COLUMNS, "tokens")
    )
    hex_ids = F.array_join(
        F.transform("steps", lambda turn: _to_hex_id(turn.high, turn.low)), ""
    )
    segments, metrics = materialize_with_metrics(
        indexed_turns.select("*", F.posexplode(starts).alias("place", "start"))
        .groupBy("conv_id", "start")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("steps"),
            F.bool_or(~in_segment).alias("continues"),
            *[
                F.zeroifnull(F.bit_xor(turn_struct[half])).alias(half)
                for half in _ID_HALF_COLUMNS
            ],
        )
        .withColumns({"ids": F.unhex(hex_ids), "tokens": F.col("steps.tokens")})
        .drop("steps"),
        continuing=F.count_if("continues"),
    )
    if metrics["continuing"]:
        return materialize(_with_segment_keys(_with_prefix_id(segments)))
    return _with_segment_keys(
        segments.withColumns({f"earlier_{half}": F.lit(0) for half in _ID_HALF_COLUMNS})
    )


def _index_turns(turns: DataFrame, token_count: Column) -> DataFrame:
    """Return each turn's position in its conversation (``at``), ``tokens`` and two id halves."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.sha2(
        F.concat_ws(" ", F.octet_length(role).cast("string"), role, text), 256
    )
    # Materialize so that sampling for the sort does not read and hash the texts a second time.
    hashed = materialize(
        turns.select(
            F.col("conv_id").cast("long"),
            "turn",
            role.alias("role"),
            F.unhex(F.left(digest, F.lit(2 * ID_BYTES))).alias("content"),
            F.zeroifnull(token_count).cast("long").alias("tokens"),
        )
    )
    ordered = OrderedRows.of(hashed, ["conv_id"], ["turn", "role", "content"])
    id_halves = [
        F.conv(F.substring("id", 1 + index * ID_BYTES, ID_BYTES), 16, -10)
        .cast("long")
        .alias(half)
        for index, half in enumerate(_ID_HALF_COLUMNS)
    ]
    return (
        ordered.before("at", F.sum, F.lit(1))
        .rows.fillna(0, ["at"])
        .withColumn(
            "id", F.sha2(F.concat(F.hex("content"), F.col("at").cast("string")), 256)
        )
        .select("conv_id", "at", "tokens", *id_halves)
    )


def _with_prefix_id(segments: DataFrame) -> DataFrame:
    """Add both halves of the id of the prefix before each segment, or null if it is empty."""
    is_multi_segment = F.col("continues") | (F.col("start") > 0)
    ordered = OrderedRows.of(segments.where(is_multi_segment), ["conv_id"], ["start"])
    for half in _ID_HALF_COLUMNS:
        ordered = ordered.before(f"earlier_{half}", F.bit_xor, F.col(half))
    return segments.where(~is_multi_segment).unionByName(
        ordered.rows, allowMissingColumns=True
    )


def _with_segment_keys(segments: DataFrame) -> DataFrame:
    prefix = {
        half: F.zeroifnull(f"earlier_{half}").cast("long") for half in _ID_HALF_COLUMNS
    }
    prefix_id = F.unhex(_to_hex_id(*prefix.values()))
    cumulative_id = F.unhex(
        _to_hex_id(*[prefix[half].bitwiseXOR(F.col(half)) for half in _ID_HALF_COLUMNS])
    )
    keyed = segments.withColumns(
        {"stem": prefix_id, "key": F.concat(prefix_id, "ids"), "tip": cumulative_id}
    )
    return keyed.select("conv_id", "start", "stem", "key", "tokens", "tip", "continues")


def _to_hex_id(high: Column, low: Column) -> Column:
    return F.concat(*[F.lpad(F.hex(half), ID_BYTES, "0") for half in (high, low)])
