"""Join utilities that handle skewed keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.sources.workspace import materialize, materialize_with_metrics

ROWS_PER_SALT = 1000
MAX_BROADCAST_BYTES = 64 << 20
# Each Bloom filter word takes 16 bytes to broadcast, including its index.
BLOOM_FILTER_WORDS = 1 << 21

# Offsets in a key's hash that supply its bit positions, above the bits that select the word.
_BIT_SHIFTS = (40, 46, 52, 58)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its estimated size is small enough.

    Broadcasting avoids shuffling the wide rows on the other side of the join. The default
    ``row_bytes`` suits a row of ids.
    """
    materialized, metrics = materialize_with_metrics(
        df, size=F.zeroifnull(F.sum(F.lit(row_bytes)))
    )
    return (
        F.broadcast(materialized)
        if metrics["size"] <= MAX_BROADCAST_BYTES
        else materialized
    )


def repartition_for_compute(
    df: DataFrame, *key: Column | str, at_least: int = 1
) -> DataFrame:
    """Spread small but compute-heavy rows across all shuffle partitions.

    Adaptive query execution (AQE) coalesces partitions by size and would merge them into one task.
    Use ``at_least`` to set a minimum partition count when the work is known to need more tasks.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, at_least), *key)


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a possibly skewed key in a way that lets AQE split the skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. An aggregate or another join on the same key, upstream
    or downstream, would prevent that. Wrapping the key in a no-op expression stops the planner
    from reusing the partitioning.
    """

    def hide_partitioning(frame: DataFrame) -> DataFrame:
        return frame.withColumn(key, F.greatest(key, key))

    return hide_partitioning(
        hide_partitioning(df).join(hide_partitioning(lookup), key, how)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Left join to a lookup table that may itself be skewed, salting its hot keys.

    AQE cannot split the right side of a left join, and does not detect a key with small input but
    huge output. Each key's lookup rows are therefore spread over as many salts as they need, and
    its left rows are replicated to each salt. A rare key has one salt and is not replicated.

    Keys are counted eagerly. If none is skewed, this falls back to an unsalted join.
    """
    skewed_keys = (
        lookup.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .where(F.col("_salts") > 1)
    )
    if skewed_keys.isEmpty():
        return skew_join(df, lookup, key, "left")
    skewed_keys = materialize(skewed_keys)
    num_salts = F.coalesce("_salts", F.lit(1))
    row_id = F.col("_number")
    # Materialize so that the generated ids are stable across task retries.
    lookup_with_id = materialize(
        lookup.withColumn("_number", F.monotonically_increasing_id())
    )
    salted_lookup = skew_join(lookup_with_id, skewed_keys, key, "left").select(
        *lookup_with_id.columns, F.pmod(F.xxhash64(row_id), num_salts).alias("_salt")
    )
    return (
        skew_join(df, skewed_keys, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .join(salted_lookup.hint("merge"), [key, "_salt"], "left")
        # A skewed key always has matches, so an empty salt must not produce an unmatched row.
        .where(row_id.isNotNull() | (num_salts == 1))
        .drop("_number", "_salt", "_salts")
    )


class KeyBloomFilter:
    """A Bloom filter over a table's keys that identifies non-matching rows without a shuffle.

    Each key sets a few bits in one 64-bit word, and only nonzero words are stored, so at most
    ``BLOOM_FILTER_WORDS`` rows are broadcast by default. With ten million keys, the false positive
    rate is under 3%. With many more the filter is less selective, but never gives false negatives.
    """

    def __init__(self, df: DataFrame, key: str, words: int = BLOOM_FILTER_WORDS):
        key_hash = F.xxhash64(key)
        positions = [
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        ]
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in positions
        ]
        self._word = F.pmod(key_hash, F.lit(words))
        self._bits = reduce(_bitwise_or, masks)
        by_word = df.groupBy(self._word.alias("_word"))
        self._words = materialize(by_word.agg(F.bit_or(self._bits).alias("_bits")))

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives.

        The key column must have the same name and type as the one the filter was built from.
        """
        return self._having(df, True)

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that cannot match, the complement of :meth:`possible`."""
        return self._having(df, False)

    def _having(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        probed = df.join(F.broadcast(self._words), self._word == F.col("_word"), "left")
        might_contain = F.zeroifnull("_bits").bitwiseAND(self._bits) == self._bits
        return probed.where(might_contain == keep_matches).drop("_word", "_bits")


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)
