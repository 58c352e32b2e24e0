"""Frequent itemset mining for few distinct items and very many baskets.

Spark's FP-growth partitions by item, so the task for each popular item builds a tree of nearly all
baskets. This module partitions by basket instead. Each block of 64 baskets is encoded as one 64-bit
bitmap per item, and an itemset's count in the block is the popcount of the AND of its bitmaps.
"""

import math
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.joins import skew_join
from scoreloom.sources.tables import create_empty_table
from scoreloom.sources.workspace import materialize, materialize_with_metrics

_ITEMSET_SCHEMA = "items array<string>, baskets bigint, support double, lift double"


def find_frequent_itemsets(baskets: DataFrame, min_support: Fraction) -> DataFrame:
    """Find all sets of two or more items that occur in at least ``min_support`` of the baskets.

    Each basket is an ``items`` array of distinct strings. ``lift`` is an itemset's support divided
    by the product of its items' supports.
    """
    baskets, metrics = materialize_with_metrics(baskets, total=F.count("*"))
    min_count = math.ceil(min_support * metrics["total"])
    item_counts = (
        baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    # Safe to collect: the row count is at most the mean basket size divided by ``min_support``.
    frequent_items = dict(
        sorted(item_counts.where(F.col("count") >= min_count).collect())
    )
    if not frequent_items:
        return create_empty_table(baskets.sparkSession, _ITEMSET_SCHEMA)

    item_names = F.lit(list(frequent_items))
    item_supports = F.lit(
        [item_count / metrics["total"] for item_count in frequent_items.values()]
    )
    support = F.col("baskets") / metrics["total"]
    expected_support = F.aggregate(
        "members", F.lit(1.0), lambda acc, item: acc * item_supports[item]
    )
    return _grow_itemsets(
        _build_basket_bitmaps(baskets, list(frequent_items)),
        len(frequent_items),
        min_count,
    ).select(
        F.transform("members", lambda item: item_names[item]).alias("items"),
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _build_basket_bitmaps(baskets: DataFrame, items: list[str]) -> DataFrame:
    """Encode each block of 64 baskets as one row of per-item bitmaps, ``words``.

    ``baskets`` must be materialized so that the generated ids are stable across task retries.
    """
    bit = F.expr("shiftleft(1L, int(number & 63))")
    words = [
        F.bit_or(F.when(F.array_contains("items", item), bit).otherwise(0))
        for item in items
    ]
    baskets_with_id = baskets.withColumn("number", F.monotonically_increasing_id())
    blocks = baskets_with_id.groupBy(F.shiftright("number", 6)).agg(
        F.array(*words).alias("words")
    )
    # The bitmaps are small but compute-heavy, so use more partitions than their size suggests.
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    return materialize(blocks.select("words").repartition(parallelism))


def _grow_itemsets(blocks: DataFrame, num_items: int, min_count: int) -> DataFrame:
    """Extend each frequent itemset with every later item, level by level, until none is frequent."""
    blocks_by_item = blocks.select("words", F.posexplode("words").alias("last", "word"))
    frequent_sets = blocks.sparkSession.range(num_items, numPartitions=1).select(
        F.array(F.col("id").cast("int")).alias("members")
    )
    members = F.col("members")
    words = F.col("words")
    levels = []
    for size in count(1):
        prefixes = frequent_sets.select(members, members[size - 1].alias("last"))
        prefix_bitmap = reduce(
            Column.bitwiseAND, [words[members[i]] for i in range(size)]
        )
        next_level = (
            skew_join(
                blocks_by_item, prefixes.where(F.col("last") < num_items - 1), "last"
            )
            .where(prefix_bitmap != 0)
            .withColumn(
                "next", F.explode(F.sequence(F.col("last") + 1, F.lit(num_items - 1)))
            )
            .groupBy("members", "next")
            .agg(
                F.sum(
                    F.bit_count(prefix_bitmap.bitwiseAND(words[F.col("next")]))
                ).alias("baskets")
            )
            .where(F.col("baskets") >= min_count)
            .select(F.array_append(members, F.col("next")).alias("members"), "baskets")
        )
        frequent_sets, metrics = materialize_with_metrics(next_level, sets=F.count("*"))
        levels.append(frequent_sets)
        if not metrics["sets"]:
            return reduce(DataFrame.union, levels)
