"""Connected components of players linked by shared line-ups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.components import connected_components
from scoreloom.operators.joins import skew_join
from scoreloom.sources.workspace import materialize


def find_teammate_groups(sides: DataFrame) -> DataFrame:
    """Return each player's group id (its smallest player id), group size and direct teammate count."""
    player_ids = F.sort_array(
        F.array_distinct(F.array_compact("players.esports_player_id"))
    )
    lineups = materialize(sides.select(player_ids.alias("lineup")).distinct())

    # An edge from the first player to each member connects a line-up without generating all pairs.
    edges = lineups.select(
        F.get("lineup", 0).alias("one"), F.explode("lineup").alias("other")
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "player_id")
    )
    groups = members.groupBy("component").agg(
        F.min("player_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        skew_join(members, groups, "component")
        .join(_count_teammates(lineups), "player_id")
        .drop("component")
    )


def _count_teammates(lineups: DataFrame) -> DataFrame:
    """Count each player's distinct teammates from the union of their line-up bitmaps.

    Each line-up is encoded as one 64-bit word per block of 64 ids. The words are merged per player
    and block before the shuffle, so a player's full teammate list is never collected in one task.
    """
    bitmap_words = F.expr("""
        transform(array_distinct(transform(lineup, id -> id >> 6)), block -> named_struct(
            'block', block,
            'word', aggregate(filter(lineup, id -> id >> 6 = block), 0L,
                              (word, id) -> word | shiftleft(1L, int(id & 63)))))
        """)
    return (
        lineups.select("lineup", F.inline(bitmap_words))
        .select(F.explode("lineup").alias("player_id"), "block", "word")
        .groupBy("player_id", "block")
        .agg(F.bit_count(F.bit_or("word")).alias("players"))
        .groupBy("player_id")
        .agg((F.sum("players") - 1).alias("teammates"))
    )
