"""Data quality checks on player names: collisions, duplicates, typos and ownership changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.players import get_listed_owners, get_listed_roles, ownership
from scoreloom.sources.workspace import materialize


def find_name_collisions(player_list: DataFrame, season_stats: DataFrame) -> DataFrame:
    """Find upper-cased names shared by multiple player ids, with those ids and spellings."""
    id_name_pairs = player_list.select("id", "name").union(
        season_stats.select("player_id", "name")
    )
    return (
        id_name_pairs.dropna()
        .groupBy(F.upper("name").alias("name"))
        .agg(
            F.sort_array(F.collect_set("id")).alias("player_ids"),
            F.sort_array(F.collect_set("name")).alias("spellings"),
        )
        .where(F.size("player_ids") > 1)
    )


def find_duplicate_names(season_stats: DataFrame, rosters: DataFrame) -> DataFrame:
    """Find names with multiple season or roster rows, and the resulting join fan-out in reports."""
    season_counts = (
        get_listed_roles(season_stats)
        .groupBy("name")
        .agg(F.count("*").alias("season_rows"))
    )
    roster_counts = (
        get_listed_owners(rosters)
        .groupBy("name")
        .agg(F.count("*").alias("roster_rows"))
    )
    fan_out = F.greatest("season_rows", F.lit(1)) * F.greatest("roster_rows", F.lit(1))
    counts = season_counts.join(roster_counts, "name", "full").fillna(0)
    return counts.withColumn("report_copies", fan_out).where(F.col("report_copies") > 1)


def suggest_name_corrections(rosters: DataFrame, player_list: DataFrame) -> DataFrame:
    """Return unmatched roster names with every known player name at edit distance 1.

    Names are joined on a shared wildcard pattern, such as ``AN?A``. Any two names that share one
    are one edit apart, so the join produces no pairs beyond those in the result.
    """
    known_names = (
        player_list.select(F.upper("name").alias("suggestion")).dropna().distinct()
    )
    roster_names = rosters.select(F.upper("player").alias("player")).dropna().distinct()
    unmatched = roster_names.join(
        known_names, F.col("player") == F.col("suggestion"), "left_anti"
    )

    player = F.col("player")
    suggestion = F.col("suggestion")
    # A substitution masks a character in both names. An insertion masks one in the longer name
    # and matches a gap wildcard in the shorter. Two gap wildcards match only for equal names.
    unmatched_patterns = unmatched.select(
        player, F.explode(_wildcard_hashes(player)).alias("pattern")
    )
    known_patterns = known_names.select(
        suggestion, F.explode(_wildcard_hashes(suggestion)).alias("pattern")
    )
    pairs = materialize(
        unmatched_patterns.join(known_patterns, "pattern")
        .where(F.levenshtein(player, suggestion, 1) == 1)
        .select(player, suggestion)
        .distinct()
    )
    counts = pairs.groupBy("player").agg(F.count("*").alias("candidates"))
    return unmatched.join(pairs.join(counts, "player"), "player", "left").fillna(
        {"candidates": 0}
    )


def find_owner_changes(draft_picks: DataFrame, rosters: DataFrame) -> DataFrame:
    """Compare draft and roster owners, labeling each player as kept, traded, added or dropped."""

    def collect_owners(owner_list: DataFrame, output_col: str) -> DataFrame:
        sorted_owners = F.sort_array(F.collect_list("fantasy_team"))
        return (
            ownership(owner_list).groupBy("name").agg(sorted_owners.alias(output_col))
        )

    draft_owners = F.col("draft_owners")
    roster_owners = F.col("roster_owners")
    change = (
        F.when(draft_owners.isNull(), "added")
        .when(roster_owners.isNull(), "dropped")
        .when(draft_owners == roster_owners, "kept")
        .otherwise("traded")
    )
    before = collect_owners(draft_picks, "draft_owners")
    after = collect_owners(rosters, "roster_owners")
    return before.join(after, "name", "full").select(
        F.col("name").alias("player"),
        F.coalesce(draft_owners, F.array()).alias("draft_owners"),
        F.coalesce(roster_owners, F.array()).alias("roster_owners"),
        change.alias("change"),
    )


def _wildcard_hashes(name: Column) -> Column:
    """Hash each variant of the name with a wildcard replacing a character or inserted in a gap."""

    def hash_pattern(offset: Column, width: int) -> Column:
        return F.xxhash64(
            offset, F.left(name, offset), F.substr(name, offset + 1 + width)
        )

    gap_offsets = F.sequence(F.lit(0), F.length(name))
    char_offsets = F.slice(gap_offsets, 1, F.length(name))
    return F.concat(
        F.transform(char_offsets, lambda offset: hash_pattern(offset, width=1)),
        F.transform(gap_offsets, lambda offset: hash_pattern(offset, width=0)),
    )
