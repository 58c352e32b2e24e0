"""Hero analytics: pick rates, score distributions and team compositions."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.operators.itemsets import find_frequent_itemsets
from scoreloom.operators.joins import skew_join
from scoreloom.operators.maps import MAP_KEY
from scoreloom.sources.workspace import materialize

# 2^14 registers estimate a distinct count with about 0.8% error in at most 16 kB.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Number of per-partition sketches merged in one task before the final merge.
_MERGE_FAN_IN = 512


def compute_pick_rates(lines: DataFrame, calendar_weeks: DataFrame) -> DataFrame:
    """Compute picks, pick rate per player appearance, mean points and rank by week and hero."""
    # Count each appearance on its first hero to avoid a distinct count over the week.
    appearance_window = Window.partitionBy(*MAP_KEY, "player_id").orderBy("hero")
    picks = (
        lines.withColumn("is_first", F.row_number().over(appearance_window) == 1)
        .join(calendar_weeks, "match_id")
        .groupBy("tag", "hero")
        .agg(
            F.count("*").alias("picks"),
            F.count_if("is_first").alias("appearances"),
            F.avg("points").alias("mean_points"),
        )
    )
    week_window = Window.partitionBy("tag")
    return picks.select(
        "tag",
        "hero",
        "picks",
        (F.col("picks") / F.sum("appearances").over(week_window)).alias("pick_rate"),
        "mean_points",
        F.rank()
        .over(week_window.orderBy(F.desc("picks")))
        .cast("bigint")
        .alias("place"),
    )


def estimate_points_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate each hero's p50, p90 and p99 points with a quantile sketch."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("points", list(levels.values()), _QUANTILE_ACCURACY)
    return lines.groupBy("hero").agg(
        F.count("*").alias("lines"),
        *[quantiles[i].alias(name) for i, name in enumerate(levels)],
    )


def build_reach_sketches(lines: DataFrame, calendar_weeks: DataFrame) -> DataFrame:
    """Count picks and build a HyperLogLog sketch of player ids per hero and week."""
    return (
        lines.join(calendar_weeks, "match_id")
        .groupBy("hero", "tag")
        .agg(
            F.count("*").alias("picks"),
            F.hll_sketch_agg("player_id", _HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per hero and week, with a season rollup under a null tag."""
    return sketches.groupingSets([["hero", "tag"], ["hero"]], "hero", "tag").agg(
        F.sum("picks").alias("picks"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
    )


def find_frequent_hero_sets(
    sides: DataFrame, min_support: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Find all sets of two or more heroes picked by at least ``min_support`` of the sides.

    ``lift`` is the ratio of a set's support to the support expected if picks were independent.
    """
    heroes_per_player = F.transform("players", lambda player: player["heroes"]["name"])
    side_heroes = F.array_distinct(
        F.array_compact(F.flatten(F.array_compact(heroes_per_player)))
    )
    baskets = sides.select(side_heroes.alias("items")).where(F.size("items") > 0)
    return find_frequent_itemsets(baskets, min_support).toDF(
        "heroes", "sides", "support", "lift"
    )


def estimate_top_compositions(sides: DataFrame, one_in: int = 5000) -> DataFrame:
    """Estimate counts of the starting compositions used by at least ``1 / one_in`` of the sides.

    A frequent-items sketch avoids shuffling the long tail of rare compositions. It never
    undercounts, and overcounts by less than half the threshold.
    """
    compositions = _with_composition(sides).select(
        F.to_json("heroes").alias("composition")
    )
    # With M tracked items, the sketch's error is at most 3.5 / M of the total side count.
    max_tracked, top_k = 8 * one_in, 2 * one_in
    sketches = (
        compositions.withColumn("lane", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(composition, {max_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    # Unlike a global aggregate, grouping by a constant yields no row to estimate on empty input.
    return (
        sketches.groupBy(F.lit("all lanes"))
        .agg(top_items.alias("top"), F.sum("total").alias("total"))
        .select(F.inline("top"), "total")
        .where(F.col("count") * one_in >= F.col("total"))
        .select(
            F.from_json("item", "array<string>").alias("heroes"),
            F.col("count").alias("sides"),
        )
    )


def composition_results(
    sides: DataFrame, results: DataFrame, directory: DataFrame
) -> DataFrame:
    """Aggregate match results by the teams' starting compositions.

    A side is assigned to whichever of the match's two teams lists more of its distinct players, and
    is dropped on a tie. ``map_share`` is the teams' fraction of the total score in those matches.
    """
    player_ids = F.array_distinct("players.esports_player_id").alias("ids")
    compositions = _with_composition(sides).select("match_id", "heroes", player_ids)
    scores = results.select("match_id", "home", "away", "home_score", "away_score")
    scored_sides = materialize(
        compositions.join(scores.hint("shuffle_hash"), "match_id")
    )
    # Look up each player once per match, keeping the hero arrays out of this join.
    match_players = scored_sides.select("match_id", F.explode("ids").alias("player_id"))
    player_teams = directory.select("player_id", "team_name").distinct()
    squads = (
        skew_join(match_players.distinct(), player_teams, "player_id")
        .groupBy("match_id")
        .agg(F.collect_list(F.struct("player_id", "team_name")).alias("squads"))
    )

    def count_team_players(team_col: str) -> Column:
        squad = F.filter(
            "squads", lambda member: member["team_name"] == F.col(team_col)
        )
        return F.size(F.array_intersect("ids", squad["player_id"]))

    is_home = F.col("home_lead") > 0
    team_score = F.when(is_home, F.col("home_score")).otherwise(F.col("away_score"))
    opponent_score = F.when(is_home, F.col("away_score")).otherwise(F.col("home_score"))
    return (
        scored_sides.join(squads.hint("merge"), "match_id")
        .withColumn(
            "home_lead", count_team_players("home") - count_team_players("away")
        )
        .where(F.col("home_lead") != 0)
        .withColumn("team", F.when(is_home, F.col("home")).otherwise(F.col("away")))
        .groupBy("heroes")
        .agg(
            F.count("*").alias("sides"),
            F.count_distinct("team").alias("teams"),
            F.count_if(team_score > opponent_score).alias("wins"),
            F.count_if(team_score == opponent_score).alias("draws"),
            F.count_if(team_score < opponent_score).alias("losses"),
            F.try_divide(
                F.sum(team_score), F.sum(team_score) + F.sum(opponent_score)
            ).alias("map_share"),
        )
    )


def _with_composition(sides: DataFrame) -> DataFrame:
    """Add ``heroes``, a sorted array of each player's first hero, and drop sides with none."""
    starting_heroes = F.transform(
        "players", lambda player: F.get(player["heroes"], 0)["name"]
    )
    compositions = sides.withColumn(
        "heroes", F.sort_array(F.array_compact(starting_heroes))
    )
    return compositions.where(F.size("heroes") > 0)
