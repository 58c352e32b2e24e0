"""One-for-one swaps that raise both owners' expected weekly line-up scores.

A player's expected score is the mean of their weekly scores, and a line-up is an owner's best
players in each role. A swap within one role can't benefit both sides, so all swaps cross roles.

An *offer* is a player made available in exchange for a player of a ``wanted`` role. Receiving a
player with ``p`` points in return gains the owner ``max(p - cost, relief)``.
"""

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.joins import skew_join
from scoreloom.operators.ordering import OrderedRows
from scoreloom.operators.owners import SLOTS_PER_ROLE
from scoreloom.operators.selection import top_n_per_group
from scoreloom.sources.tables import create_empty_table
from scoreloom.sources.workspace import materialize, materialize_with_metrics

OWNERS_PER_GROUP = 128

_SWAP_SCHEMA = (
    "fantasy_team string, gives string, gives_role string, partner string, gets string, "
    "gets_role string, gain double, partner_gain double"
)


def recommend_swaps(
    scores: DataFrame,
    ownership: DataFrame,
    roles: DataFrame,
    min_gain: float = 1.0,
    owners_per_table: int = OWNERS_PER_GROUP,
) -> DataFrame:
    """Return swaps that gain both sides more than ``min_gain``, with at most one swap per owner.

    All swaps can therefore be applied together without changing their gains. Owners are hashed
    into groups of about ``owners_per_table`` and matched greedily within each group, prioritising
    swaps by the smaller of their two gains. A global search, which avoids enumerating pairs, then
    finds the owners who still have a possible partner. These are regrouped and the process repeats
    until no two unmatched owners could trade. Players with multiple owners are never offered.
    """
    offers = materialize(_build_offers(_build_squads(scores, ownership, roles)))
    swaps = create_empty_table(offers.sparkSession, _SWAP_SCHEMA)
    active_offers = offers
    for iteration in count():
        num_groups = (
            1
            + active_offers.select("fantasy_team").distinct().count()
            // owners_per_table
        )
        group_id = F.pmod(
            F.xxhash64(F.lit(iteration), "fantasy_team"), F.lit(num_groups)
        ).alias("table")
        group_swaps = materialize(
            active_offers.groupBy(group_id).applyInPandas(
                _make_greedy_matcher(min_gain), _SWAP_SCHEMA
            )
        )
        offers = materialize(_exclude_matched_owners(group_swaps, offers))
        candidates, metrics = materialize_with_metrics(
            _find_best_swaps(offers, min_gain), left=F.count("*")
        )
        swaps = swaps.union(group_swaps)
        if not metrics["left"]:
            return swaps
        # The best candidate overall is always a mutual best, so every iteration makes progress.
        mutual_swaps = materialize(_select_mutual_best_swaps(candidates))
        swaps = swaps.union(mutual_swaps)
        offers = _exclude_matched_owners(mutual_swaps, offers)
        active_offers = offers.join(
            candidates.select("fantasy_team"), "fantasy_team", "left_semi"
        )


def _build_squads(
    scores: DataFrame, ownership: DataFrame, roles: DataFrame
) -> DataFrame:
    """Return each owner's players with their role, expected points and number of owners."""
    expected_points = scores.groupBy("name").agg(F.avg("points").alias("points"))
    owner_counts = ownership.groupBy("name").agg(F.count("*").alias("owners"))
    players = expected_points.join(roles, "name").join(owner_counts, "name")
    return materialize(skew_join(ownership, players, "name"))


def _build_offers(squads: DataFrame) -> DataFrame:
    """Build one offer per tradable player and each other role present in any squad.

    Trading a starter loses the difference between them and the first reserve. The incoming player
    then replaces the weakest starter of the wanted role, is benched, or must fill an empty slot.
    """
    squad_key = ["fantasy_team", "role"]
    points_desc = [F.desc("points"), "name"]
    reserve_depth = SLOTS_PER_ROLE + 1

    def points_at(depth: int) -> Column:
        return F.max(F.when(F.col("depth") == depth, F.col("points")))

    depth_charts = materialize(
        top_n_per_group(squads, squad_key, points_desc, reserve_depth, "depth")
        .groupBy(*squad_key)
        .agg(
            points_at(SLOTS_PER_ROLE).alias("weakest"),
            points_at(reserve_depth).alias("reserve"),
        )
    )
    all_roles = [row.role for row in depth_charts.select("role").distinct().collect()]
    other_roles = F.array_remove(F.lit(all_roles).cast("array<string>"), F.col("role"))
    weakest_starters = depth_charts.select(
        "fantasy_team", F.col("role").alias("wanted"), "weakest"
    )
    # Skip lower reserves: the best reserve trades for at least as much, also at no loss.
    tradable = top_n_per_group(
        squads.where(F.col("owners") == 1),
        squad_key,
        points_desc,
        reserve_depth,
        "depth",
    )
    points = F.col("points")
    weakest = F.col("weakest")
    loss = points - F.when(F.col("reserve").isNull(), 0).otherwise(
        F.least("reserve", points)
    )
    return (
        tradable.join(depth_charts.drop("weakest"), squad_key)
        .withColumn("wanted", F.explode(other_roles))
        .join(weakest_starters, ["fantasy_team", "wanted"], "left")
        .withColumn("cost", loss + F.zeroifnull(weakest))
        .withColumn("relief", F.when(weakest.isNull(), -math.inf).otherwise(-loss))
        .select("fantasy_team", "name", "role", "wanted", "points", "cost", "relief")
    )


def _make_greedy_matcher(min_gain: float):
    """Build the UDF that greedily matches the owners within one group."""

    def match_owners(offers: pd.DataFrame) -> pd.DataFrame:
        offers = offers.sort_values(["name", "wanted"], ignore_index=True)
        owner_ids = offers.fantasy_team.factorize()[0]
        points, cost, relief = offers[["points", "cost", "relief"]].to_numpy().T
        indices_by_roles = offers.groupby(["role", "wanted"]).indices
        pairs = [
            np.reshape(
                np.meshgrid(offer_indices, indices_by_roles[wanted, role]), (2, -1)
            )
            for (role, wanted), offer_indices in indices_by_roles.items()
            if role < wanted and (wanted, role) in indices_by_roles
        ]
        pairs = np.hstack([np.empty((2, 0), int), *pairs])
        gains = np.maximum(points[pairs[::-1]] - cost[pairs], relief[pairs])
        smaller_gains = gains.min(axis=0)
        eligible = np.flatnonzero(
            (smaller_gains > min_gain) & (owner_ids[pairs[0]] != owner_ids[pairs[1]])
        )
        eligible = eligible[np.argsort(-smaller_gains[eligible], kind="stable")]

        matched_owners, selected = set(), []
        for pair_index, pair_owners in zip(
            eligible, owner_ids[pairs[:, eligible]].T.tolist()
        ):
            if matched_owners.isdisjoint(pair_owners):
                matched_owners.update(pair_owners)
                selected.append(pair_index)
        sides = offers[["fantasy_team", "name", "role"]].to_numpy()[pairs[:, selected]]
        return pd.DataFrame(
            dict(enumerate([*sides[0].T, *sides[1].T, *gains[:, selected]]))
        )

    return match_owners


def _find_best_swaps(offers: DataFrame, min_gain: float) -> DataFrame:
    """Pair each offer with the highest-scoring counter-offer that would accept it, if any.

    An offer's price is the points threshold that the incoming player must exceed. When the offers
    for a role pair are sorted by price, those that would accept a given player form a prefix, so
    the best one is a running maximum.
    """
    price = F.when(F.col("relief") > min_gain, -math.inf).otherwise(
        F.col("cost") + min_gain
    )
    bids = offers.withColumns({"price": F.col("points"), "is_sale": F.lit(False)})
    asks = offers.select(
        F.col("wanted").alias("role"),
        F.col("role").alias("wanted"),
        price.alias("price"),
        F.lit(True).alias("is_sale"),
        F.struct("points", "cost", "relief", "name", "fantasy_team").alias("terms"),
    )
    sorted_offers = OrderedRows.of(
        bids.unionByName(asks, allowMissingColumns=True),
        ["role", "wanted"],
        ["price", "is_sale", "name", "terms"],
    )
    best = F.col("best")
    return (
        sorted_offers.before("best", F.max, F.col("terms"))
        .rows.where(~F.col("is_sale") & (best.fantasy_team != F.col("fantasy_team")))
        .select(
            "fantasy_team",
            F.col("name").alias("gives"),
            F.col("role").alias("gives_role"),
            best.fantasy_team.alias("partner"),
            best["name"].alias("gets"),
            F.col("wanted").alias("gets_role"),
            F.greatest(best.points - F.col("cost"), "relief").alias("gain"),
            F.greatest(F.col("points") - best.cost, best.relief).alias("partner_gain"),
        )
        .where(F.col("gain") > min_gain)
    )


def _select_mutual_best_swaps(swaps: DataFrame) -> DataFrame:
    """Select the swaps that rank first for both owners, ranked by the smaller of the two gains."""
    sortable_swap = F.struct(
        F.least("gain", "partner_gain").alias("weaker"), *swaps.columns
    )
    return (
        swaps.select(_explode_swap_owners().alias("owner"), sortable_swap.alias("swap"))
        .groupBy("owner")
        .agg(F.max("swap").alias("swap"))
        .groupBy("swap")
        .count()
        .where(F.col("count") == 2)
        .select("swap.*")
        .drop("weaker")
    )


def _exclude_matched_owners(swaps: DataFrame, offers: DataFrame) -> DataFrame:
    matched_owners = swaps.select(_explode_swap_owners().alias("fantasy_team"))
    return offers.join(matched_owners, "fantasy_team", "left_anti")


def _explode_swap_owners() -> Column:
    return F.explode(F.array("fantasy_team", "partner"))
