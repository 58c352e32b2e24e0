"""Monte Carlo simulation of the fantasy standings over the remaining weeks of the season."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.scoring import round_for_comparison
from scoreloom.operators.owners import compute_standings
from scoreloom.sources.workspace import materialize, materialize_with_metrics

WEEKS_LEFT = 5
TOLERANCE = 0.03
# The probability that the error of any estimate in a result exceeds the tolerance.
_FAILURE_PROBABILITY = 1e-3
_TRIAL_COUNTS_SCHEMA = "fantasy_team string, wins bigint, final_wins bigint, titles bigint, top_halves bigint"
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)


def simulate_title_odds(
    weekly_totals: DataFrame,
    weeks: int = WEEKS_LEFT,
    tolerance: float = TOLERANCE,
    seed: int = 0,
) -> DataFrame:
    """Return current ``wins``, ``expected_wins``, ``title_chance`` and ``top_half_chance`` per owner.

    In each remaining week, every owner's score is sampled from their own past weeks and compared
    with every other owner's. Tied owners share a rank. The number of trials follows from
    Hoeffding's bound for the given ``tolerance``, and is a few thousand for any league size.

    Sampling uses a hash of owner, trial and week, so task retries are deterministic. Wins are
    counted from ranks, without generating pairwise matchups. Trials are not expanded into rows
    either: each task receives one small row per owner, runs its shard of the trials sequentially
    on arrays, and returns one row of counts per owner.
    """
    totals = materialize(weekly_totals.select("fantasy_team", "tag", "points"))
    past_scores = F.sort_array(F.collect_list(round_for_comparison("points"))).alias(
        "past"
    )
    owners, metrics = materialize_with_metrics(
        totals.groupBy("fantasy_team")
        .agg(past_scores)
        .join(compute_standings(totals), "fantasy_team"),
        owners=F.count("*"),
    )
    num_trials = math.ceil(
        math.log(4 * max(metrics["owners"], 1) / _FAILURE_PROBABILITY)
        / (2 * tolerance**2)
    )
    num_shards = min(
        num_trials, 2 * owners.sparkSession.sparkContext.defaultParallelism
    )
    return (
        owners.select(
            "fantasy_team", "wins", "past", F.xxhash64("fantasy_team").alias("lot")
        )
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
        .repartitionById(num_shards, "share")
        .groupBy("share")
        .applyInArrow(
            _make_simulator(num_trials, num_shards, weeks, seed), _TRIAL_COUNTS_SCHEMA
        )
        .groupBy("fantasy_team", "wins")
        .agg(
            (F.sum("final_wins") / num_trials).alias("expected_wins"),
            (F.sum("titles") / num_trials).alias("title_chance"),
            (F.sum("top_halves") / num_trials).alias("top_half_chance"),
        )
    )


def _make_simulator(
    num_trials: int, num_shards: int, weeks: int, seed: int
) -> Callable[[pa.Table], pa.Table]:
    """Build the UDF that runs one shard of the trials.

    The UDF is self-contained, so executors do not need to import this package.
    """

    def xxhash64(seeds: np.ndarray, value: int) -> np.ndarray:
        """Compute the XXH64 hash of a 32-bit integer with each of the given seeds."""
        prime1, prime2, prime3, prime5 = _XXH64_PRIMES
        acc = (seeds + np.uint64(prime5 + 4)) ^ np.uint64(
            value % 2**32 * prime1 % 2**64
        )
        acc = (acc << 23 | acc >> 41) * np.uint64(prime2) + np.uint64(prime3)
        acc = (acc ^ acc >> 33) * np.uint64(prime2)
        acc = (acc ^ acc >> 29) * np.uint64(prime3)
        return acc ^ acc >> 32

    def count_lower_ranks(ranks: np.ndarray) -> np.ndarray:
        """Count the ranks strictly below each one, packing indices into the sort key's low bits."""
        indices = np.arange(len(ranks))
        sorted_keys = np.sort(ranks << 32 | indices)
        is_new_rank = np.diff(sorted_keys >> 32, prepend=-1) > 0
        lower_counts = np.empty_like(indices)
        lower_counts[sorted_keys & 0xFFFFFFFF] = np.maximum.accumulate(
            indices * is_new_rank
        )
        return lower_counts

    def run_trials(owners: pa.Table) -> pa.Table:
        past_scores = owners["past"].combine_chunks()
        wins = owners["wins"].to_numpy()
        lengths = past_scores.value_lengths().to_numpy().astype(np.int64)
        offsets = np.cumsum(lengths) - lengths
        ranks = np.unique(past_scores.flatten().to_numpy(), return_inverse=True)[1]
        owner_seeds = owners["lot"].to_numpy().view(np.uint64)
        median_index = len(wins) // 2
        final_wins, titles, top_halves = np.zeros((3, len(wins)), np.int64)
        for trial in range(owners["share"][0].as_py() + 1, num_trials + 1, num_shards):
            trial_wins = wins.copy()
            trial_seeds = xxhash64(owner_seeds, trial)
            for week in range(weeks):
                sampled_weeks = (
                    xxhash64(xxhash64(trial_seeds, week), seed).view(np.int64) % lengths
                )
                trial_wins += count_lower_ranks(ranks[offsets + sampled_weeks])
            final_wins += trial_wins
            titles += trial_wins == trial_wins.max()
            top_halves += (
                trial_wins >= np.partition(trial_wins, median_index)[median_index]
            )
        counts = {"final_wins": final_wins, "titles": titles, "top_halves": top_halves}
        return pa.table(
            {"fantasy_team": owners["fantasy_team"], "wins": wins, **counts}
        )

    return run_trials
