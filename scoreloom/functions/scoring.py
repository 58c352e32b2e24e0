"""Fantasy point calculations and floating-point-safe score comparison."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on the order of addition, so scores are rounded to this many decimal
# places before they are compared.
TIE_DECIMALS = 9


@dataclass(frozen=True)
class Weights:
    """Points per elimination, per 1000 damage, per 1000 healing and per death."""

    eliminations: float = 0.5
    damage: float = 1.0
    healing: float = 1.0
    deaths: float = 0.0


STANDARD_WEIGHTS = Weights()


def stat_line_points(
    weights: Weights = STANDARD_WEIGHTS, line: Column | None = None
) -> Column:
    """Compute points from eliminations, damage, healing and deaths in a row or ``line`` struct."""
    get_stat = F.col if line is None else line.getField
    points = (
        get_stat("eliminations") * weights.eliminations
        + get_stat("damage") / 1000 * weights.damage
        + get_stat("healing") / 1000 * weights.healing
    )
    return _add_death_points(points, get_stat("deaths"), weights)


def points_per_10m(weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Compute points per ten minutes from season rates, or null if any scoring rate is null."""
    points = (
        F.col("eliminations_avg_per_10m") * weights.eliminations
        + F.col("healing_avg_per_10m") / 1000 * weights.healing
        + F.col("hero_damage_avg_per_10m") / 1000 * weights.damage
    )
    return _add_death_points(points, F.col("deaths_avg_per_10m"), weights)


def minutes_played() -> Column:
    """Convert a player's season playing time from the provider's seconds to minutes."""
    return F.col("time_played_total") / 60


def season_points(weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Compute a player's season points as the points rate multiplied by the time played."""
    return points_per_10m(weights) * (minutes_played() / 10)


def round_for_comparison(score: Column | str) -> Column:
    """Round a score to the precision used for ordering and tie detection."""
    return F.round(score, TIE_DECIMALS)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace rounding error smaller than ``tolerance`` with zero. Nulls are preserved."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def _add_death_points(points: Column, deaths: Column, weights: Weights) -> Column:
    """Add death points, skipping a zero weight so that a null count can't null the total."""
    return points + deaths * weights.deaths if weights.deaths else points
