"""Column expressions for a match's label, start time, scoring week and status."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider's state for an unplayed game, and the separator used in matchup labels.
PENDING = "PENDING"
VERSUS = " vs. "


def has_pending(games: str) -> Column:
    """Check whether any game in the array is still pending. Never returns null."""
    pending = F.exists(games, lambda game: game["state"] == PENDING)
    return F.coalesce(pending, F.lit(False))


def games_played(games: str) -> Column:
    """Return the highest game number, or 0 if any game is pending or none is known."""
    max_game_number = F.array_max(F.col(games)["number"])
    return F.when(has_pending(games), 0).otherwise(
        F.coalesce(max_game_number, F.lit(0))
    )


def match_status(games: str) -> Column:
    """Classify a match as ``pending``, ``played`` or ``empty`` from its games array."""
    return (
        F.when(has_pending(games), "pending")
        .when(games_played(games) > 0, "played")
        .otherwise("empty")
    )


def matchup_label(competitors: str) -> Column:
    """Build a ``Home vs. Away`` label from an array of names, or null if either is missing."""
    return F.concat(F.get(competitors, 0), F.lit(VERSUS), F.get(competitors, 1))


def epoch_millis_to_utc(epoch_millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, ignoring the session time zone."""
    elapsed = F.try_multiply(F.expr("INTERVAL '0.001' SECOND"), epoch_millis)
    return F.try_add(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), elapsed)


def utc_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to ``timestamp_ntz``. ``F.lit`` would use the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would use the session time zone."""
    parts = [extract(timestamp_col) for extract in (F.year, F.month, F.day, F.hour)]
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def has_valid_tag() -> Column:
    """Check whether a calendar row's ``tag`` matches its ``stage`` and ``week``, e.g. ``S1W2``."""
    expected_tag = F.concat(
        F.lit("S"),
        F.col("stage").cast("string"),
        F.lit("W"),
        F.col("week").cast("string"),
    )
    return F.coalesce(F.col("tag") == expected_tag, F.lit(False))
