"""Match transformations: schedule, played maps, fixtures, scores and results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.matches import matchup_label, games_played, epoch_millis_to_utc
from scoreloom.operators.joins import repartition_for_compute
from scoreloom.operators.selection import latest
from scoreloom.sources.schemas import FETCH_ORDER

_GAMES_PER_CHUNK = 1 << 16


def deduplicate_matches(match_list: DataFrame) -> DataFrame:
    """Deduplicate the match feed, with each match's competitors as an array of names."""
    return match_list.select(
        F.col("id").alias("match_id"),
        "start_date",
        F.col("competitors.name").alias("competitors"),
    ).distinct()


def filter_valid_details(match_details: DataFrame) -> DataFrame:
    """Rename ``id`` to ``match_id`` and drop the match detail downloads where it is null."""
    return match_details.withColumnRenamed("id", "match_id").where(
        F.col("match_id").isNotNull()
    )


def get_latest_details(downloads: DataFrame) -> DataFrame:
    """Return the latest download of each match's details."""
    return latest(downloads, ["match_id"], FETCH_ORDER)


def calendar_weeks(calendar: DataFrame) -> DataFrame:
    """Return the distinct non-null (match, tag) pairs in the manually maintained calendar."""
    return calendar.select(F.col("id").alias("match_id"), "tag").dropna().distinct()


def fixtures(matches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join matches that have a competitor to their distinct tagged calendar rows."""
    weeks = (
        calendar.where(F.col("tag").isNotNull())
        .withColumnRenamed("id", "match_id")
        .distinct()
    )
    matchups = matches.where(F.size("competitors") > 0).select(
        "match_id",
        "start_date",
        epoch_millis_to_utc("start_date").alias("start_time"),
        matchup_label("competitors").alias("contest"),
    )
    return weeks.join(matchups, "match_id")


def schedule(fixtures: DataFrame, details: DataFrame) -> DataFrame:
    """Add the number of played ``games`` to each fixture. A match is played if ``games > 0``."""
    game_counts = details.select("match_id", games_played("games").alias("games"))
    return fixtures.join(game_counts, "match_id", "left").fillna({"games": 0})


def get_game_counts(schedule: DataFrame) -> DataFrame:
    """Return ``games`` with one row per scheduled match, regardless of how many tags it has."""
    return schedule.groupBy("match_id").agg(F.max("games").alias("games"))


def generate_expected_maps(schedule: DataFrame) -> DataFrame:
    """Generate a row for each of maps 1 to ``games`` of every played match.

    The feed's game count is unbounded, so the range is generated in chunks across many tasks.
    """
    chunk_start = F.explode(
        F.sequence(F.lit(1), "games", F.lit(_GAMES_PER_CHUNK))
    ).alias("first")
    chunk_end = F.col("first") + F.least(
        F.col("games") - F.col("first"), F.lit(_GAMES_PER_CHUNK - 1)
    )
    chunks = repartition_for_compute(
        get_played_matches(schedule).select("*", chunk_start), "match_id", "first"
    )
    return chunks.select(
        "match_id", F.explode(F.sequence("first", chunk_end)).alias("game"), "games"
    )


def get_played_matches(schedule: DataFrame, *label_cols: str) -> DataFrame:
    """Return played matches with their ``games``, once per distinct value of ``label_cols``."""
    return (
        schedule.where(F.col("games") > 0)
        .select("match_id", "games", *label_cols)
        .distinct()
    )


def filter_to_played_maps(
    df: DataFrame, schedule: DataFrame, *label_cols: str
) -> DataFrame:
    """Keep rows for maps 1 to ``games``, once per distinct value of the schedule's ``label_cols``."""
    played_matches = get_played_matches(schedule, *label_cols).hint("shuffle_hash")
    joined = df.join(played_matches, "match_id")
    return joined.where(F.col("game").between(1, F.col("games"))).drop("games")


def counting_maps(maps: DataFrame, schedule: DataFrame, *label_cols: str) -> DataFrame:
    """Return the played map keys in ``maps``, once per value of the schedule's ``label_cols``.

    Filtering only the keys lets callers join on the map key, which the large tables are already
    partitioned by.
    """
    return filter_to_played_maps(
        maps.select("match_id", "game").distinct(), schedule, *label_cols
    )


def pair_opponents(matches: DataFrame) -> DataFrame:
    """Return one row per competitor with its opponent, paired by index: 0 with 1, 2 with 3."""
    competitors = matches.select("*", F.posexplode("competitors").alias("pos", "name"))
    opponent = F.get("competitors", F.col("pos").bitwiseXOR(1))
    return competitors.select(
        "match_id", "pos", "start_date", "name", opponent.alias("opponent")
    )


def explode_scores(matches: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per current score entry, with the competitor at the same index."""
    scores = details.select(
        "match_id", F.posexplode("scores.value").alias("pos", "score")
    )
    return scores.join(matches, "match_id", "left").select(
        "match_id",
        "pos",
        "score",
        F.get("competitors", F.col("pos")).alias("competitor"),
    )


def results(matches: DataFrame, details: DataFrame) -> DataFrame:
    """Return finished matches between two different named teams, with both scores and the winner."""
    two_team_matches = matches.where(F.size("competitors") == 2).select(
        "match_id",
        epoch_millis_to_utc("start_date").alias("start_time"),
        F.get("competitors", 0).alias("home"),
        F.get("competitors", 1).alias("away"),
    )
    final_scores = details.where(
        (games_played("games") > 0) & (F.size("scores") == 2)
    ).select(
        "match_id",
        F.get("scores.value", 0).alias("home_score"),
        F.get("scores.value", 1).alias("away_score"),
    )
    home_score = F.col("home_score")
    away_score = F.col("away_score")
    return (
        two_team_matches.where(F.col("home") != F.col("away"))
        .join(final_scores.dropna(), "match_id")
        .withColumn(
            "winner",
            F.when(home_score > away_score, F.col("home")).when(
                home_score < away_score, F.col("away")
            ),
        )
    )


def team_results(results: DataFrame) -> DataFrame:
    """Unpivot results to one row per team. ``result`` is 1 for a win, 0.5 for a draw, 0 for a loss."""
    sides = [
        F.struct(
            F.col(team).alias("team_name"),
            F.col(opponent).alias("opponent"),
            F.col(f"{team}_score").alias("maps_won"),
            F.col(f"{opponent}_score").alias("maps_lost"),
        )
        for team, opponent in [("home", "away"), ("away", "home")]
    ]
    maps_won = F.col("maps_won")
    maps_lost = F.col("maps_lost")
    return results.select(
        "match_id", "start_time", F.inline(F.array(*sides))
    ).withColumn(
        "result",
        F.when(maps_won > maps_lost, 1.0)
        .when(maps_won < maps_lost, 0.0)
        .otherwise(0.5),
    )
