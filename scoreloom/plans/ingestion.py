"""Ingestion jobs that validate and parse raw feed responses and uploaded sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators import maps
from scoreloom.sources import responses, sheets
from scoreloom.sources.tables import read_table, save_table
from scoreloom.sources.workspace import materialize


def validate_feed_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every response and quarantine rejected ones, with their bodies, in ``output``."""
    validated_df = materialize(
        responses.validate_responses(_responses(spark, data_dir))
    )
    save_table(
        validated_df.where(F.col("verdict") != responses.OK).drop("records"), output
    )
    return validated_df.select("fetch_id", "feed", "verdict", "records")


def ingest_season_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid season responses as typed player records."""
    return save_table(
        responses.parse_season_records(_responses(spark, data_dir)), output
    )


def ingest_match_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid match-list responses as matches with start times and competitors."""
    return save_table(
        responses.parse_match_records(_responses(spark, data_dir)), output
    )


def ingest_player_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid player-list responses as one row per team membership."""
    return save_table(
        responses.parse_membership_records(_responses(spark, data_dir)), output
    )


def ingest_team_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid team-list responses as flattened team records."""
    return save_table(responses.parse_team_records(_responses(spark, data_dir)), output)


def ingest_match_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid match-detail responses as games, flagging unfinished matches."""
    return save_table(responses.parse_game_records(_responses(spark, data_dir)), output)


def ingest_map_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid map responses as one row per stat reading."""
    documents = maps.map_deliveries(
        responses.documents(_responses(spark, data_dir), "map_stats")
    )
    return save_table(maps.explode_readings(documents, "fetch_id"), output)


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's observed fields, types and frequencies to detect schema drift."""
    return responses.profile_fields(_responses(spark, data_dir))


def load_calendar_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the uploaded calendar files as typed, validated rows."""
    return save_table(
        sheets.parse_calendar_lines(_read_uploads(spark, data_dir)).drop("uploaded_at"),
        output,
    )


def load_draft_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the uploaded draft files as picks, flagging those that can never match a player."""
    return save_table(sheets.parse_draft_lines(_read_uploads(spark, data_dir)), output)


def load_roster_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the uploaded roster files as roster moves."""
    return save_table(sheets.roster_moves(_read_uploads(spark, data_dir)), output)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_uploads")
