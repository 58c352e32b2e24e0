"""Parse uploaded CSV files of changes to the manually maintained tables.

The input has one row per file: ``upload_id``, ``uploaded_at``, ``sheet`` and ``csv_text``. Invalid
lines are flagged rather than dropped, and keep their line number so the uploader can find them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.matches import has_valid_tag
from scoreloom.functions.parsing import parse_csv_line, parse_integer


def parse_calendar_lines(uploads: DataFrame) -> DataFrame:
    """Parse calendar lines. A line is valid if it is complete and its tag matches its stage and week."""
    lines = _lines(uploads, "calendar", ["match_id", "stage", "week", "tag"]).select(
        "upload_id",
        "line_no",
        "uploaded_at",
        parse_integer("match_id", "bigint").alias("match_id"),
        parse_integer("stage", "int").alias("stage"),
        parse_integer("week", "int").alias("week"),
        "tag",
    )
    return lines.withColumn("valid", F.col("match_id").isNotNull() & has_valid_tag())


def parse_draft_lines(uploads: DataFrame) -> DataFrame:
    """Parse draft picks. Player names are matched verbatim, so only uppercase names are valid."""
    player = F.col("player")
    is_valid = (
        player.isNotNull()
        & F.col("fantasy_team").isNotNull()
        & (player == F.upper(player))
    )
    lines = _lines(uploads, "draft", ["player", "fantasy_team"])
    return lines.drop("uploaded_at").withColumn("valid", is_valid)


def roster_moves(uploads: DataFrame) -> DataFrame:
    """Parse roster lines into ``assign``, ``release`` (no team) or ``invalid`` (no player) actions."""
    action = (
        F.when(F.col("player").isNull(), "invalid")
        .when(F.col("fantasy_team").isNull(), "release")
        .otherwise("assign")
    )
    lines = _lines(uploads, "rosters", ["player", "fantasy_team"])
    return lines.withColumns({"player": F.upper("player"), "action": action})


def _lines(uploads: DataFrame, sheet: str, fields: list[str]) -> DataFrame:
    """Parse a sheet's uploaded files into one row per line, skipping headers and empty lines."""
    lines = uploads.where(F.col("sheet") == sheet).select(
        "upload_id",
        "uploaded_at",
        F.posexplode(F.split("csv_text", r"\r?\n")).alias("pos", "line"),
    )
    data_lines = lines.where((F.col("pos") > 0) & (F.col("line") != ""))
    line_no = (F.col("pos") + 1).alias("line_no")
    return data_lines.select(
        "upload_id", line_no, "uploaded_at", *parse_csv_line("line", fields)
    )
