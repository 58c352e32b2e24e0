"""Detect whether a file is JSON Lines (one response per line) or a single multiline response.

The path takes precedence: if the file or a parent directory is named ``*.jsonl`` or ``*.ndjson`` it
is read line by line, and if ``*.response`` it is read whole. Other files are classified by content
in two steps. Per-file line counts first rule out nearly all JSON Lines files, however large, without
reading them whole. The remaining candidates are read whole and treated as one response if they are a
single JSON object or look like a single malformed one. A truncated pretty-printed response therefore
counts as one error rather than one per line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.parsing import is_single_json_object

MALFORMED, NO_PAYLOAD = "malformed", "no_payload"

_JSONL_PATH_PATTERN = r"\.(?:jsonl|ndjson)(?:/|\.\w+\z|\z)"
_SINGLE_RESPONSE_PATH_PATTERN = r"\.response(?:/|\.\w+\z|\z)"
# Matches a complete HTML page, or the start of a JSON object that does not end in a comma, colon or
# opening bracket, any of which would imply that it continues on the next line.
_MALFORMED_LINE_PATTERN = (
    r'(?is)\A(?:<(?:!doctype|html).*</html>|\{\s*+".*[^,\[{:\s])\s*+\z'
)
_RESPONSE_START_PATTERN = r"\A\s*+[{\[<]"
# Detects a second response: a line starts an object where the previous line expects no value, a line
# starts an object with the same first key as the file, or text follows a closing HTML tag.
_SECOND_RESPONSE_PATTERN = r'(?is)[^,\[:\s]\s++(?<=[\r\n])\{[ \t]*+"|\A\s*+(\{[ \t]*+"[^"]*+").*[\r\n]\1|</html>\s*+\S'


def summarise_irregular_files(validated_lines: DataFrame) -> DataFrame:
    """Return one row per ``feed`` and ``file`` that has rejected lines or may be one response.

    Each row has ``malformed`` and valid (``sound``) line counts and a ``may_be_whole`` flag. The
    heuristic relies on a multiline object never having two consecutive standalone lines.
    """
    text = F.col("text")
    is_malformed = F.col("reason").eqNullSafe(MALFORMED)
    file_stats = validated_lines.groupBy("feed", "file").agg(
        F.count("*").alias("lines"),
        F.count("reason").alias("faults"),
        F.count_if(is_malformed).alias("malformed"),
        F.count_if(~is_malformed | text.rlike(_MALFORMED_LINE_PATTERN)).alias("alone"),
        F.count_if(F.col("reason").isNull() & text.startswith("{")).alias("sound"),
    )
    line_count = F.col("lines")
    looks_multiline = (
        (F.col("malformed") > 0)
        & (line_count > 1)
        & (2 * F.col("alone") <= line_count + 1)
    )
    may_be_whole = _path_matches(
        _SINGLE_RESPONSE_PATH_PATTERN
    ) | looks_multiline & ~_path_matches(_JSONL_PATH_PATTERN)
    return file_stats.where(may_be_whole | (F.col("faults") > 0)).select(
        "feed", "file", "malformed", "sound", may_be_whole.alias("may_be_whole")
    )


def is_single_response() -> Column:
    """Return whether a candidate file's full ``text`` is a single response, valid or malformed."""
    text = F.col("text")
    is_malformed = (
        (F.col("sound") == 0)
        & text.rlike(_RESPONSE_START_PATTERN)
        & ~text.rlike(_SECOND_RESPONSE_PATTERN)
    )
    return (
        _path_matches(_SINGLE_RESPONSE_PATH_PATTERN)
        | is_malformed
        | is_single_json_object(text)
    )


def _path_matches(pattern: str) -> Column:
    return F.col("file").rlike(pattern)
