"""Strict parsing of JSON and CSV string columns."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MARKER = "s"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid.uuid4().hex
_CSV_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,]*+'


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse standard JSON. A type mismatch nulls only the affected field."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_blank_json(text: Column) -> Column:
    """Check whether the text is null or contains only JSON whitespace."""
    return text.isNull() | text.rlike(r"\A[ \t\r\n]*+\z")


def is_single_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null.

    Spark's parsers stop after the first value, so they accept trailing garbage. To detect it, the
    text is parsed as the first element of an array whose next element must be a random sentinel.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    flags = parse_json(wrapped, f"array<struct<`{_END_SENTINEL}`: boolean>>")[
        _END_SENTINEL
    ]
    ends_with_sentinel = flags.eqNullSafe(F.array(F.lit(None), F.lit(True)))
    return text.rlike(r"\A[ \t\r\n]*+\{") & ends_with_sentinel


def mark_strings(text: Column) -> Column:
    """Prefix every string in the JSON text, including keys, with ``STRING_MARKER``.

    Spark reads any JSON value as a string, which makes "1" and 1 look the same. The marker
    distinguishes them. The variant type would too, but it fails on any duplicate key in the text.
    """
    return F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+")', f'"{STRING_MARKER}$1')


def json_type(value: Column) -> Column:
    """Return the JSON type name of a value read as a string from ``mark_strings`` output."""
    first_char = F.left(value, F.lit(1))
    return (
        F.when(value.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def parse_csv_line(line: Column | str, fields: list[str]) -> list[Column]:
    """Parse the leading fields of a CSV line into named string columns. Empty fields become null.

    The CSV parser fails the task on too many fields, so extra fields are dropped first. It also
    strips a leading byte order mark, so an empty field is prepended to preserve it.
    """
    pattern = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{0,{len(fields) - 1}}}"
    schema = ", ".join(f"{field} string" for field in ["_lead", *fields])
    padded = F.concat(F.lit(","), F.regexp_extract(line, pattern, 0))
    parsed = F.from_csv(padded, schema, {"escape": '"'})
    return [parsed[field].alias(field) for field in fields]


def parse_integer(col_name: str, data_type: str) -> Column:
    """Parse an integer with an optional sign and surrounding spaces. Invalid input becomes null."""
    return F.when(
        F.col(col_name).rlike(r"\A *[+-]?[0-9]+ *\z"),
        F.trim(col_name).try_cast(data_type),
    )
