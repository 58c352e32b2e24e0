"""Read the landing zone: raw JSON responses from the provider and manually maintained CSV sheets.

Each input is a file or directory named ``NAME.json`` or ``NAME.csv`` after its table. Directories
are read recursively with no file size limit, skipping names that start with ``_`` or ``.``. A JSON
file holds either one response per line, which Spark can split, or a single response in any layout.
Match and map documents may include ``fetch_id`` and ``fetched_at`` alongside their own fields to
distinguish repeated downloads.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.parsing import is_blank_json, is_single_json_object, parse_json
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.sources import files, schemas
from scoreloom.sources.framing import (
    MALFORMED,
    NO_PAYLOAD,
    is_single_response,
    summarise_irregular_files,
)
from scoreloom.sources.responses import has_payload
from scoreloom.sources.tables import create_empty_table, read_csv_parallel
from scoreloom.sources.workspace import materialize

INPUT_NAMES = [*schemas.FEEDS, *schemas.SHEETS]

_REJECTED_SCHEMA = "feed string, file string, text string, reason string"


class InvalidInputError(Exception):
    """Raised when an input is missing or fails validation."""


class MalformedResponsesError(InvalidInputError):
    """Raised when responses are truncated or are error messages. ``quarantine`` lists them."""

    def __init__(self, count: int, quarantine: str):
        super().__init__(f"{count} broken responses; they are listed in {quarantine}")
        self.count = count
        self.quarantine = quarantine


def get_input_path(landing_dir: str, name: str) -> str:
    """Return the input path for the named table."""
    return f"{landing_dir}/{name}.{'csv' if name in schemas.SHEETS else 'json'}"


@dataclass(frozen=True)
class _FeedAnomalies:
    """Whether a feed has malformed lines, and the texts and paths of any single-response files."""

    has_malformed_lines: bool
    whole: DataFrame | None
    whole_files: DataFrame | None


class LandingZone:
    """Reader for a landing directory. Raises ``InvalidInputError`` on init if an input is missing."""

    def __init__(
        self, spark: SparkSession, landing_dir: str, inputs: Sequence[str] = INPUT_NAMES
    ):
        self._spark = spark
        self._paths = {name: get_input_path(landing_dir, name) for name in inputs}
        if missing := [
            path for path in self._paths.values() if not files.exists(spark, path)
        ]:
            raise InvalidInputError(f"Missing inputs: {', '.join(missing)}")

    def read(self, name: str, schema: str) -> DataFrame:
        """Read an input with its stored table's schema, excluding :meth:`rejected` responses."""
        if name in schemas.SHEETS:
            return read_csv_parallel(self._spark, self._paths[name], schema)
        responses = self._responses(name)
        if name in self._irregular and self._irregular[name].has_malformed_lines:
            responses = responses.where(is_single_json_object(F.col("text")))
        if name in schemas.DOCUMENT_FEEDS:
            # Inlining a single-element array parses each text once, however many fields are used.
            return responses.select(F.inline(F.array(parse_json("text", schema))))
        feed = schemas.LIST_FEEDS[name]
        page = parse_json("text", f"{feed.envelope} array<struct<{feed.record}>>")[
            feed.envelope
        ]
        records = responses.select(F.explode(page).alias("record")).dropna()
        # The struct cast renames the provider's fields to the table's column names by position.
        return records.select(F.col("record").cast(f"struct<{schema}>")).select(
            "record.*"
        )

    def rejected(self) -> DataFrame:
        """Return the ``feed``, ``file``, ``text`` and ``reason`` of each rejected response.

        The reason is ``malformed``, or ``no_payload`` for a page with no records array or a
        document that does not identify its match or map.
        """
        validated_dfs = [
            _with_rejection_reason(self._responses(name), name)
            for name in self._irregular
        ]
        empty_df = create_empty_table(self._spark, _REJECTED_SCHEMA)
        return reduce(DataFrame.unionByName, validated_dfs, empty_df).dropna(
            subset="reason"
        )

    def fingerprint(self) -> str:
        """Return a digest of file metadata for change detection, without reading file contents."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = reader.load(
            [files.escape_glob(path) for path in self._paths.values()]
        )
        metadata_hash = F.xxhash64("path", "length", "modificationTime")
        count, digest = listing.agg(F.count("*"), F.bit_xor(metadata_hash)).first()
        return f"{count}:{digest}"

    def _responses(self, name: str) -> DataFrame:
        """Return one row per single-response file and one row per line of every other file."""
        lines = self._lines(name)
        anomalies = self._irregular.get(name)
        if anomalies is None or anomalies.whole is None:
            return lines
        return lines.join(anomalies.whole_files, "file", "left_anti").unionByName(
            anomalies.whole
        )

    @cached_property
    def _irregular(self) -> dict[str, _FeedAnomalies]:
        """Find the feeds that need special handling, in a single pass over all lines.

        Paths of candidate single-response files are collected to the driver. They are a subset of
        the files that Spark has already listed.
        """
        validated_dfs = [
            _with_rejection_reason(self._lines(name), name)
            for name in self._paths
            if name in schemas.FEEDS
        ]
        file_stats = materialize(
            summarise_irregular_files(reduce(DataFrame.union, validated_dfs))
        )
        feed_stats = file_stats.groupBy("feed").agg(
            F.sum("malformed") > 0,
            F.collect_list(F.when(F.col("may_be_whole"), F.col("file"))),
        )
        return {
            name: _FeedAnomalies(
                has_malformed_lines, *self._whole(name, paths, file_stats)
            )
            for name, has_malformed_lines, paths in feed_stats.collect()
        }

    def _whole(self, name: str, paths: list[str], file_stats: DataFrame) -> tuple:
        """Return the texts and paths of the candidate files that hold a single response."""
        if not paths:
            return None, None
        path_bytes = 64 + F.octet_length("file")
        valid_line_counts = broadcast_if_small(
            file_stats.select("file", "sound"), path_bytes
        )
        contents = self._spark.read.text(
            list(map(files.scanned, paths)), wholetext=True
        )
        texts = _select_response_texts(contents, name).withColumn(
            "text", F.ltrim("text", F.lit("\ufeff"))
        )
        single_responses = materialize(
            texts.join(valid_line_counts, "file")
            .where(is_single_response())
            .drop("sound")
        )
        return single_responses, broadcast_if_small(
            single_responses.select("file"), path_bytes
        )

    def _lines(self, name: str) -> DataFrame:
        path = files.escape_glob(self._paths[name])
        return _select_response_texts(
            self._spark.read.text(path, recursiveFileLookup=True), name
        )


def _select_response_texts(raw_df: DataFrame, feed: str) -> DataFrame:
    non_blank_df = raw_df.where(~is_blank_json(F.col("value")))
    return non_blank_df.select(F.lit(feed), "_metadata.file_path", "value").toDF(
        "feed", "file", "text"
    )


def _with_rejection_reason(responses: DataFrame, feed: str) -> DataFrame:
    text = F.col("text")
    reason = F.when(~is_single_json_object(text), MALFORMED).when(
        ~has_payload(text, feed), NO_PAYLOAD
    )
    return responses.withColumn("reason", reason)
