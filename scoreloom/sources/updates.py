"""Upsert a feed's valid responses into its stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.joins import broadcast_if_small
from scoreloom.operators.selection import latest
from scoreloom.sources import responses
from scoreloom.sources.schemas import FETCH_ORDER, DOCUMENT_FEEDS, TABLE_SCHEMAS
from scoreloom.sources.workspace import materialize

# The columns that sort records with the same ID from oldest to newest.
RECORD_ORDER = [*FETCH_ORDER, "pos"]

# The record ID column in each list feed's stored table.
_RECORD_ID_COLUMNS = {
    "season_stats": "player_id",
    "match_list": "id",
    "player_list": "id",
    "team_list": "competitor.id",
}


def apply_responses(
    stored: DataFrame, raw_responses: DataFrame, feed: str
) -> DataFrame:
    """Return the stored table with the responses upserted. The operation is idempotent.

    The latest record per ID replaces all rows with that ID; records with a null ID are ignored. The
    latest document per match or map is added, replacing any stored version with the same timestamp.
    """
    upsert = _upsert_documents if feed in DOCUMENT_FEEDS else _upsert_records
    return upsert(stored, raw_responses, feed).select(stored.columns)


def get_latest_records(raw_responses: DataFrame, feed: str) -> DataFrame:
    """Materialize a list feed's latest record per ``record_id``, using its table's column names."""
    parsed = responses.parse_list_records(raw_responses, feed)
    order_cols = RECORD_ORDER
    # The cast renames the provider's fields to the table's column names by position.
    record = (
        F.struct(*parsed.drop(*order_cols).columns)
        .cast(f"struct<{TABLE_SCHEMAS[feed]}>")
        .alias("record")
    )
    records = parsed.select(*order_cols, record).select(*order_cols, "record.*")
    keyed_records = _with_record_id(records, feed).dropna(subset="record_id")
    return materialize(latest(keyed_records, ["record_id"], order_cols))


def overridden(stored: DataFrame, newest: DataFrame, feed: str) -> DataFrame:
    """Upsert the output of :func:`get_latest_records` into a list feed's table by record ID."""
    unchanged = _with_record_id(stored, feed).join(newest, "record_id", "left_anti")
    return unchanged.select(stored.columns).union(newest.select(stored.columns))


def _with_record_id(records: DataFrame, feed: str) -> DataFrame:
    return records.withColumn("record_id", F.col(_RECORD_ID_COLUMNS[feed]))


def _upsert_records(
    stored: DataFrame, raw_responses: DataFrame, feed: str
) -> DataFrame:
    return overridden(stored, get_latest_records(raw_responses, feed), feed)


def _upsert_documents(
    stored: DataFrame, raw_responses: DataFrame, feed: str
) -> DataFrame:
    key_cols = list(DOCUMENT_FEEDS[feed].identity)
    parsed = responses.documents(
        raw_responses, feed, stored.drop(*FETCH_ORDER).schema.toDDL()
    )
    latest_documents = materialize(latest(parsed, key_cols, FETCH_ORDER))
    upsert_keys = broadcast_if_small(latest_documents.select(*key_cols, "fetched_at"))
    return stored.join(upsert_keys, upsert_keys.columns, "left_anti").unionByName(
        latest_documents
    )
