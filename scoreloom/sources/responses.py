"""Validate raw feed responses and parse the valid ones into typed rows.

The input has one row per delivery: ``fetch_id``, ``fetched_at``, ``feed``, ``http_status`` and
the JSON ``body``. Rows with the same ``fetch_id`` are duplicates and are counted once.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.matches import has_pending, epoch_millis_to_utc
from scoreloom.functions.parsing import (
    STRING_MARKER,
    is_blank_json,
    is_single_json_object,
    json_type,
    mark_strings,
    parse_json,
)
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.sources.schemas import DOCUMENT_FEEDS, FEEDS, LIST_FEEDS

OK = "ok"
_HTTP_OK = 200


def with_validation_result(responses: DataFrame) -> DataFrame:
    """Add the validation result (``verdict``) and, for ``ok`` responses, the ``records`` count.

    The transformation is stateless, so it works on both batch and streaming DataFrames.
    """
    body = F.col("body")
    validation_result = (
        F.when(~F.col("feed").isin(FEEDS), "unknown_feed")
        .when(~F.col("http_status").eqNullSafe(_HTTP_OK), "failed")
        .when(is_blank_json(body), "empty")
        .when(~is_single_json_object(body), "malformed")
        .when(F.col("found").isNull(), "no_payload")
        .otherwise(OK)
    )
    return (
        responses.withColumn(
            "found", F.array_size(_extract_payload(partial(page_entries, body), body))
        )
        .withColumn("verdict", validation_result)
        .withColumn("records", F.when(F.col("verdict") == OK, F.col("found")))
        .drop("found")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate and deduplicate responses. Only rejected ones keep their body, to reduce shuffle."""
    rejected_body = F.when(F.col("verdict") != OK, F.col("body"))
    return (
        with_validation_result(responses).withColumn("body", rejected_body).distinct()
    )


def parse_season_records(responses: DataFrame) -> DataFrame:
    """Parse valid season responses into one row per player record."""
    records = parse_list_records(responses, "season_stats")
    return records.withColumnsRenamed({"playerId": "player_id", "teamId": "team_id"})


def parse_match_records(responses: DataFrame) -> DataFrame:
    """Parse valid match-list responses into one row per match."""
    return parse_list_records(responses, "match_list").select(
        "fetch_id",
        "pos",
        F.col("id").alias("match_id"),
        F.col("startDate").alias("start_date"),
        epoch_millis_to_utc("startDate").alias("start_time"),
        F.col("competitors.name").alias("competitors"),
    )


def parse_membership_records(responses: DataFrame) -> DataFrame:
    """Parse valid player-list responses into one row per team membership."""
    memberships = parse_list_records(responses, "player_list").select(
        "*", F.posexplode("teams.team.id").alias("team_pos", "team_id")
    )
    return memberships.select(
        "fetch_id", "pos", "team_pos", F.col("id").alias("player_id"), "name", "team_id"
    )


def parse_team_records(responses: DataFrame) -> DataFrame:
    """Parse valid team-list responses into one row per team."""
    return parse_list_records(responses, "team_list").select(
        "fetch_id",
        "pos",
        F.col("competitor.id").alias("team_id"),
        F.col("competitor.name").alias("team_name"),
        F.col("competitor.abbreviatedName").alias("abbrev"),
    )


def parse_game_records(responses: DataFrame) -> DataFrame:
    """Parse valid match-detail responses into one row per game."""
    match_details = documents(responses, "match_details").withColumn(
        "has_pending", has_pending("games")
    )
    return (
        match_details.select("*", F.posexplode("games").alias("pos", "entry"))
        .where(F.col("entry").isNotNull())
        .select(
            "fetch_id",
            "pos",
            F.col("id").alias("match_id"),
            F.col("entry.number").alias("game"),
            "entry.state",
            "has_pending",
        )
    )


def documents(responses: DataFrame, feed: str, schema: str | None = None) -> DataFrame:
    """Parse valid match-detail or map responses into the nested structure of the feed's table.

    If ``schema`` is omitted, only the fields required for scoring are read.
    """
    # Filter inside a single-element array to parse each body once. A row filter would re-parse it.
    parsed = F.array(parse_json("body", schema or DOCUMENT_FEEDS[feed].record))
    valid_documents = F.filter(
        parsed, lambda document: _has_identity_fields(document, feed)
    )
    return _get_complete_responses(responses, [feed]).select(
        "fetch_id", "fetched_at", F.inline(valid_documents)
    )


def parse_list_records(responses: DataFrame, feed: str) -> DataFrame:
    """Parse a list feed into one row per record, with its position in the page as ``pos``.

    Records are parsed individually, so a malformed one cannot invalidate the whole page.
    """
    entries = F.arrays_zip(
        page_entries(F.col("body"), feed).alias("text"),
        _marked_page_entries(feed).alias("marked"),
    )
    return (
        _get_complete_responses(responses, [feed])
        .select("fetch_id", F.posexplode(entries).alias("pos", "entry"), "fetched_at")
        .where(json_type(F.col("entry.marked")) == "object")
        .withColumn("record", parse_json("entry.text", LIST_FEEDS[feed].record))
        .select("fetch_id", "pos", "fetched_at", "record.*")
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count valid records by feed, top-level field and the JSON type of the field's value."""
    marked_body = F.ltrim(mark_strings(F.col("body")), F.lit(" \t\r\n"))
    records = _get_complete_responses(responses, FEEDS).select(
        "feed",
        "fetched_at",
        F.explode(_extract_payload(_marked_page_entries, marked_body)).alias("record"),
    )

    def describe_field(entry: Column) -> Column:
        field = F.substr(entry.key, F.lit(len(STRING_MARKER) + 1))
        return F.struct(field.alias("field"), json_type(entry.value).alias("json_type"))

    fields = F.transform(
        F.map_entries(parse_json("record", "map<string, string>")), describe_field
    )
    return (
        records.where(json_type(F.col("record")) == "object")
        .select("feed", "fetched_at", F.inline(F.array_distinct(fields)))
        .groupBy("feed", "field", "json_type")
        .agg(
            F.count("*").alias("records"), F.min("fetched_at").alias("first_fetched_at")
        )
    )


def page_entries(body: Column, feed: str, key_prefix: str = "") -> Column:
    """Return a list feed page's entries as strings, or null if the page has no record array."""
    envelope_key = key_prefix + LIST_FEEDS[feed].envelope
    return parse_json(body, f"{envelope_key} array<string>")[envelope_key]


def has_payload(body: Column, feed: str) -> Column:
    """Check whether a JSON object contains its feed's record array or key fields."""
    if feed in LIST_FEEDS:
        return page_entries(body, feed).isNotNull()
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in DOCUMENT_FEEDS[feed].identity.items()
    )
    return F.exists(
        F.array(parse_json(body, schema)),
        lambda document: _has_identity_fields(document, feed),
    )


def _get_complete_responses(responses: DataFrame, feeds: list[str]) -> DataFrame:
    """Return the feeds' deduplicated, successful responses whose body is a single JSON object.

    Duplicates are detected by ``fetch_id`` first, so only their bodies need to be shuffled.
    """
    successful = responses.where(
        F.col("feed").isin(feeds) & (F.col("http_status") == _HTTP_OK)
    )
    delivery_counts = successful.groupBy("fetch_id").count()
    duplicate_ids = broadcast_if_small(
        delivery_counts.where(F.col("count") > 1).select("fetch_id")
    )
    unique, duplicates = (
        successful.join(duplicate_ids, "fetch_id", how) for how in ("anti", "semi")
    )
    return unique.union(duplicates.distinct()).where(
        is_single_json_object(F.col("body"))
    )


def _marked_page_entries(feed: str) -> Column:
    return page_entries(mark_strings(F.col("body")), feed, STRING_MARKER)


def _extract_payload(get_entries: Callable[[str], Column], document: Column) -> Column:
    """Return a list feed's entries or a document feed's ``[document]``; null if there is no payload."""
    payloads = {feed: get_entries(feed) for feed in LIST_FEEDS}
    for feed in DOCUMENT_FEEDS:
        payloads[feed] = F.when(has_payload(F.col("body"), feed), F.array(document))
    return F.coalesce(
        *[F.when(F.col("feed") == feed, payload) for feed, payload in payloads.items()]
    )


def _has_identity_fields(document: Column, feed: str) -> Column:
    return reduce(
        and_, [document[name].isNotNull() for name in DOCUMENT_FEEDS[feed].identity]
    )
