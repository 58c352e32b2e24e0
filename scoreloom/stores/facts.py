"""The fact table, partitioned by scoring week and bucketed by match ID."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.league import League
from scoreloom.operators.facts import (
    FACT_KEY,
    PLAYER_WEEK_KEY,
    match_totals,
    weekly_scores,
)
from scoreloom.operators.ranges import IdSet
from scoreloom.sources import schemas
from scoreloom.sources.buckets import allow_subset_key_joins
from scoreloom.sources.schemas import (
    MATCH_ID_COLUMNS,
    STATS,
    TABLE_SCHEMAS,
    UPLOAD_LINE_SCHEMA,
    UPLOAD_ORDER,
)
from scoreloom.sources.workspace import materialize
from scoreloom.stores.table import (
    Layout,
    StoredTable,
    bucket_of,
    partition_by_range,
    partition_by_week_and_hash,
)

_SCHEMA = (
    "player_id bigint, match_id bigint, game int, hero string, tag string, team_id bigint, "
    "team_name string, abbrev string, name string, eliminations double, damage double, "
    "healing double, deaths double, points double"
)
_CHANGE_TOLERANCE = 1e-6


class FactStore:
    """A fact table that is updated incrementally from new downloads and calendar corrections.

    The cost of an update scales with the affected matches. Their IDs are pushed down to the scans of
    the league's tables, which skips most of a ``DownloadArchive`` or any table sorted by match ID,
    and only the affected buckets of the affected weeks are rewritten.

    Corrections are stored alongside the facts and override the league's calendar from then on. Any
    other calendar change requires a full rebuild.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = StoredTable(
            spark, path, _SCHEMA, partition_by_week_and_hash("match_id")
        )
        corrections_schema = f"{TABLE_SCHEMAS['match_calendar']}, {UPLOAD_LINE_SCHEMA}"
        self._corrections = StoredTable(
            spark, f"{path}/calendar", corrections_schema, partition_by_range("id")
        )

    def rebuild(self, league: League) -> None:
        """Overwrite the table with the full season's facts, sizing buckets for the largest week."""
        league = self._corrected(league)
        weekly_counts = league.calendar_weeks.groupBy("tag").count()
        (max_weekly_matches,) = weekly_counts.agg(F.zeroifnull(F.max("count"))).first()
        layout = Layout.configured(self._spark, max_weekly_matches)
        with allow_subset_key_joins(self._spark):
            self._table.overwrite(
                league.facts_by_match(layout.buckets), layout, gathered=True
            )

    def refresh(self, league: League, batch: League) -> DataFrame:
        """Rescore the matches that have downloads in ``batch``, regardless of their timestamps.

        ``league`` must contain all downloads for those matches, including the new ones. Returns a
        summary per tag: row counts before and after, rows inserted, deleted and updated, and the
        resulting points. Unaffected partitions are read only if that summary is evaluated.
        """
        detail_match_ids, map_match_ids = (
            batch.table(name).select(MATCH_ID_COLUMNS[name])
            for name in schemas.DOCUMENT_FEEDS
        )
        return self.refresh_matches(
            league, detail_match_ids.union(map_match_ids).toDF("match_id")
        )

    def refresh_matches(self, league: League, matches: DataFrame) -> DataFrame:
        """Rescore each ``match_id`` as in :meth:`refresh`, deleting matches that no longer qualify."""
        match_ids = IdSet.of(matches)
        league = _filter_league_by_matches(self._corrected(league), match_ids)
        partitions = self._table.partitions_of(league.calendar_weeks)
        before = match_ids.select(self._table.read(partitions), "match_id")
        self._rescore(league, match_ids, partitions)
        after = match_ids.select(self._table.read(partitions), "match_id")
        return _summarize_by_week(
            self.read(), materialize(_count_changes(before, after))
        )

    def correct_calendar(self, league: League, calendar_lines: DataFrame) -> None:
        """Move each match to the week in its latest valid calendar line. Uploads may arrive late."""
        updates = materialize(
            calendar_lines.where("valid").withColumnRenamed("match_id", "id")
        )
        partitions = self._corrections.partitions_of(updates)
        self._corrections.keep_newest(partitions, updates, ["id"], UPLOAD_ORDER)
        match_ids = IdSet.of(updates.select("id").toDF("match_id"))
        league = _filter_league_by_matches(self._corrected(league), match_ids)
        new_partitions = self._table.partitions_of(league.calendar_weeks)
        # A match's bucket is the same in every week, so scan only those buckets for its old week.
        buckets = set(map(bucket_of, new_partitions))
        candidates = [
            partition
            for partition in self._table.partitions()
            if bucket_of(partition) in buckets
        ]
        old_partitions = self._table.partitions_of(
            match_ids.select(self._table.read(candidates), "match_id")
        )
        self._rescore(league, match_ids, [*new_partitions, *old_partitions])

    def read(self) -> DataFrame:
        """Read the current facts."""
        return self._table.read()

    def exists(self) -> bool:
        """Check whether the table has been built."""
        return self._table.exists()

    def _rescore(self, league: League, match_ids: IdSet, partitions: list[str]) -> None:
        facts = league.facts_by_match(self._table.layout.buckets)
        unchanged = match_ids.exclude(self._table.read(partitions), "match_id")
        with allow_subset_key_joins(self._spark):
            self._table.amend(partitions, unchanged, facts, gathered=True)

    def _corrected(self, league: League) -> League:
        corrections = self._corrections.read().drop(*UPLOAD_ORDER)
        return league.narrowed(
            match_calendar=lambda df: df.join(corrections, "id", "left_anti").union(
                corrections
            )
        )


def compare_weekly_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare weekly player scores across two versions of the facts and classify each ``change``."""
    points_before = F.col("points_before")
    points_after = F.col("points_after")
    change_type = (
        F.when(points_before.isNull(), "added")
        .when(points_after.isNull(), "removed")
        .when(F.abs(points_after - points_before) > _CHANGE_TOLERANCE, "revised")
        .otherwise("kept")
    )
    scores = [
        weekly_scores(match_totals(facts)).withColumnRenamed("points", name)
        for facts, name in [(before, "points_before"), (after, "points_after")]
    ]
    return (
        scores[0]
        .join(scores[1], PLAYER_WEEK_KEY, "full")
        .withColumn("change", change_type)
    )


def _filter_league_by_matches(league: League, match_ids: IdSet) -> League:
    return league.narrowed(
        **{
            name: partial(match_ids.select, column=column)
            for name, column in MATCH_ID_COLUMNS.items()
        }
    )


def _count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count inserted, deleted and updated facts per tag.

    Uses a signed aggregation because grouping, unlike a join, treats null keys as equal.
    """
    sign = F.col("sign")
    signed_facts = after.withColumn("sign", F.lit(1)).unionByName(
        before.withColumn("sign", F.lit(-1))
    )
    deltas = signed_facts.groupBy(*FACT_KEY).agg(
        F.sum(sign).alias("sign"),
        F.greatest(*[F.abs(F.sum(sign * F.col(stat))) for stat in STATS]).alias(
            "shift"
        ),
    )
    return deltas.groupBy("tag").agg(
        F.count_if(sign > 0).alias("inserted"),
        F.count_if(sign < 0).alias("deleted"),
        F.count_if((sign == 0) & (F.col("shift") > _CHANGE_TOLERANCE)).alias("updated"),
    )


def _summarize_by_week(after: DataFrame, change_counts: DataFrame) -> DataFrame:
    totals = after.groupBy("tag").agg(
        F.count("*").alias("rows_after"), F.sum("points").alias("points_after")
    )
    rows_before = F.col("rows_after") - F.col("inserted") + F.col("deleted")
    count_cols = [
        rows_before.alias("rows_before"),
        "rows_after",
        "inserted",
        "deleted",
        "updated",
    ]
    return (
        totals.join(change_counts, "tag", "full")
        .fillna(0)
        .select("tag", *count_cols, "points_after")
    )
