"""A season's fact table and its source downloads, updated incrementally with each batch."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.league import League
from scoreloom.sources import responses, sheets
from scoreloom.sources.schemas import DOCUMENT_FEEDS
from scoreloom.sources.workspace import materialize
from scoreloom.stores.downloads import DownloadArchive
from scoreloom.stores.facts import FactStore, compare_weekly_scores
from scoreloom.stores.lists import (
    AppearanceIndex,
    ListArchive,
    find_affected_matches,
    parse_list_batch,
)


class Warehouse:
    """A download archive and a fact table stored under one directory.

    The league's own downloads are read only during the initial load. After that, the league
    supplies the calendar, matches, players and teams, with updates from earlier batches applied.
    Each batch reads only the archive partitions that contain its matches.
    """

    def __init__(self, spark: SparkSession, base_dir: str, league: League):
        self.facts = FactStore(spark, f"{base_dir}/facts")
        self._archive = DownloadArchive(spark, f"{base_dir}/downloads")
        self._lists = ListArchive(spark, f"{base_dir}/lists")
        self._appearances = AppearanceIndex(spark, f"{base_dir}/appearances")
        self._league = league

    def start(self) -> None:
        """Rebuild the archive and the fact table from the league's existing downloads."""
        if self._appearances.exists():
            self._appearances.add(self._league)
        self._archive.start(self._league)
        self.facts.rebuild(self._archived())

    def apply(self, batch: League) -> DataFrame:
        """Ingest a batch of downloads and return the result of :meth:`FactStore.refresh`.

        This is idempotent: an interrupted or already applied batch can safely be applied again.
        """
        if self._appearances.exists():
            self._appearances.add(batch)
        return self.facts.refresh(self._archived(self._archive.add(batch)), batch)

    def apply_responses(self, raw_responses: DataFrame) -> DataFrame:
        """Ingest the valid match and map documents from raw responses."""
        parsed = {
            feed: materialize(responses.documents(raw_responses, feed))
            for feed in DOCUMENT_FEEDS
        }
        return self.apply(League(lambda name, schema: parsed[name]))

    def apply_uploads(self, uploads: DataFrame) -> DataFrame:
        """Apply the calendar corrections in uploaded sheets and return the restated scores.

        Only the archive partitions of corrected matches are read. Uploads may be late or duplicated.
        The result compares two versions of the fact table, so consume it before the next update.
        """
        corrections = materialize(sheets.parse_calendar_lines(uploads).where("valid"))
        league = self._archived(self._archive.partitions_of(corrections))
        before = self.facts.read()
        self.facts.correct_calendar(league, corrections)
        return compare_weekly_scores(before, self.facts.read())

    def apply_lists(self, raw_responses: DataFrame) -> DataFrame:
        """Ingest the match, player and team lists from raw responses, as :meth:`apply` does.

        A transfer, a rename or a newly listed player or match rescores only the affected matches.
        The first such batch scans the archive once to build the player appearance index.
        """
        if not self._appearances.exists():
            self._appearances.start(self._archived())
        batch = parse_list_batch(raw_responses)
        before = self._lists.over(self._league)
        after = self._lists.over(self._league, batch)
        affected_matches = find_affected_matches(before, after, self._appearances)
        league = self._archive.behind(
            after, self._archive.partitions_of(affected_matches)
        )
        summary = self.facts.refresh_matches(league, affected_matches)
        # Store the batch last, so that an interrupted batch is still detected as new on retry.
        self._lists.add(batch)
        return summary

    def _archived(self, partitions: list[str] | None = None) -> League:
        return self._archive.behind(self._lists.over(self._league), partitions)
