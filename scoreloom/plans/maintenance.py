"""Table maintenance jobs: appends, compaction, upserts and backfills."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.league import League
from scoreloom.operators import audits, history, maps, owners
from scoreloom.plans.scoring import stat_readings
from scoreloom.sources import responses, schemas
from scoreloom.sources.tables import append_table, save_table
from scoreloom.sources.workspace import new_scratch_path
from scoreloom.stores.lines import LineStore
from scoreloom.stores.rosters import RosterStore, with_change_type
from scoreloom.stores.season import SeasonStore
from scoreloom.stores.warehouse import Warehouse


def union_stat_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the season's readings, then append a new batch whose schema adds ``fetch_id``."""
    output = output or new_scratch_path(spark, "readings")
    existing_df = save_table(stat_readings(spark, data_dir), output)
    batch_df = maps.explode_readings(
        League.from_tables(spark, data_dir).map_responses, "fetch_id"
    )
    return append_table(batch_df, output).select(*existing_df.columns, "fetch_id")


def compact_map_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest document for each map and return its fetch and change counts."""
    deliveries = League.from_tables(spark, data_dir).map_deliveries(
        schemas.TABLE_SCHEMAS["map_stats"]
    )
    compacted_df = save_table(
        maps.as_map_stats(maps.current_documents(deliveries)), output
    )
    latest_df = maps.map_deliveries(compacted_df).drop("teams")
    return latest_df.join(audits.delivery_history(deliveries), maps.MAP_KEY)


def upsert_season_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the season stats store and upsert the newly downloaded records."""
    league = League.from_tables(spark, data_dir)
    store = SeasonStore(spark, output or new_scratch_path(spark, "season"))
    store.start(league.table("season_stats"))
    store.upsert(responses.parse_season_records(league.table("feed_responses")))
    return store.read()


def upsert_map_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the stat line store and upsert new and corrected maps, replacing each in full."""
    league = League.from_tables(spark, data_dir)
    store = LineStore(spark, output or new_scratch_path(spark, "lines"))
    store.start(league.map_deliveries())
    store.merge(league.map_responses)
    return store.read()


def merge_roster_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the roster store and apply the uploaded signings, trades and releases."""
    league = League.from_tables(spark, data_dir)
    store = RosterStore(spark, output or new_scratch_path(spark, "rosters"))
    store.start(league.table("rosters"))
    previous_rosters = store.read()
    store.apply(league.roster_moves)
    return with_change_type(store.read(), previous_rosters)


def backfill_calendar_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the facts, apply the uploaded calendar corrections, and return the restated scores."""
    league = League.from_tables(spark, data_dir)
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"), league)
    warehouse.start()
    return warehouse.apply_uploads(league.table("sheet_uploads"))


def refresh_facts_from_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the facts and archive the downloads, then rescore matches that have new responses."""
    league = League.from_tables(spark, data_dir)
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"), league)
    warehouse.start()
    warehouse.apply_responses(league.table("feed_responses"))
    return warehouse.facts.read()


def refresh_facts_from_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the facts, then apply transfers, name changes and new entries from the list feeds."""
    league = League.from_tables(spark, data_dir)
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"), league)
    warehouse.start()
    warehouse.apply_lists(league.table("feed_responses"))
    return warehouse.facts.read()


def replay_season_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a snapshot of the player season table for each Monday, using data fetched by then."""
    league = League.from_tables(spark, data_dir)
    downloads = league.source("map_stats", schemas.MAP_READINGS_SCHEMA), league.table(
        "match_details"
    )
    return save_table(
        history.build_season_history(*downloads, league.fixtures, league.directory),
        output,
    )


def roster_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each player's ownership periods with their start and end times."""
    moves = League.from_tables(spark, data_dir).roster_moves
    return save_table(owners.build_ownership_periods(moves), output)
