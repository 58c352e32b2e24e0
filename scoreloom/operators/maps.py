"""Select the latest map documents and flatten them into stat readings and scored lines.

A document is many times larger as a row than on disk, so the latest ones are selected by fetch
metadata alone and each is scored in the task that reads it. Neither step sorts or shuffles documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.lists import mean_or_zero, merge_by_key
from scoreloom.functions.scoring import STANDARD_WEIGHTS, Weights, stat_line_points
from scoreloom.operators.selection import get_latest_without_shuffle
from scoreloom.sources.schemas import FETCH_ORDER, STATS

MAP_KEY = ["match_id", "game"]
LINE_KEY = [*MAP_KEY, "player_id", "hero"]
_PROVIDER_KEY = ["esports_match_id", "game_number"]


def map_deliveries(map_stats: DataFrame) -> DataFrame:
    """Rename the provider's key columns to ``MAP_KEY`` and drop downloads with a null key."""
    renamed = map_stats.withColumnsRenamed(dict(zip(_PROVIDER_KEY, MAP_KEY)))
    return renamed.where(F.col("match_id").isNotNull() & F.col("game").isNotNull())


def as_map_stats(documents: DataFrame) -> DataFrame:
    """Restore the provider's column names so the documents can be used as ``map_stats``."""
    return documents.withColumnsRenamed(dict(zip(MAP_KEY, _PROVIDER_KEY)))


def current_documents(
    downloads: DataFrame, map_keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest download of each map, optionally restricted to ``map_keys``.

    Older downloads are never used, even if the latest one is empty.
    """
    return get_latest_without_shuffle([downloads], MAP_KEY, FETCH_ORDER, map_keys)


def join_on_map_key(df: DataFrame, maps: DataFrame) -> DataFrame:
    """Join to a table keyed by map, using a shuffle hash join to avoid a sort."""
    return df.join(maps.hint("shuffle_hash"), MAP_KEY)


def sides(documents: DataFrame) -> DataFrame:
    """Return one row per document and ``side`` index, with its ``players`` array."""
    return documents.select(
        *MAP_KEY, F.posexplode("teams.players").alias("side", "players")
    )


def lineups(documents: DataFrame) -> DataFrame:
    """Return the distinct non-null (``match_id``, ``player_id``) pairs in the documents."""
    player_ids = _flatten_players()["esports_player_id"].alias("ids")
    by_match = documents.select("match_id", player_ids).repartition("match_id")
    return (
        by_match.select("match_id", F.explode("ids").alias("player_id"))
        .dropna()
        .distinct()
    )


def explode_readings(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode documents to one row per stat entry, with ``extra_cols`` as the leading columns."""
    keys = [*extra_cols, *MAP_KEY]
    player_id = F.col("player.esports_player_id").alias("player_id")
    hero = F.col("pick.name").alias("hero")
    return (
        documents.select(*keys, F.explode("teams").alias("side"))
        .select(*keys, F.explode("side.players").alias("player"))
        .select(*keys, player_id, F.explode("player.heroes").alias("pick"))
        .select(*keys, "player_id", hero, F.explode("pick.stats").alias("entry"))
        .where(F.col("entry").isNotNull())
        .select(
            *keys, "player_id", "hero", F.col("entry.name").alias("stat"), "entry.value"
        )
    )


def explode_picks(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document, player and hero with a usable reading, with all its ``stats``."""
    keys = [*extra_cols, *MAP_KEY]
    players = F.inline(_merge_duplicate_players(F.col("players"))).alias(
        "player_id", "heroes"
    )
    return (
        documents.select(*keys, _flatten_players().alias("players"))
        .select(*keys, players)
        .select(
            *keys,
            "player_id",
            F.inline(_merge_duplicate_heroes(F.col("heroes"))).alias("hero", "stats")
        )
        .where(_is_usable_pick(F.col("player_id"), F.col("hero"), F.col("stats")))
    )


def is_usable(reading: Column) -> Column:
    """Check whether an entry in a pick's ``stats`` has a non-null name and value."""
    return reading["name"].isNotNull() & reading["value"].isNotNull()


def has_usable_reading() -> Column:
    """Check whether a document has any usable reading, short-circuiting on the first."""

    def hero_has_stats(hero: Column) -> Column:
        return hero["name"].isNotNull() & F.exists(hero["stats"], is_usable)

    def player_has_stats(player: Column) -> Column:
        return player["esports_player_id"].isNotNull() & F.exists(
            player["heroes"], hero_has_stats
        )

    return F.exists(
        "teams", lambda side: F.exists(side["players"], player_has_stats)
    ).eqNullSafe(True)


def build_hero_lines(
    documents: DataFrame, *extra_cols: str, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Build one scored stat line per document, player and hero.

    Repeated stats are averaged and missing stats default to 0. Documents for the same map must
    differ in at least one of ``extra_cols``.
    """
    lines = explode_picks(documents, *extra_cols).select(
        *extra_cols, *LINE_KEY, *_stat_means(F.col("stats"))
    )
    return lines.withColumn("points", stat_line_points(weights))


def hero_lines_array(weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Return a document's lines from :func:`build_hero_lines` as a single array column."""

    def build_player_lines(player: Column) -> Column:
        player_id = player["esports_player_id"]

        def build_line(hero: Column) -> Column:
            key = [player_id.alias("player_id"), hero["name"].alias("hero")]
            is_usable_pick = _is_usable_pick(player_id, hero["name"], hero["stats"])
            return F.when(is_usable_pick, F.struct(*key, *_stat_means(hero["stats"])))

        return F.transform(_merge_duplicate_heroes(player["heroes"]), build_line)

    lines_by_player = F.transform(
        _merge_duplicate_players(_flatten_players()), build_player_lines
    )
    lines = F.array_compact(F.flatten(F.array_compact(lines_by_player)))
    return F.transform(
        lines, lambda line: line.withField("points", stat_line_points(weights, line))
    )


def sum_map_scores(lines: DataFrame) -> DataFrame:
    """Sum points across heroes for each map and player."""
    return lines.groupBy(*MAP_KEY, "player_id").agg(F.sum("points").alias("points"))


def _flatten_players() -> Column:
    return F.flatten(F.array_compact("teams.players"))


def _merge_duplicate_players(players: Column) -> Column:
    return merge_by_key(players, "esports_player_id", "heroes")


def _merge_duplicate_heroes(heroes: Column) -> Column:
    return merge_by_key(heroes, "name", "stats")


def _is_usable_pick(player_id: Column, hero: Column, stats: Column) -> Column:
    return player_id.isNotNull() & hero.isNotNull() & F.exists(stats, is_usable)


def _stat_means(stats: Column) -> list[Column]:
    """Return each scoring stat's mean, or 0 if missing. Non-repeated stats use a direct lookup."""

    def mean(stat: str) -> Column:
        names = stats["name"]
        is_repeated = F.size(names) - F.size(F.array_remove(names, stat)) > 1
        readings = F.filter(
            stats, lambda reading: is_usable(reading) & (reading["name"] == stat)
        )
        single_value = F.get(stats, F.array_position(names, stat).cast("int") - 1)[
            "value"
        ]
        # Adding 0.0 normalizes negative zero, consistent with summation.
        return F.when(is_repeated, mean_or_zero(readings["value"])).otherwise(
            F.zeroifnull(single_value) + 0.0
        )

    return [mean(stat).alias(stat) for stat in STATS]
