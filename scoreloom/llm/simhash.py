"""Near-duplicate detection using SimHash fingerprints and a self-join of their binary trie.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. The search is
exact and is partitioned using the pigeonhole principle: two fingerprints within Hamming distance
``d`` match on at least one of ``d + 1`` bit blocks, so both land in the subtrie for that block value.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scoreloom.llm.corpus import with_row_key, row_key
from scoreloom.llm.hamming_trie import find_close_pairs, label_components
from scoreloom.llm.tasks import ship_library, make_text_udf
from scoreloom.operators.components import connected_components
from scoreloom.operators.joins import KeyBloomFilter, skew_join
from scoreloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Subtries with more fingerprints than this are split further before being assigned to a task.
SUBTRIE_SIZE = 100_000

_SHINGLE_BATCH_SIZE = 1 << 15
_SUBTRIE_KEY_COLUMNS = ["mask", "shared"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest ``doc_id`` in the connected component. Texts without words, including null, have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. ``component_id`` is
    null only if every ID in the component is null. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return skew_join(members, component_ids, "component").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept (nulls last), and identical rows are deduplicated.
    Only rows that may have duplicates are shuffled; a Bloom filter lets the rest skip the shuffle.
    """
    members = _find_duplicate_group_members(docs, shingle_words, max_distance)
    bloom_filter = KeyBloomFilter(members, "key")
    duplicates = members.where(F.col("key") != F.col("original"))
    # The deduplication and join share one shuffle only if the key is not cast between them.
    keyed_df = with_row_key(docs).withColumn(
        "key", F.col("key").cast(duplicates.schema["key"].dataType)
    )
    deduped_df = (
        bloom_filter.possible(keyed_df)
        .dropDuplicates(["key"])
        .join(duplicates, "key", "anti")
    )
    return bloom_filter.ruled_out(keyed_df).union(deduped_df).select("row.*")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each near-duplicate's ``key`` and ``original``, the smallest key in its group."""
    return _find_duplicate_group_members(docs, shingle_words, max_distance).where(
        F.col("key") != F.col("original")
    )


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the unsigned SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts,
    and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = len(words) - width + 1
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    subtrie_size: int = SUBTRIE_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all close pairs.

    Each task reduces the pairs it finds to one edge per fingerprint, so a dense cluster of
    near-duplicates produces no more rows than it has members.
    """
    if not 0 <= max_distance < 64 or subtrie_size < 2**max_distance:
        raise ValueError(
            "Need 0 <= max_distance < 64 and subtrie_size >= 2 ** max_distance."
        )
    ship_library(fingerprints.sparkSession)
    distinct_df = materialize(fingerprints.select("fingerprint").distinct())
    return (
        _partition_into_subtries(distinct_df, max_distance + 1, subtrie_size)
        .repartition(*_SUBTRIE_KEY_COLUMNS)
        .sortWithinPartitions(
            *_SUBTRIE_KEY_COLUMNS, F.col("fingerprint") < 0, "fingerprint"
        )
        .mapInArrow(
            partial(_join_subtries, budget=max_distance), "one long, other long"
        )
    )


def _find_duplicate_group_members(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``key`` in a multi-row group, with the group's smallest key as ``original``."""
    with eager_shuffle_cleanup(docs.sparkSession):
        members = _assign_components(docs, shingle_words, max_distance)
        groups = members.groupBy("component").agg(
            F.min("key").alias("original"), F.count("*").alias("rows")
        )
        duplicate_members = skew_join(
            members, groups.where(F.col("rows") > 1), "component"
        )
        return materialize(duplicate_members.select("key", "original").distinct())


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component`` (a representative fingerprint)."""
    compute = partial(_compute_fingerprints, width=shingle_words)
    simhash_udf = make_text_udf(docs.sparkSession, compute, pa.int64())
    fingerprints = materialize(
        docs.select(row_key().alias("key"), simhash_udf("text").alias("fingerprint"))
    )
    components = connected_components(
        materialize(build_fingerprint_edges(fingerprints, max_distance))
    )
    components = materialize(components.withColumnRenamed("node", "fingerprint"))
    return skew_join(fingerprints, components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    unsigned = [
        compute_fingerprint(text, width)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(np.array(unsigned, np.uint64).view(np.int64))


def _partition_into_subtries(
    distinct_df: DataFrame, num_blocks: int, limit: int
) -> DataFrame:
    """Assign fingerprints to subtries, keyed by a bit ``mask`` and the ``shared`` masked value.

    Members of an oversized subtrie differ only outside its mask, so the pigeonhole principle is
    applied again to those bits. This terminates because fewer free bits allow fewer members.
    """
    completed_dfs, masks = [], {0}
    df = distinct_df.withColumn("mask", F.lit(0).cast("long"))
    while True:
        child_masks = {mask: _extend_mask(mask, num_blocks) for mask in masks}
        mask_lookup = F.map_from_arrays(
            F.lit(list(child_masks)), F.lit(list(child_masks.values()))
        )
        df = df.select(
            "fingerprint",
            F.explode(mask_lookup.cast("map<long,array<long>>")[F.col("mask")]).alias(
                "mask"
            ),
        ).withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        if completed_dfs:
            df = df.distinct()
        oversized_df, metrics = materialize_with_metrics(
            df.groupBy(*_SUBTRIE_KEY_COLUMNS).count().where(F.col("count") > limit),
            masks=F.collect_set("mask"),
        )
        if not (masks := set(metrics["masks"])):
            return reduce(DataFrame.unionByName, completed_dfs, df)
        flagged_df = materialize(df.join(oversized_df, _SUBTRIE_KEY_COLUMNS, "left"))
        completed_dfs.append(flagged_df.where(F.col("count").isNull()).drop("count"))
        df = flagged_df.where(F.col("count").isNotNull())


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the free bits into disjoint blocks and return the signed mask extended by each."""
    bit_values = [1 << bit for bit in range(63)] + [-(1 << 63)]
    free_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(free_bits[block::num_blocks]) for block in range(num_blocks)]


def _join_subtries(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                pending,
                [
                    batch[name].to_numpy()
                    for name in [*_SUBTRIE_KEY_COLUMNS, "fingerprint"]
                ],
            ]
        )
        # Buffer the last subtrie because it may continue in the next batch.
        complete, pending = np.hsplit(rows, [_subtrie_bounds(rows)[-2]])
        if complete.size:
            yield _build_edge_batch(complete, budget)
    if pending.size:
        yield _build_edge_batch(pending, budget)


def _subtrie_bounds(rows: np.ndarray) -> np.ndarray:
    key_changed = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))


def _build_edge_batch(rows: np.ndarray, budget: int) -> pa.RecordBatch:
    fingerprints = np.ascontiguousarray(rows[2])
    pairs = find_close_pairs(
        fingerprints.view(np.uint64), _subtrie_bounds(rows), budget
    )
    roots = fingerprints[label_components(len(fingerprints), pairs)]
    return pa.record_batch(
        {
            "one": roots[roots != fingerprints],
            "other": fingerprints[roots != fingerprints],
        }
    )
