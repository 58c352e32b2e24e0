"""Hashed character n-grams of words, and their counts over a corpus."""

from collections.abc import Callable, Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from scoreloom.llm.pieces import DictionaryEncodedPieces
from scoreloom.llm.tasks import readable, broadcast_with_code, iter_text_slices

BUCKET_BITS = 22
NUM_BUCKETS = 1 << BUCKET_BITS
# Sentinel n-gram order that selects whole words of any length.
WHOLE_WORD = 0

# 2 ** 64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

NgramOrders = Collection[int]


def ngram_bucket(ngram: str) -> int:
    """Return the hash bucket of a single n-gram."""
    state = 0
    for character in ngram:
        state = (state + ord(character)) * _HASH_MULTIPLIER % 2**64
    return state >> (64 - BUCKET_BITS)


def hash_char_ngrams(
    phrases: list[str], orders: NgramOrders
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the phrase index and hash bucket of every n-gram.

    A phrase consists of words separated by single spaces. An n-gram never crosses words, but may
    include the space on either side of its word.
    """
    joined = "".join([" ", *(f"{phrase} " for phrase in phrases if phrase)])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, phrases), int, len(phrases))
    phrase_ids = np.append(
        -1, np.repeat(np.arange(len(phrases)), lengths + (lengths > 0))
    )
    if WHOLE_WORD in orders:
        hashes = np.fromiter(map(xxh32_intdigest, joined.encode().split()), np.int64)
        yield phrase_ids[code_points == ord(" ")][1:], hashes % NUM_BUCKETS
    # At each order, entry i describes the n-gram that ends with character i.
    states = code_points * np.uint64(_HASH_MULTIPLIER)
    is_valid = phrase_ids >= 0
    for order in range(1, max(orders) + 1):
        if order > 1:
            states[1:] = (states[:-1] + code_points[1:]) * np.uint64(_HASH_MULTIPLIER)
        if order > 2:
            is_valid[1:] = is_valid[:-1] & (code_points[:-1] != ord(" "))
        if order in orders:
            yield phrase_ids[is_valid], (
                states[is_valid] >> np.uint64(64 - BUCKET_BITS)
            ).view(np.int64)


def count_ngrams(
    docs: DataFrame,
    read: Callable[[pa.Array], DictionaryEncodedPieces],
    orders: NgramOrders,
) -> np.ndarray:
    """Count n-grams per hash bucket over all texts, using ``read`` to split them into phrases.

    Each task pre-aggregates to one count per bucket, so the shuffle and result have no hot keys.
    """
    count_partition = partial(
        _count_partition_ngrams,
        read=broadcast_with_code(docs.sparkSession, read),
        orders=orders,
    )
    totals = (
        docs.select(readable("text").alias("text"))
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(NUM_BUCKETS, np.float32)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], read: Broadcast, orders: NgramOrders
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for batch in batches:
        for phrases in map(read.value, iter_text_slices(batch["text"])):
            occurrences = np.bincount(phrases.index, minlength=len(phrases.distinct))
            for phrase_ids, buckets in hash_char_ngrams(phrases.distinct, orders):
                np.add.at(counts, buckets, occurrences[phrase_ids])
    used_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": used_buckets, "n": counts[used_buckets]})
