"""Detect benchmark contamination in a corpus, using an Aho-Corasick automaton over the test items.

Corpus and benchmark are normalised the same way: A to Z are lowercased, and non-alphanumeric ASCII
characters are word separators. A *window* is a run of consecutive words in an item. The automaton
operates on word ids, so it has one state per word of a window rather than one per byte.
"""

import math
import string
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.corpus import with_row_key, row_key
from scoreloom.llm.pieces import (
    binary_array,
    sizes_to_offsets,
    to_utf8_buffer,
    split_into_words,
)
from scoreloom.llm.tasks import ColumnFunction, readable, make_text_udf
from scoreloom.llm.word_automaton import STATE_BYTES, WordAutomaton
from scoreloom.sources.workspace import materialize_with_metrics

WINDOW_WORDS = 10
# Per-worker memory budget for the automaton. Fits 2.6 million words, about 15 MB of test items.
AUTOMATON_BYTES = 325 << 20

# Long items are split into overlapping passages of this many windows.
_PASSAGE_WINDOWS = 1000
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTE_TABLE = bytes(
    value if value > 0x7F or chr(value).isalnum() else ord(" ") for value in range(256)
)
_NORMALISATION_TABLE = np.frombuffer(_WORD_BYTE_TABLE.lower(), np.uint8)

_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({name: pa.int64() for name in _SPAN_FIELDS})),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans``, ``item_ids`` and ``n_hit`` for each input row.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and an answer. A
    field shorter than ``window_words`` is a single window; a null or wordless field has none.
    ``spans`` are the runs of words covered by matching windows, as zero-based, end-exclusive
    offsets in both words and code points of the original text. ``n_hit`` is their total word count.
    ``item_ids`` are sorted as strings; an item with a null id is matched but not listed.

    A null text has no words. Duplicate rows are preserved, and other columns are ignored. The
    corpus is scanned once, without a shuffle. The benchmark's size is checked before broadcasting:
    if its automaton would exceed ``automaton_bytes``, it is split into parts and the corpus is
    scanned once per part, with the same result.
    """
    scanners = list(_build_scanners(benchmark, fields, window_words, automaton_bytes))
    if len(scanners) == 1:
        results = docs.select("doc_id", scanners[0]("text").alias("found")).select(
            "doc_id", "found.*"
        )
    else:
        results = _merge_scan_results(_scan_in_parts(docs, scanners), len(scanners))
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return results.withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, keeping all columns."""
    scanners = list(_build_scanners(benchmark, fields, window_words, automaton_bytes))
    if len(scanners) == 1:
        return docs.where(F.size(scanners[0]("text").spans) == 0)
    contaminated_keys = (
        _scan_in_parts(docs, scanners)
        .where(F.size("spans") > 0)
        .select("key")
        .distinct()
    )
    return with_row_key(docs).join(contaminated_keys, "key", "anti").select("row.*")


class WindowScanner:
    """Scans Arrow arrays of texts for the windows of a table's normalised ``passage`` column.

    Only that table is broadcast. Each worker builds the automaton lazily.
    """

    def __init__(self, passages: pa.Table, window_words: int):
        self._passages = passages
        self._window_words = window_words

    def __call__(self, texts: pa.Array) -> pa.Array:
        index, (content, byte_offsets) = self._index, to_utf8_buffer(texts)
        normalised = _NORMALISATION_TABLE.take(content)
        words = split_into_words(binary_array(normalised, byte_offsets))
        word_offsets = words.offsets.to_numpy()
        # Insert an out-of-vocabulary id after each text so that matches cannot span texts.
        ids = np.insert(index.word_ids(words.values), word_offsets[1:], 0)
        id_offsets = word_offsets + np.arange(len(word_offsets))
        starts, ends, states = index.automaton.matches(ids)

        results = [(count, [], []) for count in np.diff(word_offsets).tolist()]
        hit_offsets = np.searchsorted(ends, id_offsets)
        for row in np.flatnonzero(np.diff(hit_offsets)).tolist():
            hit_slice, text_slice = (
                slice(*offsets[row : row + 2])
                for offsets in (hit_offsets, byte_offsets)
            )
            ranges = (
                starts[hit_slice] - id_offsets[row],
                ends[hit_slice] - id_offsets[row],
            )
            spans = _merge_hit_spans(
                content[text_slice], normalised[text_slice], *ranges
            )
            results[row] = results[row][0], spans, index.item_ids(states[hit_slice])
        return pa.array(results, _SCAN_RESULT_TYPE)

    @cached_property
    def _index(self) -> "_WindowIndex":
        return _WindowIndex(self._passages, self._window_words)


class _WindowIndex:
    """The passages' vocabulary, the automaton of their windows, and a window-to-item mapping."""

    def __init__(self, passages: pa.Table, window_words: int):
        words = split_into_words(passages["passage"].combine_chunks())
        self._vocabulary = words.values.unique()
        self._items = passages["item_id"].combine_chunks()
        word_offsets = words.offsets.to_numpy()
        window_sizes = np.minimum(np.diff(word_offsets), window_words)
        window_counts = np.diff(word_offsets) - window_sizes + 1
        passage_ids = np.repeat(np.arange(len(passages), dtype=np.int32), window_counts)
        starts = _concat_ranges(word_offsets[:-1], window_counts)
        self.automaton = WordAutomaton(
            self.word_ids(words.values), starts, window_sizes[passage_ids]
        )
        order = np.argsort(self.automaton.final_states)
        self._states = self.automaton.final_states[order]
        self._owners = passage_ids[order]

    def word_ids(self, words: pa.Array) -> np.ndarray:
        """Return the id of each word, or 0 if it is out of vocabulary."""
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1

    def item_ids(self, states: np.ndarray) -> list[str]:
        """Return the sorted ids of the items that have a window ending in one of ``states``."""
        states = np.unique(states).astype(self._states.dtype)
        starts, ends = (
            np.searchsorted(self._states, states, side) for side in ("left", "right")
        )
        passage_ids = np.unique(self._owners[_concat_ranges(starts, ends - starts)])
        return sorted(self._items.take(passage_ids).drop_null().unique().to_pylist())


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - sizes_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def _merge_hit_spans(
    text: np.ndarray,
    normalised: np.ndarray,
    first_words: np.ndarray,
    end_words: np.ndarray,
) -> list[tuple]:
    """Merge matched word ranges and add their code point offsets in the original text."""
    end_counts = np.bincount(end_words)
    starts, ends = _find_run_bounds(
        np.cumsum(np.bincount(first_words, minlength=len(end_counts)) - end_counts) > 0
    )
    word_starts, word_ends = _find_run_bounds(normalised != ord(" "))
    char_starts = np.flatnonzero(text & 0xC0 != 0x80)
    offsets = np.searchsorted(char_starts, [word_starts[starts], word_ends[ends - 1]])
    return list(zip(starts.tolist(), ends.tolist(), *offsets.tolist()))


def _find_run_bounds(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _build_scanners(
    benchmark: DataFrame, fields: Sequence[str], window_words: int, automaton_bytes: int
) -> Iterator[ColumnFunction]:
    """Split the benchmark into parts by estimated automaton size, and yield a UDF for each."""
    passages, metrics = materialize_with_metrics(
        _passages(benchmark, fields, window_words), states=F.sum("states")
    )
    num_parts = math.ceil((metrics["states"] or 1) * STATE_BYTES / automaton_bytes)
    part_id = F.pmod(F.xxhash64("passage", "item_id"), F.lit(num_parts))
    for part in range(num_parts):
        scanner = WindowScanner(passages.where(part_id == part).toArrow(), window_words)
        yield make_text_udf(benchmark.sparkSession, scanner, _SCAN_RESULT_TYPE)


def _passages(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return each ``item_id`` and normalised ``passage``, with an upper bound on its ``states``."""
    lowercased = F.translate("field", string.ascii_uppercase, string.ascii_lowercase)
    window_size = F.least(F.size("words"), F.lit(window_words))
    num_windows = F.size("words") - window_size + 1
    starts = F.sequence(F.lit(1), num_windows, F.lit(_PASSAGE_WINDOWS))
    return (
        benchmark.select(
            F.col("item_id").cast("string"),
            F.explode(F.array(*map(readable, fields))).alias("field"),
        )
        .select(
            "item_id",
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .where(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .withColumn(
            "words",
            F.slice("words", F.col("start"), _PASSAGE_WINDOWS + window_words - 1),
        )
        .select(
            "item_id",
            F.array_join("words", " "),
            num_windows.cast("long") * window_size,
        )
        .toDF("item_id", "passage", "states")
        .distinct()
    )


def _scan_in_parts(docs: DataFrame, scanners: list[ColumnFunction]) -> DataFrame:
    results = [
        docs.select(row_key().alias("key"), scan("text").alias("found"))
        for scan in scanners
    ]
    return reduce(DataFrame.union, results).select("key", "found.*")


def _merge_scan_results(results: DataFrame, num_parts: int) -> DataFrame:
    def union_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
            name
        )

    def merge_span(spans: Column, span: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        extended = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        extended = extended.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(spans, 1, F.size(spans) - 1), extended)
        return F.when(span.first_word <= last.end_word, merged).otherwise(
            F.array_append(spans, span)
        )

    return (
        results.groupBy("key", "n_words")
        .agg(
            union_arrays("spans"),
            union_arrays("item_ids"),
            F.count("*").alias("findings"),
        )
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(num_parts), "findings", F.lit(num_parts))),
        )
        .select(
            "key.doc_id",
            "n_words",
            F.aggregate("spans", F.array().cast(_SPANS_TYPE), merge_span).alias(
                "spans"
            ),
            "item_ids",
        )
    )
