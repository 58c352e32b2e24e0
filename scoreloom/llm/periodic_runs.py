"""Detect and collapse repetition caused by degenerate generation, spam and broken pages.

A *run* is a maximal periodic span of words, meaning that no adjacent word extends it.
Texts are processed within their input partition, so no shuffle is needed.
"""

import re
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.minimizers import find_periodic_runs
from scoreloom.llm.pieces import sizes_to_offsets, list_array, split_into_words
from scoreloom.llm.tasks import make_text_udf

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_COLLAPSED_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN_TYPE), "text": pa.string()}
)
_SPACED_WORD_PATTERN = re.compile(rb"\s*+\S+|\s+")


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the collapsed ``text`` for each input row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a
    ``start``, a ``length`` of at least ``min_words`` words and ``min_repeats`` periods, and its
    smallest ``period``, which has no upper limit. Runs may overlap or nest; all are returned,
    sorted by start and then period. Words after the first period of any run are removed, and the
    remaining words are joined with single spaces.

    Null or empty text yields no words, no runs and an empty string. Duplicate rows and null ids
    are preserved, and other columns are ignored.
    """
    _validate_min_repeats(min_repeats)
    collapse_fn = partial(collapse_texts, min_words=min_words, min_repeats=min_repeats)
    collapsed = make_text_udf(docs.sparkSession, collapse_fn, _COLLAPSED_TYPE)("text")
    return docs.select("doc_id", collapsed.alias("collapsed")).select(
        "doc_id", "collapsed.*"
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Remove the repeated part of each run from ``text``, keeping all rows and columns.

    Removes the same words as :func:`collapse_runs`, along with their leading whitespace. All other
    bytes are preserved, including paragraph breaks and indentation. Text without a run, including
    null or empty text, is unchanged. Duplicate rows are preserved.
    """
    _validate_min_repeats(min_repeats)
    remove_fn = partial(
        _remove_repeats_from_texts, min_words=min_words, min_repeats=min_repeats
    )
    cleaned_text = make_text_udf(docs.sparkSession, remove_fn, pa.string())("text")
    return docs.withColumn("text", F.coalesce(cleaned_text, "text"))


def collapse_texts(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    """Compute the :func:`collapse_runs` result for one batch of texts."""
    word_lists = split_into_words(texts)
    word_counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    longest_first = np.argsort(-word_counts)
    word_counts = word_counts[longest_first]
    words = word_lists.take(longest_first).flatten()
    word_offsets = sizes_to_offsets(word_counts)
    id_offsets = sizes_to_offsets(word_counts + 1)
    sentinels = -1 - np.arange(len(texts))
    word_ids = np.insert(
        words.dictionary_encode().indices.to_numpy(), word_offsets[1:], sentinels
    )

    start, end, period = find_periodic_runs(
        word_ids, id_offsets, min_words, min_repeats
    ).T
    text_idx = np.searchsorted(id_offsets, start, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [start - id_offsets[text_idx], end - start, period], type=_RUN_TYPE
    )
    repeat_starts, repeat_ends = (
        np.bincount(positions - text_idx, minlength=len(words) + 1)
        for positions in (start + period, end)
    )
    keep_indices = np.flatnonzero(np.cumsum(repeat_starts - repeat_ends)[:-1] == 0)
    fields = [
        word_counts,
        list_array(runs, np.searchsorted(start, id_offsets)),
        pc.binary_join(
            list_array(
                words.take(keep_indices), np.searchsorted(keep_indices, word_offsets)
            ),
            " ",
        ),
    ]
    return pa.StructArray.from_arrays(fields, type=_COLLAPSED_TYPE).take(
        np.argsort(longest_first)
    )


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < 3:
        raise ValueError("Minimizers find a run only if it has three periods or more.")


def _remove_repeats_from_texts(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.Array:
    """Return each text with its repeats removed, or null if it has none."""

    def drop_repeated_words(text: pa.StringScalar, runs: list[dict]) -> bytes:
        words = _SPACED_WORD_PATTERN.findall(text.as_py().encode())
        keep_mask = np.ones(len(words), bool)
        for run in runs:
            keep_mask[run["start"] + run["period"] : run["start"] + run["length"]] = (
                False
            )
        return b"".join(compress(words, keep_mask))

    texts_with_runs = zip(
        texts, collapse_texts(texts, min_words, min_repeats).field("runs").to_pylist()
    )
    return pa.array(
        [
            drop_repeated_words(text, runs) if runs else None
            for text, runs in texts_with_runs
        ],
        pa.string(),
    )
