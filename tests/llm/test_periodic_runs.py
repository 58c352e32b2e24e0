"""Test periodic run detection against a brute-force search over all periods. The repeats are synthetic."""

import hashlib
import random
import re
import time
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm import jobs
from scoreloom.llm.minimizers import find_minimizers
from scoreloom.llm.periodic_runs import collapse_runs, collapse_texts, remove_repeats
from tests.comparing import assert_rows_equal
from tests.llm.corpora import CLASHING_COLUMN_NAMES, EDGE_CASE_DOCUMENTS, generate_text


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_words=6, min_repeats=4):
    hashes = np.array([hash(word) for word in words])
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        repeat_mask = hashes[period:] == hashes[:-period]
        start = 0
        if repeat_mask.sum() < (min_repeats - 1) * period:
            continue
        for is_repeat, group in groupby(repeat_mask.tolist()):
            size = len(list(group))
            if is_repeat and size + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        [(*span, period) for span, period in period_by_span.items()],
        key=lambda run: run[::2],
    )


def reference_collapse(text, **thresholds):
    words = split_words(text)
    runs = reference_runs(words, **thresholds)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )


def reference_digests(rows):
    for doc_id, text in rows:
        _, runs, collapsed = reference_collapse(text)
        longest_run = max(runs, key=lambda run: run[1], default=[None] * 3)
        exponent = 1000 * longest_run[1] // longest_run[2] if runs else None
        serialized = "".join(
            f"{start},{length},{period}\n" for start, length, period in runs
        )
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (serialized, collapsed)
        ]
        yield doc_id, len(runs), *longest_run, exponent, *digests


def run_collapse(texts, min_words=6, min_repeats=4):
    return [
        (row["n_words"], [tuple(run.values()) for run in row["runs"]], row["text"])
        for row in collapse_texts(pa.array(texts), min_words, min_repeats).to_pylist()
    ]


def generate_nested_repeats(rng, depth):
    """Generate words with nested repeats, some just below the threshold and most ending mid-period."""
    if not depth:
        return rng.choices("ab", k=rng.randint(1, 5))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    length = len(unit) * rng.choice([1, 3, 4, 4, 5]) + rng.randint(-1, 2)
    return (unit * 8)[:length] + rng.choices("abc", k=rng.randint(0, 2))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 9))
def test_minimizers_are_leftmost_window_minima(values, window):
    starts = range(len(values) - window + 1)
    expected = {
        min(range(start, start + window), key=values.__getitem__) for start in starts
    }
    hashes = np.array(values, np.uint64) << np.uint64(62)
    assert find_minimizers(hashes, window).tolist() == sorted(expected)


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (1, 3), (40, 5)])
def test_finds_all_nested_and_overlapping_runs(min_words, min_repeats):
    rng = random.Random(min_words)
    thresholds = {"min_words": min_words, "min_repeats": min_repeats}
    texts = [" ".join(generate_nested_repeats(rng, i % 4)) for i in range(300)]
    assert run_collapse(texts, **thresholds) == [
        reference_collapse(text, **thresholds) for text in texts
    ]


def test_detects_every_period_at_four_repeats_but_not_fewer():
    periods = [*range(2, 140), 255, 256, 257, 1023, 1024, 5000]
    word_lists = [
        [f"w{pos % period}" for pos in range(4 * period)] for period in periods
    ]
    results = run_collapse([" ".join(words) for words in word_lists])
    assert [runs for _, runs, _ in results] == [
        [(0, 4 * period, period)] for period in periods
    ]
    assert not any(
        runs
        for _, runs, _ in run_collapse([" ".join(words[1:]) for words in word_lists])
    )


def test_runs_do_not_cross_document_boundaries():
    assert (
        run_collapse(["a a a"] * 9 + [""] * 9)
        == [(3, [], "a a a")] * 9 + [(0, [], "")] * 9
    )


@pytest.mark.parametrize(
    "unit", ["a", "a b", "a " * 999 + "b", generate_text(0, 100_000)], ids=len
)
def test_million_word_run_takes_near_linear_time(unit):
    period = len(unit.split())
    start_time = time.process_time()
    ((_, runs, _),) = run_collapse([" ".join([unit] * (1_000_000 // period))])
    assert (0, 1_000_000, period) in runs and time.process_time() - start_time < 20


def test_edge_case_rows_and_empty_table(frame, no_docs):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "é\xa0x\x0b" * 6),
        (21, "a " * 8 + "b c " * 4 + "d " * 7),
    ]
    assert_rows_equal(
        collapse_runs(frame(rows)), [(i, *reference_collapse(text)) for i, text in rows]
    )
    assert_rows_equal(jobs.run_digests(frame(rows)), reference_digests(rows))
    assert jobs.run_digests(no_docs).isEmpty()
    with pytest.raises(ValueError):
        collapse_runs(no_docs, min_repeats=2)


def test_collapsed_runs_job_matches_reference(spark, corpus_dir, corpus):
    expected = [(doc_id, *reference_collapse(text)) for doc_id, text in corpus]
    assert any(runs for _, _, runs, _ in expected)
    assert_rows_equal(jobs.collapsed_runs(spark, corpus_dir), expected)


def test_remove_repeats_preserves_whitespace_and_clean_rows(frame, no_docs):
    clean_rows = [
        row for row in EDGE_CASE_DOCUMENTS if not run_collapse([row[1] or ""])[0][1]
    ]
    repetitive_text = " Title\n\n" + "\tBuy  é\xa0now\r\n" * 5 + "\nThe end \n"
    cleaned_text = " Title\n\n\tBuy  é\xa0now\r\n\nThe end \n"
    expected = [
        (*row, *CLASHING_COLUMN_NAMES)
        for row in [*clean_rows, (20, cleaned_text), (20, cleaned_text), (None, "a")]
    ]
    rows = [
        *clean_rows,
        (20, repetitive_text),
        (20, repetitive_text),
        (None, "a" + " a" * 200_000),
    ]
    assert_rows_equal(remove_repeats(frame(rows)), expected)
    assert remove_repeats(no_docs).isEmpty()


def test_whitespace_preserving_job_removes_same_words_as_collapse(
    spark, corpus_dir, corpus
):
    cleaned_texts = dict(
        jobs.documents_without_loops(spark, corpus_dir)["doc_id", "text"].collect()
    )
    for (doc_id, text), (_, runs, collapsed) in zip(
        corpus, run_collapse([text for _, text in corpus])
    ):
        assert split_words(cleaned_texts[doc_id]) == split_words(collapsed) and (
            runs or cleaned_texts[doc_id] == text
        )
