"""Test automaton-based decontamination against brute-force n-gram matching. Benchmark items are synthetic."""

import hashlib
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm import jobs
from scoreloom.llm.decontamination import drop_contaminated, find_contamination
from scoreloom.llm.word_automaton import STATE_BYTES, WordAutomaton
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import CLASHING_COLUMN_NAMES, EDGE_CASE_DOCUMENTS, generate_text

BENCHMARK_ITEMS = [
    (10, generate_text(11, 80)[100:300]),
    (9, generate_text(11, 80)[200:400]),
    (9, "the END!"),
    (2, "la la"),
    (2, "la la"),
    (3, "two words"),
    (None, "one"),
    (4, "..."),
    (5, None),
    (6, "x"),
]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        yield doc_id, len(words), sorted(map(str, item_ids - {None})), len(
            matched_positions
        )


@pytest.fixture(scope="module")
def benchmark_items(frame):
    return frame(BENCHMARK_ITEMS, "item_id long, text string")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), max_size=12),
    st.lists(st.integers(0, 3), max_size=60),
)
def test_automaton_finds_all_matches_across_lane_boundaries(patterns, text):
    text, sizes = text * 4, np.array(list(map(len, patterns)), int)
    automaton = WordAutomaton(
        np.array(sum(patterns, []) + [3]), sizes.cumsum() - sizes, sizes
    )
    expected = {
        (start, start + len(pattern), state)
        for pattern, state in zip(patterns, automaton.final_states)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.matches(np.array(text, int)))) == sorted(expected)


def test_automaton_peak_build_memory_is_close_to_final_size():
    words = np.random.default_rng(0).integers(1, 5000, 400_009)
    starts = np.arange(400_000)
    sizes = np.full(len(starts), 10)
    tracemalloc.start()
    automaton = WordAutomaton(words, starts, sizes)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * STATE_BYTES * sizes.sum()
    match_starts, _, states = automaton.matches(words)
    assert np.array_equal(match_starts, starts) and np.array_equal(
        states, automaton.final_states
    )


def test_ten_megabyte_benchmark_needs_single_scan(spark, frame):
    items_df = spark.range(1000).selectExpr(
        "id AS item_id",
        "array_join(transform(sequence(1, 1800), i -> pmod(xxhash64(id, i), 99999)), ' ') AS text",
    )
    assert items_df.selectExpr("sum(length(text))").first()[0] > 10_000_000
    words = items_df.where("item_id = 7").first().text.split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(["so", *words[995:1007]])),
        (3, " ".join(words[:9])),
    ]
    result_df = find_contamination(frame(rows).coalesce(1), items_df)
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_rows_equal(
        result_df.drop("spans"),
        [(1, 1800, ["7"], 1800), (2, 13, ["7"], 12), (3, 9, [], 0)],
    )


def test_single_and_sharded_automata_agree_on_edge_cases(odd_docs, benchmark_items):
    single_df = find_contamination(odd_docs, benchmark_items)
    assert_rows_equal(
        single_df.drop("spans"),
        reference_contamination(EDGE_CASE_DOCUMENTS, BENCHMARK_ITEMS),
    )
    sharded_df = find_contamination(odd_docs, benchmark_items, automaton_bytes=1200)
    assert_rows_equal(sharded_df, single_df.collect())


@pytest.mark.parametrize("automaton_bytes", [1600, 10**6])
def test_drops_only_contaminated_rows(odd_docs, benchmark_items, automaton_bytes):
    overlaps = reference_contamination(EDGE_CASE_DOCUMENTS, BENCHMARK_ITEMS)
    expected = [
        (*row, *CLASHING_COLUMN_NAMES)
        for row, overlap in zip(EDGE_CASE_DOCUMENTS, overlaps)
        if not overlap[-1]
    ]
    clean_df = drop_contaminated(
        odd_docs, benchmark_items, automaton_bytes=automaton_bytes
    )
    assert_rows_equal(clean_df, expected)


def test_question_and_answer_spans_are_offsets_into_original_text(frame):
    schema = "item_id string, question string, answer string"
    items_df = frame([("q1", "Où est Zoë?", "at home")], schema)
    text = "😀 Où  EST,\nZoë! She's not at homes, but (AT HOME)"
    result = find_contamination(
        frame([(1, text)]), items_df, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "Où  EST,\nZoë",
        "AT HOME",
    ]
    assert (result.n_hit, result.item_ids) == (5, ["q1"])


def test_empty_tables(frame, odd_docs, no_docs, benchmark_items):
    assert find_contamination(no_docs, benchmark_items).isEmpty()
    empty_items_df = frame([], "item_id long, text string")
    assert drop_contaminated(odd_docs, empty_items_df).count() == len(
        EDGE_CASE_DOCUMENTS
    )


def test_benchmark_overlap_job_matches_reference_and_sql(spark, corpus_dir, corpus):
    items = pd.read_parquet(f"{corpus_dir}/benchmark.parquet").itertuples(index=False)
    expected = [
        (
            i,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for i, n_words, ids, n_hit in reference_contamination(corpus, items)
    ]
    assert any(row[-1] for row in expected)
    overlap_df = jobs.benchmark_overlap(spark, corpus_dir)
    assert_rows_equal(overlap_df, expected)
    assert_matches_sql(overlap_df, corpus_dir, jobs.BENCHMARK_OVERLAP_SQL)
