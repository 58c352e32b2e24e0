"""Test edited-copy detection against exact shingle Jaccard similarity. Texts and edits are synthetic."""

import random

from pyspark.sql import functions as F

from scoreloom.llm.corpus import row_key
from scoreloom.llm.edited_copies import find_edited_copies
from scoreloom.llm.line_dedup import LineDeduplicator
from tests.comparing import assert_rows_equal
from tests.llm.corpora import CLASHING_COLUMN_NAMES, EDGE_CASE_DOCUMENTS, generate_text


def reference_jaccard(*texts):
    word_lists = [(text or "").lower().encode().split() for text in texts]
    left, right = (
        set(zip(*(words[offset:] for offset in range(5)))) or {tuple(words)}
        for words in word_lists
    )
    return len(left & right) / len(left | right)


def insert_words(text, count):
    rng, words = random.Random(count), text.split(" ")
    for _ in range(count):
        words.insert(rng.randrange(len(words)), "Indeed")
    return " ".join(words)


def test_finds_candidates_similar_to_their_source(frame):
    pairs = [
        (generate_text(i, 300), insert_words(generate_text(i, 300), i).upper())
        for i in range(20)
    ]
    pairs += [(text, text) for _, text in EDGE_CASE_DOCUMENTS] + [
        ("One two", "one too"),
        (None, "x"),
    ]
    rows = [
        (2 * i + side, text)
        for i, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    docs_df = frame(rows + rows[:4])
    by_pair = docs_df.groupBy(F.floor(F.col("doc_id") / 2))
    candidates_df = by_pair.agg(
        F.max(row_key()).alias("key"), F.min(row_key()).alias("source")
    )
    expected = [
        (2 * i + 1,) for i, pair in enumerate(pairs) if reference_jaccard(*pair) >= 0.8
    ]
    assert len(EDGE_CASE_DOCUMENTS) + 5 < len(expected) < len(pairs) - 5
    assert_rows_equal(
        find_edited_copies(docs_df, candidates_df["key", "source"], 0.8).select(
            "key.doc_id"
        ),
        expected,
    )


def test_drops_edited_copy_but_only_strips_quote_from_quoting_document(frame):
    lines = [generate_text(seed, 70) for seed in range(4)]
    edited_text = "\n".join(
        [*lines[:2], *(insert_words(line, 1) for line in lines[2:])]
    )
    unique_text = f"{generate_text(10, 70)}\n{generate_text(11, 70)}"
    rows = [
        (1, "\n".join(lines)),
        (2, edited_text),
        (2, edited_text),
        (3, "\n".join([*lines[:2], unique_text])),
    ]
    result_df = LineDeduplicator().rewrite(frame(rows))
    assert_rows_equal(
        result_df,
        [(*rows[0], *CLASHING_COLUMN_NAMES), (3, unique_text, *CLASHING_COLUMN_NAMES)],
    )


def test_finds_all_edited_copies_of_heavily_duplicated_source(frame):
    prefix = generate_text(1, 80)
    suffix = generate_text(2, 80)
    rows = [
        (i, f"{prefix}\n{generate_text(-i, 1 + i % 3)} {suffix}") for i in range(300)
    ]
    docs_df = frame([*rows, (300, f"{prefix}\n{generate_text(3, 80)}")])
    keys_df = docs_df.select(row_key().alias("key"))
    source_key, *candidate_keys = sorted(row.key for row in keys_df.collect())
    schema = keys_df.withColumn("source", F.col("key")).schema
    candidates_df = docs_df.sparkSession.createDataFrame(
        [(key, source_key) for key in candidate_keys], schema
    )
    copies_df = find_edited_copies(docs_df, candidates_df, 0.8).select("key.doc_id")
    assert_rows_equal(copies_df, [(i,) for i in range(1, 300)])
