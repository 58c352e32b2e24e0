"""Test SimHash groups against bit-by-bit reference fingerprints and an all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from scoreloom.llm import hamming_trie, jobs, simhash
from tests.comparing import assert_rows_equal
from tests.llm.corpora import CLASHING_COLUMN_NAMES, EDGE_CASE_DOCUMENTS, generate_text


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(values, edges):
    components = {value: frozenset([value]) for value in values}
    for src, dst in edges:
        components |= dict.fromkeys(
            components[src] | components[dst], components[src] | components[dst]
        )
    return components


def reference_edges(values, max_distance):
    pairs = itertools.combinations(sorted(set(values)), 2)
    return {(src, dst) for src, dst in pairs if (src ^ dst).bit_count() <= max_distance}


def reference_result(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(fingerprints, reference_edges(fingerprints, 2))
    members = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        members.setdefault(groups[value], set()).add(doc_id)
    return [
        (doc_id, value, min(members[groups[value]] - {None}, default=None))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def generate_clustered_fingerprints(seed, count):
    """Generate clusters and chains of fingerprints by flipping a few bits of earlier values."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, 2**63]
    while len(set(values)) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(values))


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_rows = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_rows + (metric.get().value() if metric.isDefined() else 0)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_join_finds_each_close_pair_once_per_trie(monkeypatch, budget):
    monkeypatch.setattr(hamming_trie, "_FRONTIER", 100)
    tries = [
        generate_clustered_fingerprints(1, 300),
        [7],
        generate_clustered_fingerprints(2, 200),
    ]
    values = np.array(sum(tries, []), np.uint64)
    bounds = np.array([0, 300, 301, 501])
    actual = [
        tuple(sorted(pair))
        for left, right in hamming_trie.find_close_pairs(values, bounds, budget)
        for pair in zip(values[left].tolist(), values[right].tolist())
    ]
    assert sorted(actual) == sorted(
        pair for trie in tries for pair in reference_edges(trie, budget)
    )


@pytest.mark.parametrize("subtrie_size", [150, 100_000])
def test_splitting_oversized_subtries_preserves_connected_components(
    spark, configure, subtrie_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    values = generate_clustered_fingerprints(3, 800)
    fingerprints = spark.createDataFrame(
        [(to_signed_int64(value),) for value in values], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(fingerprints, 2, subtrie_size).collect()
    unsigned_edges = [(src % 2**64, dst % 2**64) for src, dst in edges]
    assert reference_components(values, unsigned_edges) == reference_components(
        values, reference_edges(values, 2)
    )


def test_subtrie_size_is_bounded_when_fingerprints_share_most_bits(spark):
    every_third_bit = sum(
        F.getbit("id", F.lit(bit)).cast("long") * 8**bit for bit in range(9)
    )
    fingerprints = spark.range(512).select(every_third_bit.alias("fingerprint"))
    sizes = (
        simhash._partition_into_subtries(fingerprints, 3, 100)
        .groupBy("mask", "shared")
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] == 64


def test_grouping_handles_edit_chains_edge_cases_and_empty_input(frame, no_docs):
    rows = [
        (100 + step, generate_text(0, 500 + 2 * step)) for step in range(60)
    ] + EDGE_CASE_DOCUMENTS
    expected = [
        (i, to_signed_int64(value), group_id)
        for i, value, group_id in reference_result(rows)
    ]
    assert len({row[2] for row in expected}) + 10 < len({row[1] for row in expected})
    assert_rows_equal(simhash.near_duplicate_groups(frame(rows)), expected)
    assert simhash.near_duplicate_groups(no_docs).isEmpty()


def test_deduplication_keeps_one_row_per_group_with_all_columns(frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = generate_text(1, 3000)
    originals = [
        (1, text),
        (5, None),
        (6, "twice over"),
        (7, "one id"),
        (7, "two"),
        (None, "no id"),
    ]
    duplicates = [
        (2, text.upper()),
        (3, f"{text} more"),
        (None, text),
        (6, "twice over"),
        (8, " "),
    ]
    deduped_df = simhash.drop_near_duplicates(frame(duplicates + originals))
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\((cast\()?key#", plan)) == 2
    assert_rows_equal(deduped_df, [(*row, *CLASHING_COLUMN_NAMES) for row in originals])


def test_simhash_groups_job_matches_reference(spark, corpus_dir, corpus):
    expected = [
        (i, f"{value:016x}", group_id)
        for i, value, group_id in reference_result(corpus)
    ]
    assert len({group_id for _, _, group_id in expected}) < len(expected)
    assert_rows_equal(jobs.simhash_groups(spark, corpus_dir), expected)


def test_texts_in_singleton_groups_are_not_shuffled(frame, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = [(i, generate_text(i, 40)) for i in range(300)]
    deduped_df = simhash.drop_near_duplicates(
        frame([*rows, (300, rows[7][1]), rows[8]])
    )
    assert_rows_equal(deduped_df, [(*row, *CLASHING_COLUMN_NAMES) for row in rows])
    assert 0 < count_shuffled_rows(deduped_df._jdf.queryExecution().executedPlan()) <= 4
