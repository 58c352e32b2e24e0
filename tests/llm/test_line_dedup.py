"""Test line template mining and deduplication against a single-machine reference. Boilerplate is synthetic."""

import random
import re
from collections import Counter, defaultdict
from operator import eq

import pytest
from xxhash import xxh3_64_intdigest

from scoreloom.llm import crowded_leaves, jobs
from scoreloom.llm.line_dedup import LineDeduplicator
from scoreloom.llm.line_templates import TemplateMiner
from scoreloom.llm.template_tree import Leaf, tokens_of
from tests.comparing import assert_rows_equal
from tests.llm.corpora import CLASHING_COLUMN_NAMES, EDGE_CASE_DOCUMENTS, generate_text

AUTHORS = ["Ann", "Bob", "Cy", "Dee", "Eve", "Fay"]


def post(number):
    """Return a post's text without boilerplate and its full text."""
    content = [
        generate_text(number, 30),
        "",
        f"{number} {number + 1} {number + 2} total",
    ]
    if number < 4:
        content.append("Only four documents have this line")
    boilerplate = [
        f"Posted by {AUTHORS[number]} in the news section",
        f"Page  {number} of 99 in this archive\r",
        "Read more",
    ]
    return "\n".join(content), "\n".join(
        [boilerplate[0], *content, *boilerplate[1:], "Read more"]
    )


OWN, POSTS = zip(*map(post, range(6)))


def test_masks_variable_tokens_unless_they_are_the_majority():
    assert tokens_of(b"Mail a@b or\tcall 555") == [
        b"Mail",
        b"<*>",
        b"or",
        b"call",
        b"<*>",
    ]
    assert tokens_of(b"1 2 total") == [b"1", b"2", b"total"]


def line_hash(tokens):
    return (xxh3_64_intdigest(b" ".join(tokens)) + 2**63) % 2**64 - 2**63


def reference_templates(lines):
    """Map each token tuple to its cluster representative by linear search of earlier representatives."""
    representatives, templates = defaultdict(list), {}
    for tokens in sorted(set(lines), key=line_hash):
        leaf = representatives[len(tokens), *tokens[:2]]
        matches = (
            candidate
            for candidate in leaf
            if 10 * sum(map(eq, candidate, tokens)) >= 7 * len(tokens)
        )
        templates[tokens] = next(matches, tokens)
        leaf += [tokens] * (templates[tokens] == tokens)
    return templates


def reference_deduplicate(rows):
    lines_by_doc = {
        i: [tuple(tokens_of(raw)) for raw in text.encode().split(b"\n")]
        for i, text in rows
    }
    template_by_line = reference_templates(
        line for lines in lines_by_doc.values() for line in lines if line
    )
    docs_by_template = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in filter(None, lines):
            docs_by_template[template_by_line[line]].add(doc_id)
    for doc_id, text in rows:
        templates, copied_token_counts = (
            list(map(template_by_line.get, lines_by_doc[doc_id])),
            Counter(),
        )
        sources = {
            template: min(docs_by_template[template])
            for template in filter(None, templates)
        }
        for template, source in sources.items():
            copied_token_counts[source] += len(template)
        dropped = {
            template
            for template, source in sources.items()
            if source != doc_id
            and (
                len(docs_by_template[template]) >= 5 or copied_token_counts[source] > 50
            )
        }
        retained_lines = [
            line
            for line, template in zip(text.split("\n"), templates)
            if template not in dropped
        ]
        yield doc_id, "\n".join(retained_lines), len(templates) - len(retained_lines)


def make_same_leaf_lines(count, vocabulary, length):
    rng = random.Random(count)
    words = [letter.encode() for letter in vocabulary]
    return [(b"It", b"is", *rng.choices(words, k=length - 2)) for _ in range(count)]


def run_template_mining(spark, lines, **miner_options):
    rows = [(i, 0, b" ".join(tokens).decode()) for i, tokens in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "key int, at int, text string")
    assignments_df = TemplateMiner(**miner_options).mine(lines_df)
    return [
        template
        for _, template in sorted(assignments_df.select("key", "template").collect())
    ]


def test_leaf_index_matches_linear_search():
    lines = sorted(set(make_same_leaf_lines(600, "abc", 12)), key=line_hash)
    leaf = Leaf(2, 0.7)
    actual = {tokens: lines[leaf.add(i, tokens)] for i, tokens in enumerate(lines)}
    assert actual == reference_templates(lines)


@pytest.mark.usefixtures("many_partitions")
def test_parallel_rounds_match_reference_for_transitively_similar_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(crowded_leaves, "_TILE_LINES", 16)
    lines = make_same_leaf_lines(1500, "abc", 12)
    representatives = reference_templates(lines)
    assert run_template_mining(spark, lines, leaf_tokens=400) == [
        line_hash(representatives[line]) for line in lines
    ]


def test_leaf_overflow_matches_reference(spark, monkeypatch):
    monkeypatch.setattr("scoreloom.llm.line_templates.MAX_HEAVY_LEAVES", 1)
    lines = make_same_leaf_lines(300, "abcd", 10) + make_same_leaf_lines(
        200, "abcd", 11
    )
    representatives = reference_templates(lines)
    assert run_template_mining(spark, lines, leaf_tokens=400) == [
        line_hash(representatives[line]) for line in lines
    ]


def test_mining_is_exact_for_large_leaf_with_small_vocabulary(spark):
    lines, leaf = make_same_leaf_lines(100_000, "abcdefghijklmnopqrst", 20), Leaf(
        2, 0.7
    )
    lines += [(*lines[0][:16], *tokens[16:]) for tokens in lines[:30_000]]
    first_lines = sorted(set(lines), key=line_hash)[:20_000]
    expected = {tokens: leaf.add(line_hash(tokens), tokens) for tokens in first_lines}
    actual = dict(zip(lines, run_template_mining(spark, lines)))
    assert actual.items() >= expected.items()
    assert 99_990 <= len(set(actual.values())) <= 100_000


def test_templates_replace_variable_fields_with_wildcards(frame):
    assert_rows_equal(
        LineDeduplicator().recurring_templates(frame(enumerate(POSTS))),
        [
            ("Posted by <*> in the news section", 6),
            ("Page <*> of <*> in this archive", 6),
            ("Read more", 6),
        ],
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_recurring_lines_and_only_duplicate_passages_from_edge_cases(
    frame, keep_first
):
    rows = [*zip([100, 101, 102, 103, 104, None], POSTS), (103, POSTS[3])]
    expected = [(i, OWN[POSTS.index(text)], 4) for i, text in rows]
    if keep_first:
        expected[0] = (100, POSTS[0], 0)
    deduped_df = LineDeduplicator(keep_first=keep_first).deduplicate(
        frame(rows + EDGE_CASE_DOCUMENTS)
    )
    duplicates = [(11, generate_text(11, 80)), (None, generate_text(13, 70))]
    if not keep_first:
        duplicates += [(-12, generate_text(11, 80)), (13, generate_text(13, 70))]
    expected_edge_cases = [
        (row[0], "", 1) if row in duplicates else (*row, 0)
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(deduped_df, expected + expected_edge_cases)


def test_deduplicates_passages_over_fifty_words_in_two_or_more_documents(frame):
    rows, expected = [], []
    for n_words, n_docs in [(60, 2), (51, 3), (50, 4)]:
        for copy_index in range(n_docs):
            doc_id = 10 * n_words + copy_index
            unique_text = generate_text(doc_id, 70)
            rows.append((doc_id, f"{unique_text}\n{generate_text(n_words, n_words)}"))
            expected.append(
                (doc_id, unique_text, 1)
                if copy_index and n_words > 50
                else (*rows[-1], 0)
            )
    self_repeating_row = (1, f"{generate_text(1, 60)}\n{generate_text(1, 60)}")
    docs_df = frame([*rows, self_repeating_row, self_repeating_row])
    assert_rows_equal(
        LineDeduplicator().deduplicate(docs_df),
        expected + [(*self_repeating_row, 0)] * 2,
    )
    templates_df = LineDeduplicator().recurring_templates(docs_df)
    assert_rows_equal(
        templates_df, [(generate_text(60, 60), 2), (generate_text(51, 51), 3)]
    )


def test_removes_multiline_passages_and_drops_near_duplicates_entirely(frame):
    passage = "\n".join(generate_text(seed, 9) for seed in range(6))
    rows = [
        (1, passage),
        (2, f"{generate_text(20, 40)}\n{passage}"),
        (3, f"{passage}\nEnd"),
        (4, passage[:150]),
    ]
    rows += [
        (5, f"{generate_text(50, 40)}\n{generate_text(51, 90)}"),
        (6, f"Its own words\n{generate_text(51, 90)}"),
    ]
    expected = [rows[0], (2, generate_text(20, 40)), *rows[3:5], (6, "Its own words")]
    assert_rows_equal(
        LineDeduplicator().rewrite(frame(rows))["doc_id", "text"], expected
    )


def test_finds_template_when_oversized_leaf_is_split(frame):
    names = sorted(set(generate_text(0, 900).split()))
    rows = [
        (i, f"Posted by {name} in the news section") for i, name in enumerate(names)
    ]
    templates_df = LineDeduplicator(leaf_tokens=400).recurring_templates(frame(rows))
    assert_rows_equal(templates_df, [("Posted by <*> in the news section", len(rows))])


@pytest.mark.parametrize("leaf_tokens", [10, 400, 500_000])
def test_finds_template_with_few_variants_at_any_leaf_size_limit(frame, leaf_tokens):
    variants = [
        f"Posted by {name} in the news section of this site" for name in AUTHORS[:5]
    ]
    unrelated = [(i, f"Posted by {generate_text(i, 8)}") for i in range(100, 400)]
    docs_df = frame([*enumerate(variants), *unrelated])
    assert_rows_equal(
        LineDeduplicator(leaf_tokens=leaf_tokens).deduplicate(docs_df),
        [
            (0, variants[0], 0),
            *((i, "", 1) for i in range(1, 5)),
            *((*r, 0) for r in unrelated),
        ],
    )


def test_splitting_leaf_does_not_change_overlapping_templates(frame):
    rng = random.Random(0)
    rows = list(enumerate(POSTS))
    for i in range(100, 700):
        words = rng.choices([AUTHORS[i % 6] + suffix for suffix in "abc"], k=8)
        rows.append((i, " ".join(["Posted", "by", *words])))
    unsplit_rows = LineDeduplicator().recurring_templates(frame(rows)).collect()
    assert len(unsplit_rows) > 20
    split_df = LineDeduplicator(leaf_tokens=400).recurring_templates(frame(rows))
    assert_rows_equal(split_df, list(map(tuple, unsplit_rows)))


def test_rewrite_preserves_columns_and_keeps_one_copy_of_duplicates(frame, no_docs):
    retained_rows = [(0, OWN[0]), (20, None), (21, " \n")]
    rewritten_df = LineDeduplicator().rewrite(
        frame(retained_rows + [(i, OWN[0]) for i in range(1, 9)])
    )
    assert_rows_equal(
        rewritten_df, [(*row, *CLASHING_COLUMN_NAMES) for row in retained_rows]
    )
    assert LineDeduplicator().rewrite(no_docs).isEmpty()


def test_job_drops_exact_duplicate_lines_and_keeps_unique_lines(
    spark, corpus_dir, corpus
):
    docs_by_line = defaultdict(set)
    docs_by_leaf = defaultdict(set)
    for doc_id, text in corpus:
        for tokens in filter(None, (tuple(line.split()) for line in text.split("\n"))):
            docs_by_line[tokens].add(doc_id)
            docs_by_leaf[len(tokens), *tokens[:2]].add(doc_id)

    deduped = {
        row.doc_id: row for row in jobs.deduplicated_lines(spark, corpus_dir).collect()
    }
    assert (
        len(deduped) == len(corpus)
        and sum(row.n_dropped for row in deduped.values()) > 100
    )
    assert deduped == {row[0]: row for row in reference_deduplicate(corpus)}
    for doc_id, text in corpus:
        retained_lines = deduped[doc_id].text.split("\n")
        for line in filter(str.split, text.split("\n")):
            tokens = tuple(line.split())
            min_docs = 2 if len(tokens) > 50 else 5
            if len(docs_by_line[tokens]) >= min_docs and doc_id > min(
                docs_by_line[tokens]
            ):
                assert line not in retained_lines
            if len(docs_by_leaf[len(tokens), *tokens[:2]]) == 1 and not re.search(
                r"[\d@/]", line
            ):
                assert line in retained_lines
