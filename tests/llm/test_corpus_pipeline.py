"""End-to-end pipeline tests on a synthetic corpus with one planted test case per stage."""

import pytest

import corpus_pipeline
from scoreloom.llm import jobs
from scoreloom.llm.simhash import near_duplicate_groups
from scoreloom.sources.workspace import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our newsletter today"
QUESTION = generate_text(500, 15)

CLEAN_DOCS = {i: generate_text(i, 100) for i in range(100, 140)}
TOXIC_DOCS = {i: f"{generate_text(i, 100)} idiot" for i in range(200, 230)}
PLANTED_DOCS = {
    300: f"{generate_text(300, 100)} 1d10t",
    301: CLEAN_DOCS[101].upper(),
    302: f"{generate_text(302, 50)} {QUESTION.title()}, {generate_text(303, 50)}",
    303: f"{CLEAN_DOCS[100]}\n{FOOTER}".upper(),
}


def write_tables(frame, data_dir, rows, labels, benchmark_items):
    documents = [(i, text, None, "web", text and len(text) or None) for i, text in rows]
    frame(documents, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    frame(labels, "doc_id long, toxic int").write.parquet(f"{data_dir}/labels.parquet")
    frame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def folder(frame, tmp_path):
    rows = [(i, f"{text}\n{FOOTER}") for i, text in CLEAN_DOCS.items()]
    rows += [*TOXIC_DOCS.items(), *PLANTED_DOCS.items(), *EDGE_CASE_DOCUMENTS]
    labels = [(i, int(i in TOXIC_DOCS)) for i in CLEAN_DOCS | TOXIC_DOCS]
    return write_tables(frame, tmp_path, rows, labels, [(1, QUESTION)])


def test_each_stage_removes_its_planted_case_and_keeps_clean_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1] if stage_dfs else docs_df, folder))
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    remaining_ids = [
        {row.doc_id for row in df.collect()} & {*TOXIC_DOCS, *PLANTED_DOCS}
        for df in stage_dfs
    ]
    # Of the two duplicates, 301 is dropped in the same stage that removes the footer from its original.
    assert remaining_ids == [{301, 302, 303}, {302, 303}, {302}, set(), set()]
    expected_texts = CLEAN_DOCS | {100: f"{CLEAN_DOCS[100]}\n{FOOTER}"}
    assert_rows_equal(
        stage_dfs[3].where("doc_id BETWEEN 100 AND 999")["doc_id", "text", "n_chars"],
        [(i, text, len(text)) for i, text in expected_texts.items()],
    )
    retained_edge_case_ids = [1, 4, 5, 7, 8, 9, 10, -12, 13, 13, None, 2**40]
    assert_rows_equal(
        stage_dfs[4]["doc_id", "round_trips"],
        [(i, True) for i in [*CLEAN_DOCS, *retained_edge_case_ids]],
    )


def run_deduplication(spark, docs_df):
    line_deduped_df = materialize(
        corpus_pipeline.drop_recurring_lines(spark, docs_df, "")
    )
    return materialize(corpus_pipeline.drop_near_duplicates(spark, line_deduped_df, ""))


def test_fully_removes_duplicates_with_mixed_line_lengths(spark, frame):
    def make_text(seed):
        return "\n".join(
            generate_text(10 * seed + i, n_words)
            for i, n_words in enumerate([300, 8, 60, 12])
        )

    rows = [(i, f"{generate_text(-i, 30)}\n{FOOTER}") for i in range(1, 6)]
    expected = [rows[0], *((i, generate_text(-i, 30)) for i in range(2, 6))]
    for base_id, n_copies, suffix in [
        (10, 2, ""),
        (20, 3, f"\n{FOOTER}"),
        (30, 4, ""),
        (40, 9, ""),
    ]:
        rows += [
            (base_id + offset, make_text(base_id) + suffix)
            for offset in range(n_copies)
        ]
        rows.append((base_id + 9, f"Reposted {make_text(base_id)}{suffix}"))
        expected.append((base_id, make_text(base_id)))
    result_df = run_deduplication(spark, frame(rows))
    assert_rows_equal(result_df["doc_id", "text"], expected)
    assert result_df.dtypes == frame(rows).dtypes


def test_line_deduplication_does_not_hide_near_duplicates(spark, corpus_dir):
    docs_df = jobs.read(spark, corpus_dir, "documents")
    canonical_ids = (
        near_duplicate_groups(docs_df)
        .where("doc_id = component_id")
        .select("doc_id")
        .collect()
    )
    retained_ids = run_deduplication(spark, docs_df).select("doc_id").collect()
    assert set(retained_ids) <= set(canonical_ids) and len(retained_ids) >= 0.9 * len(
        canonical_ids
    )


def test_empty_input_returns_empty_result(spark, frame, tmp_path):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_tables(frame, tmp_path, [], [], [])
    )
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "round_trips"]
        and result_df.isEmpty()
    )
