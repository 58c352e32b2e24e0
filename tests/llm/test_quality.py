"""Test the quality classifier and rules against reference implementations and held-out labels."""

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoreloom.llm import factorisation, jobs, quality_classifier
from scoreloom.llm.factorisation import SparseRows
from scoreloom.llm.quality_classifier import QualityClassifier
from scoreloom.llm.quality_features import NUM_FEATURES, extract_document_features
from scoreloom.llm.quality_rules import QualityRules
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text

LABELS_SCHEMA = "doc_id long, label int"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

PARAMETERS = np.random.default_rng(0).normal(size=(5, 4))
ROWS = SparseRows(
    *map(np.array, ([0, 2, 3, 4, 2], [1, 0.5, -0.3, 0.2, 0.7], [0, 4, 5]))
)


def test_predict_proba_matches_explicit_pairwise_interactions():
    entries = list(zip(PARAMETERS[ROWS.features], ROWS.values))[:4]
    log_odds = sum(row[0] * value for row, value in entries) + sum(
        left[1:] @ right[1:] * x * y
        for (left, x), (right, y) in itertools.combinations(entries, 2)
    )
    actual = factorisation.predict_proba(PARAMETERS, ROWS)[0]
    assert actual == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_gradient_matches_finite_differences():
    def loss(parameters):
        positive_prob, negative_prob = factorisation.predict_proba(parameters, ROWS)
        return -(math.log(positive_prob) + math.log(1 - negative_prob)) / 2

    features, gradients = factorisation.compute_gradient(
        PARAMETERS, ROWS, np.array([1, 0])
    )
    for (row, column), gradient in np.ndenumerate(gradients):
        perturbed = PARAMETERS.copy()
        perturbed[features[row], column] += 1e-6
        assert gradient == pytest.approx(
            (loss(perturbed) - loss(PARAMETERS)) / 1e-6, abs=1e-4
        )


def test_features_are_independent_of_other_texts_in_batch():
    def extract_features(texts):
        metadata = pa.array([[-len(text)] for text in texts])
        return (
            extract_document_features(pa.array(texts), metadata).to_arrow().to_pylist()
        )

    texts = ["", "la la ", " la\nla", "", "la"]
    assert extract_features(texts) == [extract_features([text])[0] for text in texts]


def test_classifier_learns_interaction_between_words_and_metadata(frame, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_SHARD_ROWS", 150)
    cases = [
        ("recipe", "food"),
        ("recipe", None),
        ("verdict", None),
        ("verdict", "food"),
    ]
    rows = [
        (i, f"{cases[i % 4][0]} {generate_text(i, 3)}", cases[i % 4][1])
        for i in range(500)
    ]
    docs = frame(
        [*rows, rows[0], (1, None, None)], "doc_id long, text string, section string"
    )
    labels = frame([(i, i % 2) for i in range(400)] + [(400, None)], LABELS_SCHEMA)
    classifier = QualityClassifier.fit(docs, labels, ["section"], sample_size=300)
    held_out_scores = classifier.score(docs.where("doc_id >= 400")).collect()
    assert (
        np.mean([(score > 0.5) == doc_id % 2 for doc_id, score in held_out_scores])
        >= 0.95
    )

    refitted = QualityClassifier.fit(
        docs.repartition(5), labels, ["section"], sample_size=300
    )
    assert np.array_equal(refitted.parameters, classifier.parameters)


def test_untrained_classifier_gives_neutral_scores_to_edge_case_rows(
    frame, odd_docs, no_docs
):
    classifier = QualityClassifier.fit(no_docs, frame([], LABELS_SCHEMA))
    rounded = classifier.score(odd_docs).withColumn("score", F.round("score", 1))
    assert_rows_equal(rounded, [(doc_id, 0.5) for doc_id, _ in EDGE_CASE_DOCUMENTS])
    assert classifier.score(no_docs).isEmpty()


def test_classifier_job_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    scored = labelled(spark, corpus_dir, jobs.quality_scores)
    assert len(scored) == len(corpus) and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.7)).all()
    held_out = scored[scored.held_out].dropna()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_held_out_split_uses_checksum_and_its_labels_do_not_affect_scores(
    spark, corpus_dir, with_flipped_labels
):
    scores = jobs.quality_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    flipped_dir = with_flipped_labels("quality", lambda checksum: checksum % 4 == 2)
    assert_rows_equal(jobs.quality_scores(spark, flipped_dir), scores)


def test_score_matches_explicit_pairwise_feature_interactions(frame):
    parameters = (
        np.random.default_rng(0).normal(0, 0.1, (NUM_FEATURES, 4)).astype(np.float32)
    )

    def reference_score(text):
        row = extract_document_features(
            pa.array([text or ""]), pa.array([[]], pa.list_(pa.int64()))
        )
        terms = parameters[row.features].astype(float) * row.values[:, None]
        interactions = sum(
            left @ right for left, right in itertools.combinations(terms[:, 1:], 2)
        )
        return 1 / (1 + math.exp(-terms[:, 0].sum() - interactions))

    texts = [None, "One", generate_text(1, 80), "la la\nla la\n$$$ 12"]
    actual = QualityClassifier(parameters, []).score(frame(enumerate(texts))).collect()
    assert [row.score for row in sorted(actual)] == pytest.approx(
        list(map(reference_score, texts)), 1e-5
    )


def test_classifier_job_scores_rows_with_null_n_chars(spark, frame, tmp_path):
    docs = frame(
        [(*row, None) for row in EDGE_CASE_DOCUMENTS],
        "doc_id long, text string, n_chars long",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    frame([(4, 0), (11, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scored = jobs.quality_scores(spark, str(tmp_path)).where("score BETWEEN 0 AND 1")
    assert scored.count() == len(EDGE_CASE_DOCUMENTS)


def reference_metrics(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbols, n_dup_lines = re.findall("[#*$%&|<>]", text), len(lines) - len(set(lines))
    failed = len(words) < 50 or 2 * len(repeats) > len(words)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        n_dup_lines,
        len(repeats),
        failed,
    )


def test_base_rules_on_edge_cases_and_threshold_boundaries(frame, no_docs):
    def distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    boundary_texts = [
        distinct_words(49),
        distinct_words(50),
        distinct_words(25) + " a" * 25,
        distinct_words(25) + " a" * 26,
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(boundary_texts)]
    rules = QualityRules.fit(frame(rows), no_docs)
    expected = [(i, *reference_metrics(text or "")) for i, text in rows]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert_rows_equal(
        rules.judge(frame(rows)), [(*row, not row[-1], 0.0) for row in expected]
    )
    assert QualityRules.fit(no_docs, no_docs).judge(no_docs).isEmpty()


def test_log_ratio_matches_unhashed_ngram_counts(frame):
    def ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *itertools.pairwise(tokens), tokens[-1]]

    def log_ratio(text):
        scale = trusted.total() / raw.total()
        return np.mean(
            [math.log((trusted[g] + 5) / (raw[g] * scale + 5)) for g in ngrams(text)]
        )

    rows = list(
        enumerate(["one two, three. " * 9, "two three one", "one$$$ two$$$ " * 20])
    )
    raw = Counter(g for _, text in rows for g in ngrams(text))
    trusted = Counter(ngrams(rows[0][1]))
    result_df = QualityRules.fit(frame(rows), frame(rows[:1])).judge(frame(rows))
    assert_rows_equal(
        result_df["doc_id", "log_ratio"], [(i, log_ratio(text)) for i, text in rows]
    )


def test_rules_job_avoids_python_udfs_and_does_not_shuffle_text(
    spark, corpus_dir, corpus
):
    result_df = jobs.quality_verdicts(spark, corpus_dir)
    plan = result_df.where("kept")._jdf.queryExecution().executedPlan().toString()
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert not re.search("Python|Arrow", plan) and not re.search(
        r"regexp|\btext#", post_shuffle
    )
    assert pre_shuffle.index("partial_avg") < pre_shuffle.index("Generate")
    assert_rows_equal(
        result_df["doc_id", *METRIC_COLUMNS],
        [(i, *reference_metrics(text)) for i, text in corpus],
    )


def test_log_ratio_separates_good_and_bad_documents_outside_trusted_set(
    spark, corpus_dir
):
    docs, labels = (
        jobs.read(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    trusted = docs.join(labels.where("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    result_df = QualityRules.fit(docs, trusted).judge(docs)
    held_out_df = result_df.where("doc_id % 2 = 1 AND NOT base_failed").join(
        labels, "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.05


def labelled(spark, data_dir, job):
    return (
        job(spark, data_dir)
        .join(jobs.read(spark, data_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
