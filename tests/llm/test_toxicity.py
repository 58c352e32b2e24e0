"""Test deobfuscation against exhaustive search, and held-out accuracy. Insults are synthetic."""

import itertools
import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from scoreloom.llm import jobs
from scoreloom.llm.character_grams import NUM_BUCKETS, ngram_bucket, hash_char_ngrams
from scoreloom.llm.deobfuscation import build_lattice
from scoreloom.llm.toxicity import ToxicityModel
from tests.comparing import assert_rows_equal
from tests.llm.corpora import CLASHING_COLUMN_NAMES, EDGE_CASE_DOCUMENTS, generate_text

INSULTS = ["idiot", "loser", "stupid", "moron"]
BENIGN_WORDS = (
    "you are a good friend and the book is well known all over this little town".split()
)
LABELS_SCHEMA = "doc_id long, label int"
OBFUSCATED_CASES = {
    "You 1d10t!": "you idiot",
    "l0$3r": "loser",
    "a friend, s t u p i d!": "a friend stupid",
    "m.o.r.o.n": "moron",
    "STUUUUPIIID": "stupid",
    "morron": "moron",
    "You stuupid iddiot": "you stupid idiot",
    "5 7 u p 1 d": "stupid",
    "id\u200biot": "idiot",
    "ｍｏｒｏｎ": "moron",
    "i d i o t l o s e r": "idiot loser",
}
BENIGN_CASES = {
    "The gooood book is well-known.": "the good book is well known",
    "a good little book": "a good little book",
    "1984, all over 3.5": "1984 all over 3 5",
    "$$$ ***": "",
}


@pytest.fixture(scope="module")
def model(frame):
    rng, docs = random.Random(0), []
    for doc_id in range(300):
        words = rng.choices(BENIGN_WORDS, k=20) + rng.choices(
            INSULTS, k=int(doc_id % 3 == 0)
        )
        docs.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in docs] + [
        (1, None),
        (None, 1),
        (0, 1),
    ]
    return ToxicityModel.fit(
        frame([*docs, docs[0], (None, None)]), frame(labels, LABELS_SCHEMA)
    )


def test_ngrams_do_not_cross_word_boundaries():
    phrases = ["ab ç", "", "xyz"]
    orders = range(1, 5)
    for order, (phrase_indices, buckets) in zip(
        orders, hash_char_ngrams(phrases, orders)
    ):
        expected = [
            (index, ngram_bucket(f" {word} "[end - order : end]))
            for index, phrase in enumerate(phrases)
            for word in phrase.split()
            for end in range(max(order, 2), len(word) + 3)
        ]
        assert list(zip(phrase_indices.tolist(), buckets.tolist())) == expected


@pytest.mark.parametrize("span", ["1d!0t", "l 0 0 s", "a$$-1", "gooo.d", "7|1 8", "x9"])
def test_viterbi_finds_minimum_cost_path(model, span):
    def path_cost(path):
        context, total = " ", 0.0
        for output, channel_cost in path:
            context, model_cost = model.deobfuscator.model.advance(context, output)
            total += channel_cost + model_cost
        return total

    best_path = min(itertools.product(*build_lattice(span)), key=path_cost)
    assert (
        model.deobfuscator.decode(span).split()
        == "".join(out for out, _ in best_path).split()
    )


def test_restores_obfuscated_words_and_preserves_other_words(model, frame):
    cases = list(enumerate((OBFUSCATED_CASES | BENIGN_CASES | {None: ""}).items()))
    restored = model.deobfuscator.restore(frame([(i, text) for i, (text, _) in cases]))
    assert_rows_equal(restored, [(i, expected) for i, (_, expected) in cases])


def test_detects_obfuscated_insults_even_at_end_of_long_text(model, frame):
    toxic = [*OBFUSCATED_CASES, generate_text(1, 50_000) + " m0r0n"]
    benign = [*EDGE_CASE_DOCUMENTS, *enumerate(BENIGN_CASES)]
    filtered_df = model.drop_toxic(frame([*enumerate(toxic), *benign]))
    assert_rows_equal(filtered_df, [(*row, *CLASHING_COLUMN_NAMES) for row in benign])


def test_score_matches_reference_noisy_or_over_ngrams(model, frame):
    def reference_score(text):
        buckets = [
            xxh32_intdigest(word.encode()) % NUM_BUCKETS for word in text.split()
        ] + [
            ngram_bucket(f" {word} "[start : start + order])
            for word in text.split()
            for order in (5, 7)
            for start in range(len(word) + 3 - order)
        ]
        hazard = sum(
            dict(zip(model.cues, model.weights)).get(bucket, 0) for bucket in buckets
        )
        return 1 - math.exp(
            -model.base_hazard - hazard / (1 + 3 * model.background * len(buckets))
        )

    cases = OBFUSCATED_CASES | BENIGN_CASES
    scores = [
        row.score for row in sorted(model.score(frame(enumerate(cases))).collect())
    ]
    assert scores == pytest.approx(list(map(reference_score, cases.values())))


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["m o", " r o n", "", "idiot", "i d i", "o t"]
    unbatched_scores = [
        model.score_texts(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.score_texts(pa.array(texts)).to_pylist() == unbatched_scores


def test_untrained_model_scores_all_documents_zero(frame, odd_docs, no_docs):
    untrained = ToxicityModel.fit(no_docs, frame([], LABELS_SCHEMA))
    assert_rows_equal(
        untrained.score(odd_docs), [(doc_id, 0.0) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    )
    assert untrained.score(no_docs).isEmpty()


def test_toxicity_job_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    scores = jobs.toxicity_scores(spark, corpus_dir)
    labelled = scores.join(jobs.read(spark, corpus_dir, "labels"), "doc_id", "left")
    labelled = labelled.withColumn(
        "fold", F.crc32(F.col("doc_id").cast("string")) % 5
    ).toPandas()
    assert len(labelled) == len(corpus) and labelled.score.between(0, 1).all()
    assert labelled.held_out.equals(labelled.fold == 0)
    held_out = labelled[labelled.held_out].dropna()
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.75


def test_held_out_labels_do_not_affect_scores(spark, corpus_dir, with_flipped_labels):
    flipped_dir = with_flipped_labels("toxic", lambda checksum: checksum % 5 == 0)
    expected = jobs.toxicity_scores(spark, corpus_dir).collect()
    assert_rows_equal(jobs.toxicity_scores(spark, flipped_dir), expected)


def test_detects_insults_padded_with_100k_benign_words(spark, corpus_dir):
    docs, labels = (
        jobs.read(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    model, table = (
        jobs.fit_toxicity(docs, labels),
        docs.join(labels, "doc_id").toPandas(),
    )
    table = table.sort_values("doc_id")
    benign_text = " ".join(" ".join(table.text[table.toxic == 0]).split()[:100_000])
    texts = [
        benign_text,
        *(f"{text} {benign_text}" for text in table.text[table.toxic == 1]),
    ]
    benign_score, *toxic_scores = (
        model.score_texts(pa.array([text]))[0].as_py() for text in texts
    )
    assert benign_score < 0.5 and sum(
        score >= 0.5 for score in toxic_scores
    ) >= 0.95 * len(toxic_scores)
