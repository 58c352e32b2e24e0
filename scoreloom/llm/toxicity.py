"""Score documents for toxicity after reversing the obfuscation used to evade word filters.

The classifier is a noisy-OR over deobfuscated words and their character n-grams. Each occurrence of
a selected feature (a *cue*) adds its weight to the document's hazard, and the score is
``1 - exp(-hazard)``. Other words do not dilute an insult: a long document is discounted only by the
chance matches expected in non-toxic text of the same length. Very long documents are split into
chunks and take the maximum chunk score.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.character_grams import (
    NUM_BUCKETS,
    WHOLE_WORD,
    count_ngrams,
    hash_char_ngrams,
)
from scoreloom.llm.corpus import sample_labelled_docs
from scoreloom.llm.deobfuscation import Deobfuscator
from scoreloom.llm.pieces import sizes_to_offsets, list_array
from scoreloom.llm.tasks import make_text_udf

THRESHOLD = 0.5
SAMPLE_SIZE = 30_000
# In much longer chunks, chance feature matches would outweigh a single insult.
CHUNK_WORDS = 20_000

_FEATURE_NGRAM_ORDERS = (WHOLE_WORD, 5, 7)
# Pseudocount added to each feature's count in non-toxic text.
_NON_TOXIC_PRIOR = 0.3
# Minimum log-likelihood ratio to select a feature. The false positive rate is about 1 in 30,000.
_MIN_LIKELIHOOD_RATIO_STAT = 8.0
# At any length, text with the non-toxic feature rate stays below a hazard of 1 / this value.
_BACKGROUND_DISCOUNT = 3.0
_L2_PENALTY = 8.0
_FIT_ITERATIONS = 300
_STEP_EXPONENT = 0.15
_FEATURE_COUNTS_TYPE = pa.list_(pa.struct({"cue": pa.int32(), "n": pa.int32()}))


@dataclass
class ToxicityModel:
    """Noisy-OR classifier with a deobfuscator, feature hash buckets (``cues``) and their weights.

    ``base_hazard`` is the hazard of a text with no matching features, and ``background`` is the
    mean hazard per n-gram of non-toxic text.
    """

    deobfuscator: Deobfuscator
    cues: np.ndarray
    weights: np.ndarray
    base_hazard: float
    background: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
    ) -> Self:
        """Fit the language model on all documents and the classifier on labelled ones.

        ``labels`` has ``doc_id`` and ``label`` (1 for toxic); null labels are ignored. At most
        ``sample_size`` labelled documents are used, and every n-gram that passes the
        likelihood-ratio test becomes a feature. Per-document feature counts are collected to the
        driver only for the sampled toxic documents. With no toxic examples, every score is 0.
        """
        reader = Deobfuscator.fit(docs)
        sample = sample_labelled_docs(docs, labels, sample_size, text=F.col("text"))
        # Deduplicate, or every rare word in a repeated toxic text would be selected as a feature.
        toxic_docs = sample.where(F.col("label") == 1).select("text").distinct()
        non_toxic_counts = count_ngrams(
            sample.where(F.col("label") == 0), reader.read, _FEATURE_NGRAM_ORDERS
        )
        cues = select_features(
            count_ngrams(toxic_docs, reader.read, _FEATURE_NGRAM_ORDERS),
            non_toxic_counts,
        )

        count_features = partial(cue_counts, reader=reader, cues=cues)
        entries = make_text_udf(
            docs.sparkSession, count_features, _FEATURE_COUNTS_TYPE
        )("text").alias("entries")
        toxic_features = (
            toxic_docs.select(F.xxhash64("text").alias("order"), entries)
            .toArrow()
            .sort_by("order")
        )
        weights, base_hazard = fit_hazard_weights(
            toxic_features["entries"].combine_chunks(),
            non_toxic_counts[cues],
            sample.where("label = 0").count(),
        )
        background = (
            weights @ non_toxic_counts[cues] / max(non_toxic_counts.sum(dtype=float), 1)
        )
        return cls(reader, cues, weights, base_hazard, background)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] per row; higher means more likely toxic.

        The score depends only on the row's full text. Null or empty text gets the minimum score.
        """
        return docs.select("doc_id", self._score(docs).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns."""
        return docs.where(self._score(docs) < threshold)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Score one batch of texts within a task."""
        phrases = self.deobfuscator.read(texts)
        hazards, ngram_counts = np.zeros((2, len(phrases.distinct)))
        for parent_indices, buckets in hash_char_ngrams(
            phrases.distinct, _FEATURE_NGRAM_ORDERS
        ):
            hazards += np.bincount(
                parent_indices, self._weight_of[buckets], len(hazards)
            )
            ngram_counts += np.bincount(parent_indices, minlength=len(ngram_counts))
        parent_indices = phrases.owners
        max_hazards = np.zeros(len(texts))
        positions = np.arange(len(parent_indices)) - phrases.bounds[parent_indices]
        chunk_starts = np.flatnonzero(positions % CHUNK_WORDS == 0)
        hazards, ngram_counts = (
            np.add.reduceat(x[phrases.index], chunk_starts)
            for x in (hazards, ngram_counts)
        )
        discount = 1 + _BACKGROUND_DISCOUNT * self.background * ngram_counts
        np.maximum.at(max_hazards, parent_indices[chunk_starts], hazards / discount)
        return pa.array(-np.expm1(-self.base_hazard - max_hazards))

    def _score(self, docs: DataFrame) -> Column:
        return make_text_udf(docs.sparkSession, self.score_texts, pa.float64())("text")

    @cached_property
    def _weight_of(self) -> np.ndarray:
        table = np.zeros(NUM_BUCKETS, np.float32)
        table[self.cues] = self.weights
        return table


def select_features(
    toxic_counts: np.ndarray, non_toxic_counts: np.ndarray
) -> np.ndarray:
    """Select the hash buckets overrepresented in toxic text, using a likelihood-ratio test."""
    buckets = np.flatnonzero(toxic_counts > 1)
    toxic = toxic_counts[buckets].astype(float)
    non_toxic = non_toxic_counts[buckets] + _NON_TOXIC_PRIOR
    base_rate = toxic.sum() / (toxic.sum() + non_toxic_counts.sum(dtype=float) + 1)
    bucket_rate = toxic / (toxic + non_toxic)
    llr = toxic * np.log(bucket_rate / base_rate) + non_toxic * np.log(
        (1 - bucket_rate) / (1 - base_rate)
    )
    return buckets[(bucket_rate > base_rate) & (llr >= _MIN_LIKELIHOOD_RATIO_STAT)]


def cue_counts(texts: pa.Array, reader: Deobfuscator, cues: np.ndarray) -> pa.Array:
    """Return each text's sparse feature counts as (index into ``cues``, count) pairs."""
    phrases = reader.read(texts)
    phrase_indices, buckets = map(
        np.concatenate, zip(*hash_char_ngrams(phrases.distinct, _FEATURE_NGRAM_ORDERS))
    )
    is_feature = np.isin(buckets, cues)
    phrase_indices = phrase_indices[is_feature]
    feature_indices = np.searchsorted(cues, buckets[is_feature])
    sizes = np.bincount(phrase_indices, minlength=len(phrases.distinct))
    features = list_array(
        feature_indices[np.argsort(phrase_indices)], sizes_to_offsets(sizes)
    ).take(phrases.index)
    keys = (
        np.repeat(phrases.owners, sizes[phrases.index]) << 32
        | features.flatten().to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)
    entries = pa.StructArray.from_arrays(
        [keys.astype("i4"), counts.astype("i4")], ["cue", "n"]
    )
    return list_array(entries, np.searchsorted(keys >> 32, np.arange(len(texts) + 1)))


def fit_hazard_weights(
    toxic_entries: pa.Array, non_toxic_counts: np.ndarray, num_non_toxic_docs: int
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and base hazard by penalised maximum likelihood.

    Non-toxic documents enter the likelihood only through their total count of each feature. The
    problem is convex. Each multiplicative update scales a weight by a power of the ratio between
    the positive and negative terms of its gradient.
    """
    doc_indices = pc.list_parent_indices(toxic_entries).to_numpy()
    feature_indices, counts = (
        column.to_numpy() for column in toxic_entries.flatten().flatten()
    )
    weights = np.full(len(non_toxic_counts), 0.01)
    base_hazard = 0.01
    for _ in range(_FIT_ITERATIONS):
        hazards = base_hazard + np.bincount(
            doc_indices, weights[feature_indices] * counts, len(toxic_entries)
        )
        hazard_grad = np.exp(-hazards) / -np.expm1(-hazards)
        positive_grad = np.bincount(
            feature_indices, hazard_grad[doc_indices] * counts, len(weights)
        )
        negative_grad = non_toxic_counts + _NON_TOXIC_PRIOR + _L2_PENALTY * weights
        weights *= np.clip((positive_grad / negative_grad) ** _STEP_EXPONENT, 0.5, 1.3)
        base_hazard *= (hazard_grad.sum() / (num_non_toxic_docs + 1)) ** _STEP_EXPONENT
    return weights, float(base_hazard)
