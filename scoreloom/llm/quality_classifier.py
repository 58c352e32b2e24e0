"""Supervised document quality classification with a factorisation machine."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.corpus import sample_labelled_docs
from scoreloom.llm.factorisation import (
    SPARSE_ROW_TYPE,
    train_adagrad,
    init_parameters,
    predict_proba,
)
from scoreloom.llm.quality_features import NUM_FEATURES, extract_document_features
from scoreloom.llm.tasks import broadcast_with_code, make_text_udf
from scoreloom.sources.workspace import materialize_with_metrics

SAMPLE_SIZE = 20_000
RANK = 7

_SHARD_ROWS = 2_500
_NUM_PASSES = 3
_STEPS_PER_PASS = 250


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: its parameters and the metadata columns used as features alongside the text."""

    parameters: np.ndarray
    metadata: Sequence[Column | str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column | str] = (),
        sample_size: int = SAMPLE_SIZE,
        rank: int = RANK,
    ) -> Self:
        """Fit on at most ``sample_size`` labelled documents.

        ``labels`` has ``doc_id`` and ``label`` (1 for high quality); null labels are ignored. Each
        ``metadata`` column is a categorical feature, with null as its own category. Shards are trained
        on the executors and averaged after each pass, so only parameters are collected to the driver.
        Without labels, every score is close to 0.5.
        """
        spark = docs.sparkSession
        input_cols = {"text": F.col("text"), "metadata": _hash_metadata(metadata)}
        features = make_text_udf(spark, _extract_features, SPARSE_ROW_TYPE)(
            "text", "metadata"
        )
        examples, metrics = materialize_with_metrics(
            sample_labelled_docs(docs, labels, sample_size, **input_cols).select(
                "doc_id", "label", features.alias("features")
            ),
            size=F.count("*"),
        )
        num_shards = math.ceil(metrics["size"] / _SHARD_ROWS)
        parameters = init_parameters(NUM_FEATURES, rank)
        for seed in range(_NUM_PASSES if num_shards else 0):
            parameters = _train_averaged_pass(examples, num_shards, parameters, seed)
        return cls(parameters, metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a quality ``score`` from 0 to 1 (higher is better) for each row.

        Scores the full text without a shuffle, treating null as empty. Other columns are ignored.
        """
        score_udf = make_text_udf(
            docs.sparkSession, partial(_scores, self.parameters), pa.float64()
        )
        return docs.select(
            "doc_id", score_udf("text", _hash_metadata(self.metadata)).alias("score")
        )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = [F.xxhash64(F.lit(idx), column) for idx, column in enumerate(metadata)]
    return F.array(*hashes).cast("array<long>")


def _extract_features(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
    return extract_document_features(texts, metadata_hashes).to_arrow()


def _scores(
    parameters: np.ndarray, texts: pa.Array, metadata_hashes: pa.Array
) -> pa.Array:
    return pa.array(
        predict_proba(parameters, extract_document_features(texts, metadata_hashes))
    )


def _train_averaged_pass(
    examples: DataFrame, num_shards: int, start: np.ndarray, seed: int
) -> np.ndarray:
    broadcast_params = broadcast_with_code(examples.sparkSession, start)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        features = shard["features"].combine_chunks()
        labels = shard["label"].to_numpy()
        trained_params = train_adagrad(
            broadcast_params.value, features, labels, _STEPS_PER_PASS, seed
        )
        return pa.table(
            {"first_id": shard["doc_id"][:1], "parameters": [trained_params.tobytes()]}
        )

    shard_results = (
        examples.withColumn("doc_id", F.col("doc_id").cast("long"))
        .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).alias("shard"))
        .applyInArrow(train_shard, "first_id long, parameters binary")
        .collect()
    )
    broadcast_params.unpersist()
    shard_params = [
        np.frombuffer(row.parameters, np.float32) for row in sorted(shard_results)
    ]
    return np.mean(shard_params, axis=0).reshape(start.shape)
