"""Shared helpers for corpus operators: row keys and labelled sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.sources.workspace import materialize


def row_key() -> Column:
    """Return a key that identifies a document even if its id is null or reused.

    Only duplicate rows share a key. Keys sort by ``doc_id``, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name clashes."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, size: int, **inputs: Column
) -> DataFrame:
    """Materialize a sample of up to ``size`` documents: ``doc_id``, ``label`` and ``inputs``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other rows are ignored, and an id with
    both labels counts as 1. The sample takes the labelled ids in the corpus with the lowest hashes,
    so it does not depend on partitioning. The result is deduplicated by ``doc_id``.
    """
    sampled_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    inputs_struct = F.struct(
        *[column.alias(name) for name, column in inputs.items()]
    ).alias("inputs")
    return materialize(
        docs.select("doc_id", inputs_struct)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("inputs").alias("inputs"))
        .select("doc_id", "label", "inputs.*")
    )
