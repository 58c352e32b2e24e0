"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the output of the previous stage, and the input table directory.
All but the last preserve the input columns. See each operator for how it handles null and empty
texts, duplicate rows and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm import decontamination, jobs, simhash
from scoreloom.llm.bpe import BytePairCodec
from scoreloom.llm.line_dedup import LineDeduplicator
from scoreloom.llm.tasks import readable
from scoreloom.llm.vocabulary import get_vocabulary_path
from scoreloom.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``labels``. Empty texts are kept."""
    return jobs.fit_toxicity(docs, jobs.read(spark, folder, "labels")).drop_toxic(docs)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove recurring lines and drop documents left empty or with too little text.

    Near-duplicates are detected on the full texts first, since removing lines could hide them from
    the next stage. ``n_chars`` is recomputed if the column exists.
    """
    deduped_df = LineDeduplicator().rewrite(
        docs, copies=simhash.find_near_duplicates(docs)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table. Empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read(spark, folder, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize each text into ``ids`` (empty for null) and check that they decode back to it."""
    codec = BytePairCodec.from_file(spark, get_vocabulary_path(jobs.MERGE_RANKS_FILE))
    round_trip_df = docs.select(
        "doc_id", "text", codec.round_trip("text").alias("trip")
    )
    return round_trip_df.select(
        "doc_id",
        "trip.ids",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        (F.col("trip.decoded") == readable("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_pair_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
