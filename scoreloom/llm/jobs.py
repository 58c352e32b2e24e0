"""Jobs that run each operator on a folder of Parquet tables and return a verifiable summary.

The tables are ``documents``, their ``labels``, the ``benchmark`` used for decontamination, raw
``pages`` and ``conversations``. The vocabulary directory defaults to ``TOKENIZER_DIR``.
"""

import hashlib
import string
from collections.abc import Iterator
from itertools import groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scoreloom.llm import toxicity
from scoreloom.llm.bpe import BytePairCodec
from scoreloom.llm.chat import ChatTemplate, parse_turns
from scoreloom.llm.decontamination import find_contamination
from scoreloom.llm.line_dedup import LineDeduplicator
from scoreloom.llm.periodic_runs import collapse_runs, remove_repeats
from scoreloom.llm.prefix_trie import PrefixTrie, drop_prefix_conversations
from scoreloom.llm.quality_classifier import QualityClassifier
from scoreloom.llm.quality_rules import QualityRules
from scoreloom.llm.sharding import ShardedCorpus, stored_size
from scoreloom.llm.simhash import near_duplicate_groups
from scoreloom.llm.site_style import extract_main_text
from scoreloom.llm.tasks import rows_to_batches, iter_rows
from scoreloom.llm.token_store import TokenStore
from scoreloom.llm.vocabulary import get_vocabulary_path
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.sources.workspace import new_scratch_path

MERGE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
QUALITY_THRESHOLD = 0.7
NUM_SHARDS = 16
SHARD_BALANCE = "bytes"
SHARD_DIMENSIONS = ["lang", "source", "n_chars"]

# Ids of conversations ending at the same node are serialised in chunks of up to 2 ** _ID_RUN_BITS.
_ID_RUN_BITS = 10
_ENDING_DIGEST_SCHEMA = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})

# DuckDB SQL equivalent of benchmark_overlap. Assumes that document ids are unique.
BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
starts AS (SELECT *, generate_subscripts(words, 1) AS start FROM texts),
windows AS (
    SELECT DISTINCT item_id, words[start:start + 9] AS run FROM starts
    WHERE doc_id IS NULL AND (start = 1 OR start + 9 <= len(words))),
runs AS (
    SELECT doc_id, start, words[start:start + size - 1] AS run
    FROM starts, (SELECT DISTINCT len(run) AS size FROM windows) WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + len(run))) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the corpus, holding out 20% of the labels for evaluation."""
    return toxicity.ToxicityModel.fit(
        docs, _select_training_labels(labels, "toxic", _toxicity_holdout())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability after normalising obfuscated words."""
    docs = read(spark, folder, "documents")
    scores = fit_toxicity(docs, read(spark, folder, "labels")).score(docs)
    return _select_predictions(scores, _toxicity_holdout(), toxicity.THRESHOLD)


def byte_pair_round_trip(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(
        spark, get_vocabulary_path(MERGE_RANKS_FILE, vocabularies)
    )
    docs = read(spark, folder, "documents")
    round_trips = docs.select("doc_id", codec.round_trip("text").alias("trip"))
    return round_trips.select("doc_id", "trip.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 75% of the labels.

    Recorded length is the only metadata feature, to avoid bias against a whole language or source.
    """
    docs = read(spark, folder, "documents")
    is_held_out = _assign_fold(4) == 2
    labels = _select_training_labels(
        read(spark, folder, "labels"), "quality", is_held_out
    )
    classifier = QualityClassifier.fit(
        docs, labels, metadata=[F.floor(F.log2("n_chars"))]
    )
    return _select_predictions(classifier.score(docs), is_held_out, QUALITY_THRESHOLD)


def chat_sequences(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Tokenize the conversations, with a loss mask that selects the assistant turns."""
    template = ChatTemplate.from_file(
        spark, get_vocabulary_path(TOKENIZER_FILE, vocabularies)
    )
    return template.format(read(spark, folder, "conversations"))


def chat_digests(turns: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """Format conversations, then return digests of the parsed turns and the text under the loss mask.

    ``turns_sha256`` hashes each turn as its role, a newline, its text and another newline.
    """
    template = ChatTemplate.from_file(
        turns.sparkSession, get_vocabulary_path(TOKENIZER_FILE, vocabularies)
    )
    turn_strs = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return (
        template.with_loss_texts(template.format(turns))
        .withColumns(
            {"turns": parse_turns("formatted"), "loss": F.array_join("loss_texts", "")}
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turn_strs, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the documents that pass the quality rules and resemble those labelled as good."""
    docs = read(spark, folder, "documents")
    is_good = F.col("quality") == 1
    positives = (
        read(spark, folder, "labels")
        .where(is_good)
        .select("doc_id", "quality")
        .distinct()
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(positives), "doc_id", "left"
    )
    return QualityRules.fit(labelled, trusted=is_good).judge(docs)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that recur across the corpus from each document."""
    return LineDeduplicator().deduplicate(read(spark, folder, "documents"))


def stored_tokens(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, and read back each document's location and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    tokenizer_path = get_vocabulary_path(TOKENIZER_FILE, vocabularies)
    store.write(read(spark, folder, "documents"), tokenizer_path, END_OF_DOCUMENT_ID)
    return (
        store.documents(packed=True).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    overlap = find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def collapsed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's periodic runs and its text with each run collapsed to one period."""
    return collapse_runs(read(spark, folder, "documents"))


def documents_without_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repetition loops from the documents, preserving layout, and recompute ``n_chars``."""
    docs = remove_repeats(read(spark, folder, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text.

    Ties go to the first run. ``exponent_milli`` is that run's number of periods times 1000.
    """
    max_length = F.array_max(F.col("runs.length"))
    run_strs = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return (
        collapse_runs(docs)
        .withColumn(
            "run",
            F.get("runs", F.array_position("runs.length", max_length).cast("int") - 1),
        )
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "run.*",
            F.expr("1000 * run.length div run.period").alias("exponent_milli"),
            F.sha2(F.array_join(run_strs, ""), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each turn prefix, the number of conversations sharing it and the tokens saved."""
    return PrefixTrie.build(read(spark, folder, "conversations")).nodes


def conversation_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many leading turns each conversation shares with an earlier one, and what is new."""
    return PrefixTrie.build(read(spark, folder, "conversations")).reuse()


def longest_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Drop conversations that are a duplicate or a prefix of another."""
    return drop_prefix_conversations(read(spark, folder, "conversations"))


def prefix_digests(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return the prefix trie's nodes, each identified by its smallest ``conv_id`` and its depth.

    ``ends_sha256`` hashes the sorted, comma-separated ids of the conversations ending at the node.
    """
    trie = PrefixTrie.build(turns, conv_ids)
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    ending_digests = (
        trie.endings.dropna()
        .groupBy("node", F.shiftright("conv_id", _ID_RUN_BITS).alias("run"))
        .agg(ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "run")
        .mapInArrow(_digest_endings, from_arrow_schema(_ENDING_DIGEST_SCHEMA))
    )
    return trie.nodes.join(ending_digests, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as Hilbert-ordered shards, and read back each document's shard and slot."""
    corpus = ShardedCorpus(spark, new_scratch_path(spark, "shards"))
    corpus.write(
        read(spark, folder, "documents"), SHARD_DIMENSIONS, NUM_SHARDS, SHARD_BALANCE
    )
    return corpus.read().select(
        "doc_id",
        stored_size().alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit(SHARD_BALANCE).alias("law"),
        "shard",
        "slot",
        # Only purely key-based sharding can predict a row's shard after the shard count grows.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _digest_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's id chunks incrementally and in order, since SHA-256 is sequential."""

    def digest_node(node: bytes, chunks: Iterator[dict]) -> tuple:
        hasher = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            hasher.update(f",{chunk['ids']}".encode())
        return node, hasher.hexdigest()

    chunks_by_node = groupby(iter_rows(batches), itemgetter("node"))
    return rows_to_batches(starmap(digest_node, chunks_by_node), _ENDING_DIGEST_SCHEMA)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _toxicity_holdout() -> Column:
    return _assign_fold(5) == 0


def _select_training_labels(
    labels: DataFrame, label_col: str, is_held_out: Column
) -> DataFrame:
    return labels.where(~is_held_out).select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
