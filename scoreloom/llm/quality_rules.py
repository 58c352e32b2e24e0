"""Document quality filtering based on heuristic rules and similarity to trusted text.

Unigrams (words or punctuation runs) and bigrams are hashed into buckets. Trusted text and the raw
corpus each define a multinomial over the buckets, and a document's score is its mean log-likelihood
ratio between the two (Xie et al., "Data selection for language models via importance resampling",
2023). Only built-in Spark functions are used, so no Python runs on the executors.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.sources.workspace import materialize_with_metrics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
NUM_BUCKETS = 1 << 14
# In nats per n-gram. Text typical of both distributions scores about 0 and should be kept. At this
# threshold, the average n-gram is 20% less likely in trusted text.
MIN_LOG_RATIO = -0.22

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
# Additive smoothing for trusted counts (scaled for raw counts), to limit the effect of rare buckets.
_SMOOTHING = 5
_POSITION_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class QualityRules:
    """Quality filter holding each bucket's log probability ratio of trusted to raw text."""

    log_ratios: list[float]

    @classmethod
    def fit(cls, corpus: DataFrame, trusted: DataFrame | Column) -> Self:
        """Fit log ratios from the n-gram counts of ``text``, collecting only one value per bucket.

        ``trusted`` is either a separate DataFrame or a predicate selecting part of the corpus.
        Without trusted text all ratios are 1, so only the heuristic rules reject documents.
        """
        if isinstance(trusted, Column):
            texts = corpus.select("text", F.lit(True), trusted)
        else:
            texts = corpus.select("text", F.lit(True), F.lit(False))
            texts = texts.union(trusted.select("text", F.lit(False), F.lit(True)))
        bucket_counts, totals = materialize_with_metrics(
            _explode_tokens(texts.toDF("text", "raw", "trusted"))
            .where(F.col("token").isNotNull())
            .withColumn("bucket", F.explode(F.array(*_ngram_buckets())))
            .groupBy("bucket")
            .agg(
                F.count_if("raw").alias("raw"), F.count_if("trusted").alias("trusted")
            ),
            raw=F.zeroifnull(F.sum("raw")),
            trusted=F.zeroifnull(F.sum("trusted")),
        )
        expected = F.col("raw") * (totals["trusted"] / max(totals["raw"], 1))
        log_ratio = F.log((F.col("trusted") + _SMOOTHING) / (expected + _SMOOTHING))
        ratio_by_bucket = dict(bucket_counts.select("bucket", log_ratio).collect())
        return cls([ratio_by_bucket.get(bucket, 0.0) for bucket in range(NUM_BUCKETS)])

    def judge(self, docs: DataFrame, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
        """Return ``doc_id``, quality metrics and a ``kept`` flag for each input row.

        ``n_words`` and ``word_chars`` count the words and their code points, ``n_symbols`` the
        characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that repeat an earlier line,
        and ``n_repeat_words`` the words covered by trigrams that occur more than once.
        ``base_failed`` flags too few words or too many repeated words. A document is kept if it
        passes these rules and its ``log_ratio`` is at least ``min_log_ratio``.

        Null or empty text gets 0 for every metric and fails. Duplicate rows are preserved, and
        other columns are ignored. Only the metrics are shuffled, as one row per document.
        """
        without_symbols = F.regexp_replace("text", _SYMBOL_PATTERN, "")
        counts = {
            "n_words": F.size("words"),
            "word_chars": F.length(F.array_join("words", "")),
            "n_symbols": F.octet_length("text") - F.octet_length(without_symbols),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": F.size("repeated"),
        }
        lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        metrics_df = (
            _with_repeated_positions(texts.withColumn("words", _matches(_WORD_PATTERN)))
            .withColumns({"lines": lines, "text_hash": F.xxhash64("text")})
            .withColumns({name: count.cast("long") for name, count in counts.items()})
        )
        # Row aggregation uses codegen and is several times faster than aggregating within an array.
        scored_df = (
            _explode_tokens(metrics_df)
            .groupBy("doc_id", "text_hash", *counts)
            .agg(
                F.zeroifnull(F.avg(self._pair_log_ratio())).alias("log_ratio"),
                F.count_if("is_first").cast("int").alias("copies"),
            )
        )
        n_words = F.col("n_words")
        is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
        # Exploding the array restores duplicate rows and also blocks predicate pushdown. If a
        # downstream filter were pushed below it, the whole text would be re-split for each word.
        metrics = F.inline(F.array_repeat(F.struct(*counts, "log_ratio"), "copies"))
        return (
            scored_df.select("doc_id", metrics)
            .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
            .withColumn(
                "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
            )
            .select("doc_id", *counts, "base_failed", "kept", "log_ratio")
        )

    def _pair_log_ratio(self) -> Column:
        # Constant folding makes this one array literal, much faster than a literal per bucket.
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        unigram, bigram = _ngram_buckets()
        return F.when(
            F.col("token").isNotNull(), (lookup[unigram] + lookup[bigram]) / 2
        )


def _explode_tokens(texts: DataFrame) -> DataFrame:
    """Explode text into ``token`` and ``next`` rows. Empty text still gets an ``is_first`` row."""
    zipped = F.arrays_zip("tokens", _skip_first("tokens", 1), F.lit([True]))
    tokenized_df = texts.withColumn("tokens", _matches(_TOKEN_PATTERN))
    return tokenized_df.select("*", F.inline(zipped).alias("token", "next", "is_first"))


def _ngram_buckets() -> list[Column]:
    """Return a token's unigram and bigram hash buckets, which are equal for the last token."""
    return [
        F.hash(*gram).bitwiseAND(NUM_BUCKETS - 1)
        for gram in (["token"], ["token", "next"])
    ]


def _matches(pattern: str) -> Column:
    return F.regexp_extract_all("text", F.lit(pattern), 0)


def _skip_first(array: Column | str, n: int) -> Column:
    return F.slice(array, 1 + n, F.size(array))


def _zip_with_next(
    array: Column | str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each array element and its successor, which is null for the last one."""
    return F.zip_with(array, _skip_first(array, 1), func)


def _with_repeated_positions(texts: DataFrame) -> DataFrame:
    """Add ``repeated``, the positions of ``words`` covered by trigrams that occur more than once.

    Sorting makes duplicates adjacent, but sorting strings is slow. Trigrams are therefore sorted as
    longs first (hash in the high bits, position in the low bits), and only those with equal hashes
    are compared as strings.
    """

    def pack_key(trigram_hash: Column, pos: Column) -> Column:
        return F.shiftleft(trigram_hash, 32).bitwiseOR(pos)

    def decode_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(_POSITION_MASK).cast("int")
        trigram = F.concat_ws(
            " ", *[F.get("words", index) for index in (pos, pos + 1, pos + 2)]
        )
        return F.struct(trigram.alias("window"), pos.alias("at"))

    def find_duplicates(
        col_name: str, is_match: Callable[[Column, Column], Column]
    ) -> Column:
        pairs = _zip_with_next(
            col_name, lambda a, b: F.when(is_match(a, b), F.array(a, b))
        )
        return F.flatten(F.array_compact(pairs))

    # The last two trigrams are incomplete, so they never match another one.
    bigram_hashes = _zip_with_next("words", lambda a, b: F.xxhash64(a, b))
    trigram_hashes = F.zip_with(
        bigram_hashes, _skip_first("words", 2), lambda a, b: F.xxhash64(a, b)
    )
    candidates = F.array_distinct(
        find_duplicates("numbers", lambda a, b: a.bitwiseOR(_POSITION_MASK) >= b)
    )
    starts = F.array_distinct(
        find_duplicates("suspects", lambda a, b: a.window == b.window).at
    )
    positions = F.flatten(
        F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return (
        texts.withColumn("numbers", F.sort_array(F.transform(trigram_hashes, pack_key)))
        .withColumn("suspects", F.sort_array(F.transform(candidates, decode_trigram)))
        .withColumn("repeated", F.array_distinct(positions))
    )
