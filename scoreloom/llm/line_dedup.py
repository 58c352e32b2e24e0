"""Remove lines that recur across documents, either verbatim or with variable fields.

The query plan is the same at any scale. Lines are shuffled once to assign templates, which are then
counted by hash alone, and documents are shuffled once to join them with their line removals.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.corpus import with_row_key, row_key
from scoreloom.llm.edited_copies import find_edited_copies
from scoreloom.llm.line_templates import TemplateMiner
from scoreloom.llm.tasks import readable, make_text_udf
from scoreloom.llm.template_tree import WILDCARD, tokens_of
from scoreloom.operators.joins import skew_join
from scoreloom.sources.workspace import materialize, eager_shuffle_cleanup

_TOKEN_LIST_TYPE = pa.list_(pa.string())


@dataclass(frozen=True)
class LineDeduplicator(TemplateMiner):
    """Drops lines whose template occurs in at least ``min_documents`` documents.

    A template's *source* is the document with the smallest ``doc_id`` that contains it. With
    ``keep_first``, the source keeps its lines, so one copy of a widely duplicated text survives.
    An overlap of more than ``passage_tokens`` tokens is unlikely to be chance, so a document's
    lines from one source are also dropped if they exceed that total, in one line or across many.

    Lines without tokens are always kept, and null text stays null. Duplicate rows count as one
    document and get the same result. Rows that share only an id, or have none, count separately.
    """

    min_documents: int = 5
    keep_first: bool = True
    passage_tokens: int = 50
    max_copied: float = 0.8

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the remaining ``text`` and the ``n_dropped`` line count for each row."""
        return _apply_line_removals(
            docs.select("doc_id", "text"), self._stored_cuts(docs)
        ).select(
            "row.doc_id",
            "row.text",
            F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
        )

    def rewrite(self, docs: DataFrame, copies: DataFrame | None = None) -> DataFrame:
        """Remove duplicate lines from ``text``, preserving all other columns.

        A document is dropped if the removals leave no words, or only fragments of a copy: that is,
        if its overlap with one source is at least ``max_copied`` of both documents. Overlap is
        first measured in whole lines. To catch copies with edited lines, the full text is also
        compared by word shingles with the source of its longest passage that exceeds
        ``1 - max_copied`` of that source.

        ``copies`` optionally lists near-duplicates that a later step will remove, as ``key`` and
        ``original``. They are excluded from template counts and never modified. If the original
        loses lines, its copies might no longer be detected, so they are dropped here.
        """
        removals = self._stored_cuts(docs, ignored=copies)
        candidates = removals.where(F.col("source").isNotNull()).select("key", "source")
        with eager_shuffle_cleanup(docs.sparkSession):
            to_drop = edited = materialize(
                find_edited_copies(docs, candidates, self.max_copied)
            )
        if copies is not None:
            changed = removals.select(F.col("key").alias("original"))
            to_drop = edited.union(
                skew_join(copies, changed, "original", "left_semi").select("key")
            )
        removals = removals.join(edited, "key", "left_anti").unionByName(
            to_drop.withColumn("copied", F.lit(float("inf"))), allowMissingColumns=True
        )
        remaining = F.regexp_count("row.text", F.lit(r"\S+"))
        copied = F.col("copied")
        should_keep = (remaining > 0) & (
            copied < self.max_copied * (copied + remaining)
        )
        return (
            _apply_line_removals(docs, removals)
            .where(copied.isNull() | should_keep)
            .select("row.*")
        )

    def recurring_templates(self, docs: DataFrame) -> DataFrame:
        """Return each frequent or passage-length shared ``template`` with its ``documents`` count."""
        lines = _lines(docs)
        occurrences = self.mine(lines)
        is_passage = F.col("tokens") > self.passage_tokens
        recurring = materialize(
            self._shared(occurrences).where(F.col("is_frequent") | is_passage)
        )
        matches = (
            skew_join(occurrences, recurring, "template")
            .distinct()
            .join(lines, ["key", "at"])
        )
        tokens = make_text_udf(docs.sparkSession, _tokenize_lines, _TOKEN_LIST_TYPE)(
            "text"
        )
        constant_token = F.when(F.min("token") == F.max("token"), F.min("token"))
        pattern = F.array_join(
            F.sort_array(F.collect_list(F.struct("at", "token"))).token, " "
        )
        return (
            matches.select(
                "template", "documents", F.posexplode(tokens).alias("at", "token")
            )
            .groupBy("template", "documents", "at")
            .agg(constant_token.otherwise(WILDCARD.decode()).alias("token"))
            .groupBy("template", "documents")
            .agg(pattern.alias("spelled"))
            .select(F.col("spelled").alias("template"), "documents")
        )

    def _stored_cuts(
        self, docs: DataFrame, ignored: DataFrame | None = None
    ) -> DataFrame:
        with eager_shuffle_cleanup(docs.sparkSession):
            occurrences = self.mine(_lines(docs))
            included = (
                occurrences
                if ignored is None
                else occurrences.join(ignored, "key", "left_anti")
            )
            return materialize(self._cuts(included))

    def _shared(self, occurrences: DataFrame) -> DataFrame:
        """Return the templates that occur in multiple documents, each with its ``source``."""
        return (
            _distinct_template_docs(occurrences)
            .groupBy("template", "tokens")
            .agg(F.count("*").alias("documents"), F.min("key").alias("source"))
            .withColumn("is_frequent", F.col("documents") >= self.min_documents)
            .where(F.col("is_frequent") | (F.col("documents") > 1))
        )

    def _cuts(self, occurrences: DataFrame) -> DataFrame:
        """Return the ``dropped`` line numbers and ``copied`` token count for each affected ``key``.

        ``source`` is the document it may be an edited copy of, or null if there is none.
        """

        def collect_flat(line_numbers: Column) -> Column:
            return F.flatten(F.collect_list(line_numbers))

        line_nums = F.col("at")
        is_passage = F.sum("tokens") > self.passage_tokens
        frequent_lines = collect_flat(F.when(F.col("is_frequent"), line_nums))
        by_source = (
            skew_join(
                occurrences,
                self._shared(occurrences).drop("tokens").hint("merge"),
                "template",
            )
            .where((F.col("key") != F.col("source")) | (not self.keep_first))
            .groupBy("key", "source", "template", "tokens", "is_frequent")
            .agg(F.collect_set(line_nums).alias("at"))
            .groupBy("key", "source")
            .agg(
                F.when(is_passage, collect_flat(line_nums))
                .otherwise(frequent_lines)
                .alias("at"),
                F.when(is_passage, F.sum("tokens")).otherwise(0.0).alias("copied"),
            )
            .where(F.size(line_nums) > 0)
        )
        sizes = (
            _distinct_template_docs(occurrences)
            .groupBy("key")
            .agg(F.sum("tokens"))
            .toDF("source", "size")
        )
        is_full_copy = F.col("copied") >= self.max_copied * F.col("size")
        copied = F.max(F.when(is_full_copy, F.col("copied")).otherwise(0.0))
        has_large_overlap = F.col("copied") > (1 - self.max_copied) * F.col("size")
        is_other_doc = F.col("key") != F.col("source")
        candidate = F.when(
            has_large_overlap & is_other_doc, F.struct("copied", "source")
        )
        by_key = skew_join(by_source, sizes, "source").groupBy("key")
        removals = by_key.agg(
            collect_flat(line_nums), copied, F.max(candidate)["source"]
        )
        return removals.toDF("key", "dropped", "copied", "source")


def _distinct_template_docs(occurrences: DataFrame) -> DataFrame:
    return occurrences.select("template", "tokens", "key").distinct()


def _lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select(
        row_key().alias("key"), F.split(readable("text"), "\n").alias("lines")
    )
    return keyed.select("key", F.posexplode("lines").alias("at", "text"))


def _apply_line_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Left-join each ``row`` to its removals and delete the dropped lines from its text."""

    def remove_dropped_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    # Bind the lines as a lambda argument so the text is split once, not at each use.
    cleaned_text = F.transform(
        F.array(F.split("row.text", "\n")), remove_dropped_lines
    )[0]
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(cleaned_text)
    joined = with_row_key(docs).join(removals.hint("merge"), "key", "left")
    return joined.withColumn("row", F.col("row").withField("text", text))


def _tokenize_lines(texts: pa.Array) -> pa.Array:
    return pa.array(
        list(map(tokens_of, texts.cast(pa.large_binary()).to_pylist())),
        _TOKEN_LIST_TYPE,
    )
