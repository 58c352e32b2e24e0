"""Assign a template to every line of a corpus, partitioning the work by template tree leaf.

Lines are shuffled once by leaf, and each leaf is mined in a streaming pass. Leaves too heavy for
that are detected up front. Their lines are salted across all tasks and left unassigned, as are
lines that overflow a leaf's capacity. The unassigned lines are then mined in parallel rounds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from scoreloom.llm.crowded_leaves import assign_templates
from scoreloom.llm.tasks import make_text_udf
from scoreloom.llm.template_tree import Leaf, leaf_path, tokens_of
from scoreloom.operators.joins import skew_join
from scoreloom.sources.workspace import materialize, materialize_with_metrics

# Bounds the broadcast size: a heavy leaf must hold at least 1 / MAX_HEAVY_LEAVES of the tokens.
MAX_HEAVY_LEAVES = 1 << 20

_PARSED_LINE_TYPE = pa.struct(
    {"leaf": pa.int64(), "line": pa.int64(), "tokens": pa.int64()}
)


@dataclass(frozen=True)
class TemplateMiner:
    """Clusters similar lines into templates. Lines are similar if they have the same token count,
    share their first ``depth`` tokens, and match in at least a ``similarity`` fraction of positions.

    Lines in a leaf are processed in hash order, so the choice of cluster representatives does not
    depend on input order or partitioning. A task holds at most ``leaf_tokens`` tokens of a leaf.
    Larger leaves are distributed across tasks, so this setting does not affect the result.
    """

    depth: int = 2
    similarity: float = 0.7
    leaf_tokens: int = 50_000

    def mine(self, lines: DataFrame) -> DataFrame:
        """Map rows of ``key``, ``at`` and ``text`` to ``key``, ``at``, ``tokens`` and ``template``.

        A template's id is the hash of its representative line. Lines without tokens are dropped.
        """
        parse_udf = make_text_udf(lines.sparkSession, self._parse, _PARSED_LINE_TYPE)
        parsed = lines.withColumn("parsed", parse_udf("text")).select(
            "key", "at", "text", "parsed.*"
        )
        parsed = parsed.where(F.col("tokens") > 0)
        flagged = parsed.join(F.broadcast(self._heavy_leaves(parsed)), "leaf", "left")
        mined, metrics = materialize_with_metrics(
            flagged.repartition(
                "leaf", F.when(F.col("is_heavy"), F.xxhash64("key", "at"))
            )
            .sortWithinPartitions("leaf", "line")
            .mapInArrow(self._mine_leaves, parsed.schema.toNullable()),
            undecided=F.count("text"),
        )
        columns = ["key", "at", "tokens"]
        assigned = mined.where(F.col("leaf").isNull()).select(
            *columns, F.col("line").alias("template")
        )
        if not metrics["undecided"]:
            return assigned
        unassigned = mined.where(F.col("leaf").isNotNull())
        unique_lines = materialize(
            unassigned.select("leaf", "line", "text").dropDuplicates(["line"])
        )
        assignments = assign_templates(unique_lines, self.depth, self.similarity)
        resolved = skew_join(unassigned, assignments, "line", "left")
        return assigned.union(resolved.select(*columns, F.coalesce("template", "line")))

    def _heavy_leaves(self, parsed: DataFrame) -> DataFrame:
        leaf_sizes = parsed.groupBy("leaf").agg(F.sum("tokens").alias("tokens"))
        oversized, metrics = materialize_with_metrics(
            leaf_sizes.where(F.col("tokens") > self.leaf_tokens),
            tokens=F.zeroifnull(F.sum("tokens")),
        )
        heavy = oversized.where(F.col("tokens") >= metrics["tokens"] / MAX_HEAVY_LEAVES)
        return heavy.select("leaf", F.lit(True).alias("is_heavy"))

    def _parse(self, texts: pa.Array) -> pa.Array:
        hash_fn, depth = xxh3_64_intdigest, self.depth
        parsed = [
            (hash_fn(leaf_path(tokens, depth)), hash_fn(b" ".join(tokens)), len(tokens))
            for tokens in map(tokens_of, texts.cast(pa.large_binary()).to_numpy(False))
        ]
        columns = np.array(parsed, np.uint64).view(np.int64).T
        return pa.StructArray.from_arrays(list(columns), type=_PARSED_LINE_TYPE)

    def _mine_leaves(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``line`` with its template id. Only unassigned rows keep ``leaf`` and ``text``."""
        leaf_id, leaf = None, None
        for batch in batches:
            leaf_ids = batch["leaf"].to_numpy()
            texts = batch["text"].cast(pa.large_binary())
            runs = pc.run_end_encode(batch["line"])
            templates = runs.values.to_pylist()
            run_lengths = np.diff(runs.run_ends, prepend=0)
            rows = np.cumsum(run_lengths) - 1
            is_heavy = batch["is_heavy"].is_valid()
            # A leaf's only line is its own template, but a leaf may span batch boundaries.
            same_leaf = (
                np.diff(leaf_ids[rows], prepend=leaf_ids[0], append=leaf_ids[-1]) == 0
            )
            needs_mining = (same_leaf[:-1] | same_leaf[1:]) & ~is_heavy.to_numpy(False)[
                rows
            ]
            for i in np.flatnonzero(needs_mining).tolist():
                row = rows[i]
                if leaf_ids[row] != leaf_id:
                    leaf_id = leaf_ids[row]
                    leaf = Leaf(self.depth, self.similarity, self.leaf_tokens)
                templates[i] = leaf.add(templates[i], tokens_of(texts[row].as_py()))

            templates = pa.array(templates, pa.int64()).take(
                np.repeat(np.arange(len(rows)), run_lengths)
            )
            is_unassigned = pc.or_(is_heavy, templates.is_null())
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "at": batch["at"],
                    "text": pc.if_else(is_unassigned, batch["text"], None),
                    "leaf": pc.if_else(is_unassigned, batch["leaf"], None),
                    "line": pc.coalesce(templates, batch["line"]),
                    "tokens": batch["tokens"],
                }
            )
