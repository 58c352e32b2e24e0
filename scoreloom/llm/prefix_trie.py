"""Build a trie of conversation prefixes and measure the tokens saved by prefix sharing.

Turns are hashed before any shuffle, so no text is shuffled. Conversations are split into segments.
A segment's *key* is the id of the preceding prefix (its *stem*) followed by its own turn ids, and
its last node is its *tip*. Distinct keys are sorted and split into chunks of bounded size, and each
chunk is loaded into an adaptive radix tree. Duplicate conversations therefore share their keys, and
both very long conversations and very common prefixes are spread over as many tasks as needed.

Only nodes on a chunk's first and last key can also appear in other chunks. Each chunk receives the
preceding key and skips whatever that key has already counted, so a node's partial aggregates can
simply be summed. Totals for the descendants of each tip are precomputed and joined onto its key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scoreloom.llm.radix_tree import RadixTree, common_prefix_length
from scoreloom.llm.tasks import rows_to_batches, ship_library, slices
from scoreloom.llm.turn_segments import ID_BYTES, build_turn_segments
from scoreloom.operators.joins import skew_join
from scoreloom.operators.ordering import OrderedRows
from scoreloom.sources.workspace import materialize

# Approximate turns per radix tree, and maximum turns per segment row. Neither affects the results.
TREE_TURNS = 1 << 16
SEGMENT_TURNS = 1 << 8

_SUBTREE_TOTAL_COLUMNS = ["n_leaves", "saved_tokens"]
_DESCENDANT_COLUMNS = ["n_children", *_SUBTREE_TOTAL_COLUMNS]
_TOTAL_COLUMNS = ["n_convs", *_DESCENDANT_COLUMNS]
_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "parent": pa.binary(),
        **dict.fromkeys(
            ["depth", "tokens", "conv_id", "parent_conv_id", *_TOTAL_COLUMNS],
            pa.int64(),
        ),
        **dict.fromkeys(["on_edge", "is_stem"], pa.bool_()),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct prefix of turns, including the empty prefix.

    A node's *members* are the conversations that start with its prefix. The columns are:

    - ``node`` and ``parent``: ids derived only from the turns. The root's parent is null.
    - ``depth`` and ``tokens``: the number of turns in the prefix and the size of the last turn.
    - ``conv_id`` and ``parent_conv_id``: the smallest member id of the node and of its parent.
    - ``n_convs``, ``n_children`` and ``n_leaves``: counts of members, children and subtree leaves.
    - ``saved_tokens``: the sum of ``(n_convs - 1) * tokens`` over the node's subtree.

    ``endings`` maps each ``conv_id`` to the ``node`` that represents the full conversation.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        tokens: Column | None = None,
        tree_turns: int = TREE_TURNS,
        segment_turns: int = SEGMENT_TURNS,
    ) -> Self:
        """Build the trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

        ``conv_ids`` may list additional conversations, which have no turns and end at the root.
        ``tokens`` computes a turn's size from its role and text (default: the text's UTF-8 length).

        Turns are ordered by ``turn``, nulls first, with ties broken by role and then hash. Duplicate
        rows count as repeated turns, and a null role or text is treated as empty. Rows with a null
        ``conv_id`` form one conversation, and a node's ``conv_id`` is null only if that is its sole
        member. Texts and conversations may be any length. Other columns are ignored. If there are no
        conversations, the trie has no nodes.
        """
        ship_library(turns.sparkSession)
        tokens = F.octet_length("text") if tokens is None else tokens
        segments = build_turn_segments(turns, conv_ids, tokens, segment_turns)
        keys = _deduplicate_segments(segments)
        if not segments.where("continues").isEmpty():
            keys = keys.join(
                _aggregate_descendant_totals(segments, tree_turns), "tip", "left"
            )
        # A non-root stem is already counted as the last node of the previous segment.
        is_counted = ~F.col("is_stem") | (F.col("depth") == 0)
        partial_nodes = materialize(
            _build_partial_nodes(keys, tree_turns).where(is_counted).drop("is_stem")
        )
        endings = segments.where(~F.col("continues")).select(
            "conv_id", F.col("tip").alias("node")
        )
        return cls(_merge_partial_nodes(partial_nodes), endings)

    def reuse(self) -> DataFrame:
        """Return each ``conv_id``'s prefix reuse against conversations with smaller ids (nulls last).

        The first ``reused_turns`` of its ``n_turns`` are also a prefix of one of those conversations,
        so they can be served from a prefix cache and masked out of the training loss. ``new_tokens``
        is the total size of the remaining turns.
        """
        new_totals = self.nodes.groupBy(F.col("conv_id").alias("first")).agg(
            F.count_if(F.col("depth") > 0).alias("new_turns"),
            F.sum("tokens").alias("new_tokens"),
        )
        conv_lengths = skew_join(
            self.endings, self.nodes.select("node", "depth"), "node"
        )
        return conv_lengths.join(
            new_totals, F.col("conv_id").eqNullSafe(F.col("first")), "left"
        ).select(
            "conv_id",
            F.col("depth").alias("n_turns"),
            (F.col("depth") - F.zeroifnull("new_turns")).alias("reused_turns"),
            F.zeroifnull("new_tokens").alias("new_tokens"),
        )


def drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Keep the rows of one conversation per trie leaf, with all their columns.

    A log that snapshots a conversation after every turn also contains all of its prefixes. This
    drops those prefixes and deduplicates identical conversations, keeping the smallest id, so no
    sequence of turns is lost. Nulls, ties and duplicate rows follow :meth:`PrefixTrie.build`.
    """
    leaves = PrefixTrie.build(turns).nodes.where(F.col("n_children") == 0)
    leaf_conv_ids = materialize(leaves.select(F.col("conv_id").alias("first")))
    keyed_rows = turns.select(F.col("conv_id").cast("long"), F.struct("*").alias("row"))
    return keyed_rows.join(
        leaf_conv_ids, F.col("conv_id").eqNullSafe(F.col("first")), "semi"
    ).select("row.*")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("key", "tokens", "start", "tip").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.bool_or("continues").alias("continues"),
    )


def _build_partial_nodes(keys: DataFrame, tree_turns: int) -> DataFrame:
    """Compute partial aggregates for the nodes in each chunk of sorted keys."""
    return (
        OrderedRows.of(keys.drop("tip"), [], ["key"])
        .before("previous", F.max, F.col("key"))
        .rows.sortWithinPartitions("key")
        .mapInArrow(
            partial(_partial_node_batches, tree_turns=tree_turns),
            from_arrow_schema(_PARTIAL_NODE_SCHEMA),
        )
    )


def _aggregate_descendant_totals(segments: DataFrame, tree_turns: int) -> DataFrame:
    """Aggregate descendant totals for each ``tip`` that is followed by more segments.

    Segments that share a stem form a small trie, whose totals are attributed to one of its members.
    The totals below a stem are then the sum of what is attributed to its members from that stem
    onward. This takes a single running sum, however many segments deep the trie is.
    """
    continuations = segments.where(F.col("start") > 0)
    keys = _deduplicate_segments(continuations).withColumn(
        "n_children", F.col("continues").cast("long")
    )
    stem_totals = materialize(
        _build_partial_nodes(keys, tree_turns)
        .where("is_stem")
        .groupBy(F.col("node").alias("stem"))
        .agg(
            F.min("conv_id").alias("first"),
            *[F.sum(name).alias(name) for name in _DESCENDANT_COLUMNS],
        )
    )
    is_first = F.col("conv_id").eqNullSafe(F.col("first"))
    attributed = skew_join(
        continuations.select("conv_id", "start", "stem"), stem_totals, "stem"
    ).withColumns(
        {
            name: F.when(is_first, F.col(name)).otherwise(0)
            for name in _SUBTREE_TOTAL_COLUMNS
        }
    )
    ordered = OrderedRows.of(attributed, ["conv_id"], ["start"])
    for name in _SUBTREE_TOTAL_COLUMNS:
        ordered = ordered.after(f"later_{name}", F.sum, F.col(name))
    suffix_sums = {
        name: F.col(name) + F.zeroifnull(f"later_{name}")
        for name in _SUBTREE_TOTAL_COLUMNS
    }
    return materialize(
        ordered.rows.groupBy(F.col("stem").alias("tip")).agg(
            F.max("n_children").alias("n_children"),
            *[F.sum(total).alias(name) for name, total in suffix_sums.items()],
        )
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge nodes on chunk and segment boundaries, and update their children's ``parent_conv_id``."""
    min_id_aggs = [F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")]
    boundary_nodes = materialize(
        partial_nodes.where("on_edge")
        .groupBy("node", "parent", "depth", "tokens")
        .agg(*min_id_aggs, *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])
    )
    interior_nodes = partial_nodes.where(~F.col("on_edge")).drop("on_edge")
    parent_conv_ids = boundary_nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("first")
    )
    return (
        skew_join(
            interior_nodes.unionByName(boundary_nodes, allowMissingColumns=True),
            parent_conv_ids,
            "parent",
            "left",
        )
        .withColumn("parent_conv_id", F.coalesce("first", "parent_conv_id"))
        .select(interior_nodes.columns)
    )


@dataclass(slots=True)
class _Prefix:
    """One chunk's partial aggregates for a node ``level`` turns below its segment's stem.

    ``segment`` is the row of any key that passes through the node.
    """

    parent: "_Prefix | None"
    level: int
    node: int
    segment: dict | None = None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    is_new: bool = True
    on_edge: bool = False

    @property
    def tokens(self) -> int:
        return self.segment["tokens"][self.level - 1] if self.level else 0

    def end(self, segment: dict) -> None:
        """Record the key that ends at this node, with the totals of any continuation segments."""
        self.segment, self.conv_id, self.n_convs = (
            segment,
            segment["conv_id"],
            segment["n_convs"],
        )
        if segment["continues"]:
            self.on_edge = True
            for name in _DESCENDANT_COLUMNS:
                setattr(self, name, segment.get(name, 0))

    def finish(self) -> None:
        """Finalize the totals and add them to the parent. All children must be finished first."""
        self.n_leaves += self.is_new and not self.n_children
        self.saved_tokens += (self.n_convs - self.is_new) * self.tokens
        if parent := self.parent:
            parent.segment = self.segment
            parent.conv_id = min({parent.conv_id, self.conv_id} - {None}, default=None)
            parent.n_convs += self.n_convs
            parent.n_children += self.is_new
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens

    def row(self) -> tuple:
        parent = self.parent
        return (
            self.node.to_bytes(ID_BYTES),
            parent and parent.node.to_bytes(ID_BYTES),
            self.segment["start"] + self.level,
            self.tokens,
            self.conv_id,
            parent and parent.conv_id,
            *(getattr(self, name) for name in _TOTAL_COLUMNS),
            self.on_edge,
            parent is None,
        )


def _partial_node_batches(
    batches: Iterator[pa.RecordBatch], tree_turns: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turn_counts = pc.list_value_length(batch["tokens"]).to_numpy()
        for chunk in slices(batch, turn_counts + 1, tree_turns):
            yield from rows_to_batches(
                map(_Prefix.row, _build_prefix_nodes(chunk.to_pylist())),
                _PARTIAL_NODE_SCHEMA,
            )


def _build_prefix_nodes(chunk: list[dict]) -> list[_Prefix]:
    """Build the nodes for a chunk of consecutive keys, ordered by their turn ids."""
    tree = RadixTree()
    for row_idx, row in enumerate(chunk):
        tree.insert(row["key"], row_idx)

    # Skip the radix tree's root, which sits above the stems and is not a trie node.
    prefixes = []
    for parent_pos, last_id, row_idx in islice(
        tree.aligned_prefixes(ID_BYTES), 1, None
    ):
        if parent := prefixes[parent_pos - 1] if parent_pos else None:
            prefix = _Prefix(
                parent, parent.level + 1, parent.node ^ int.from_bytes(last_id)
            )
        else:
            prefix = _Prefix(None, 0, int.from_bytes(last_id))
        if row_idx is not None:
            prefix.end(chunk[row_idx])
        prefixes.append(prefix)

    boundary_node = prefixes[-1]
    while boundary_node:
        boundary_node.on_edge, boundary_node = True, boundary_node.parent
    first_key = chunk[0]["key"]
    previous_key = chunk[0]["previous"] or b""
    # The first key's nodes come first, so this slice holds those shared with the previous key.
    if shared_nodes := prefixes[
        : common_prefix_length(first_key, previous_key) // ID_BYTES
    ]:
        for prefix in shared_nodes:
            prefix.is_new, prefix.on_edge = False, True
        # The previous chunk counted its last key as a leaf; undo that if this key extends it.
        shared_nodes[-1].n_leaves -= first_key.startswith(previous_key)
    for prefix in reversed(prefixes):
        prefix.finish()
    return prefixes
