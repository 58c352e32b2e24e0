"""Test the conversation trie against a dict of all prefixes. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreloom.llm import jobs
from scoreloom.llm.prefix_trie import PrefixTrie, drop_prefix_conversations
from scoreloom.llm.radix_tree import RadixTree
from tests.comparing import assert_rows_equal
from tests.llm.corpora import CLASHING_COLUMN_NAMES, generate_text

SCHEMA = "conv_id long, turn long, role string, text string"
COUNT_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def reference_nodes(conversations):
    members = defaultdict(list)
    endings = defaultdict(list)
    for conv_id, turns in conversations.items():
        endings[tuple(turns)] += [] if conv_id is None else [conv_id]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves = Counter()
    saved_tokens = Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )

    def min_conv_id(node):
        return min(set(members[node]) - {None}, default=None)

    for node, ids in members.items():
        digest = hashlib.sha256(
            ",".join(map(str, sorted(endings[node]))).encode()
        ).hexdigest()
        totals = len(ids), children[node], leaves[node], saved_tokens[node]
        yield min_conv_id(node), len(node), (
            min_conv_id(node[:-1]) if node else None
        ), *totals, digest


def conversations_to_rows(conversations):
    return [
        (i, pos, *turn)
        for i, turns in conversations.items()
        for pos, turn in enumerate(turns)
    ]


def test_radix_node_uses_smallest_capacity_and_compresses_common_prefix():
    tree, capacities = RadixTree(), []
    for count, byte in enumerate(random.Random(0).sample(range(256), 256)):
        tree.insert(b"shared" + bytes([byte]) + b"rest", byte)
        if count:
            node = tree.root.children.get(ord("s"))
            assert (
                node.depth == len(b"shared") and len(node.children.items()) == count + 1
            )
            assert all(
                node.children.get(key).value == key for key, _ in node.children.items()
            )
            capacities.append(node.children.capacity)
    assert capacities == [4] * 3 + [16] * 12 + [48] * 32 + [256] * 208


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(b"\x00a\xff")).map(bytes), unique=True),
    st.integers(1, 3),
)
def test_aligned_prefixes_are_unique_and_sorted(keys, width):
    tree, actual = RadixTree(), []
    for index, key in enumerate(keys):
        tree.insert(key, index)
    for parent_index, suffix, value in tree.aligned_prefixes(width):
        actual.append(((actual[parent_index][0] if actual else b"") + suffix, value))
    prefixes = sorted(
        {b"", *(key[:end] for key in keys for end in range(0, len(key) + 1, width))}
    )
    assert actual == [
        (prefix, keys.index(prefix) if prefix in keys else None) for prefix in prefixes
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("tree_turns", [1, 40, 10**6])
def test_trie_is_independent_of_key_partitioning(frame, tree_turns):
    rng = random.Random(0)
    turns = [("user", "a"), ("user", "bé"), ("assistant", "a")]
    conversations = {i: rng.choices(turns, k=rng.randint(1, 6)) for i in range(400)}
    conversations |= {
        i: [("system", "Be kind"), ("user", str(i))] for i in range(400, 800)
    }
    conversations |= dict.fromkeys(range(-400, 0), turns)
    trie = PrefixTrie.build(
        frame(conversations_to_rows(conversations), SCHEMA), tree_turns=tree_turns
    )
    assert_rows_equal(
        trie.nodes.select(COUNT_COLUMNS),
        [node[:-1] for node in reference_nodes(conversations)],
    )
    depths = trie.endings.join(trie.nodes.select("node", "depth"), "node").drop("node")
    assert_rows_equal(depths, [(i, len(turns)) for i, turns in conversations.items()])


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("segment_turns, tree_turns", [(1, 10**6), (3, 20)])
def test_trie_is_independent_of_segment_size(frame, segment_turns, tree_turns):
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "bé"), ("assistant", "")]
    conversations = {1000: []}
    for conv_id in [None, *rng.sample(range(300), 300)]:
        prefix = rng.choice(list(conversations.values()))[: rng.randint(3, 30)]
        conversations[conv_id] = prefix + rng.choices(turns, k=rng.choice([0, 1, 3, 7]))
    conversations[None] = [*max(conversations.values(), key=len), *turns * 3]
    turns_df = frame(conversations_to_rows(conversations), SCHEMA)
    conv_ids_df = frame([(conv_id,) for conv_id in conversations], "conv_id long")
    trie = PrefixTrie.build(
        turns_df, conv_ids_df, tree_turns=tree_turns, segment_turns=segment_turns
    )
    assert_rows_equal(
        trie.nodes.select(COUNT_COLUMNS),
        [node[:-1] for node in reference_nodes(conversations)],
    )
    depths = trie.endings.join(trie.nodes.select("node", "depth"), "node").drop("node")
    assert_rows_equal(depths, [(i, len(turns)) for i, turns in conversations.items()])


def test_prefix_digests_handle_edge_case_turns_empty_conversations_and_duplicates(
    frame,
):
    long_turn = ("user", generate_text(1, 60_000))
    conversations = {
        3: [("a", "b c")],
        4: [("a b", "c")],
        5: [long_turn, ("assistant", "😀")],
        6: [long_turn],
        None: [long_turn, ("assistant", "No id")],
        **dict.fromkeys(range(-3000, 9000, 700), [("user", "Copied")]),
    }
    rows = conversations_to_rows(conversations) + [
        (1, 7, "user", "Twice"),
        (1, None, None, None),
        (1, 7, "user", "Twice"),
        (2, 0, "", ""),
        (2, 1, "user", "Tied"),
        (2, 1, "assistant", "Tied"),
    ]
    conversations |= {
        1: [("", ""), ("user", "Twice"), ("user", "Twice")],
        2: [("", ""), ("assistant", "Tied"), ("user", "Tied")],
        7: [],
        2**40: [],
    }
    conv_ids_df = frame([(7,), (7,), (2**40,), (1,)], "conv_id long")
    assert_rows_equal(
        jobs.prefix_digests(frame(rows, SCHEMA), conv_ids_df),
        reference_nodes(conversations),
    )
    assert jobs.prefix_digests(frame([], SCHEMA)).isEmpty()


def test_very_long_conversations_with_custom_token_counts(spark):
    turns = spark.range(40_001).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "string(id div 2) AS text"
    )
    nodes = PrefixTrie.build(turns, tokens=F.lit(3)).nodes
    assert nodes.count() == 20_002
    assert_rows_equal(
        nodes.where("depth = 0").select(COUNT_COLUMNS), [(0, 0, None, 2, 1, 1, 60_000)]
    )


def test_conversation_prefixes_job_matches_reference(spark, corpus_dir):
    conversations = defaultdict(list)
    table = pd.read_parquet(f"{corpus_dir}/conversations.parquet")
    for conv_id, _, role, text in sorted(table.itertuples(index=False)):
        conversations[conv_id].append((role, text))
    nodes = jobs.conversation_prefixes(spark, corpus_dir).select(COUNT_COLUMNS)
    assert_rows_equal(nodes, [node[:-1] for node in reference_nodes(conversations)])


@pytest.fixture
def logged():
    """Return conversations ordered by ID, many of which are duplicates or prefixes of others."""
    rng = random.Random(2)
    turns = [("user", "a"), ("user", "bé"), ("assistant", "")]
    conversations = {i: rng.choices(turns, k=rng.randint(1, 5)) for i in range(-5, 120)}
    return conversations | {None: [*conversations[3], ("user", "No id")]}


def test_reuse_counts_prefix_turns_shared_with_earlier_conversations(frame, logged):
    seen, expected = set(), [(1000, 0, 0, 0)]
    for conv_id, turns in logged.items():
        new_nodes = {tuple(turns[: depth + 1]) for depth in range(len(turns))} - seen
        new_tokens = sum(len(node[-1][1].encode()) for node in new_nodes)
        expected.append((conv_id, len(turns), len(turns) - len(new_nodes), new_tokens))
        seen |= new_nodes
    trie = PrefixTrie.build(
        frame(conversations_to_rows(logged), SCHEMA), frame([(1000,)], "conv_id long")
    )
    assert_rows_equal(trie.reuse(), expected)


def test_drops_duplicate_and_prefix_conversations(frame, logged):
    prefixes = {
        tuple(turns[:depth]) for turns in logged.values() for depth in range(len(turns))
    }
    first_ids = {tuple(turns): conv_id for conv_id, turns in reversed(logged.items())}
    expected = {
        conv_id: turns for turns, conv_id in first_ids.items() if turns not in prefixes
    }
    assert None in expected and len(expected) < len(first_ids) < len(logged)
    deduped_df = drop_prefix_conversations(frame(conversations_to_rows(logged), SCHEMA))
    assert_rows_equal(
        deduped_df,
        [(*row, *CLASHING_COLUMN_NAMES) for row in conversations_to_rows(expected)],
    )
    assert drop_prefix_conversations(frame([], SCHEMA)).isEmpty()
