"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm.adaptive_radix import AdaptiveRadixTree
from fleetlens.llm.jobs import build_trie_report
from fleetlens.llm.prefix_trie import build_trie
from fleetlens.llm.turn_keys import TURN_BYTES, build_band_keys
from tests.llm.corpora import with_conflicting_columns
from tests.support import configured, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_prefix_report(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Build the expected trie report by enumerating every prefix of each conversation's (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    report = []
    for prefix, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        metrics = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_tokens[prefix],
            sha256(terminal_ids.encode()).hexdigest(),
        )
        report.append(
            (
                ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                *metrics,
            )
        )
    return sorted(report)


def turn_table(spark, conversations: dict[int, list[tuple[str, str]]]):
    turns = [
        (conv_id, 3 * position, *turn)
        for conv_id, conv_turns in conversations.items()
        for position, turn in enumerate(conv_turns)
    ]
    return with_conflicting_columns(spark.createDataFrame(turns[::-1], TURNS_SCHEMA))


@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0\0", b"\0\1", b"\1\0", b"\xff\xff"]), max_size=5
        ).map(tuple)
    )
)
def test_radix_tree_yields_each_aligned_prefix_once_in_order(keys):
    tree = AdaptiveRadixTree()
    for key in keys:
        tree.insert(b"".join(key), key)
    prefixes = sorted(
        {(), *(key[:depth] for key in keys for depth in range(len(key) + 1))}
    )
    expected = [
        (len(prefix), b"".join(prefix[-1:]), prefix if prefix in keys else None)
        for prefix in prefixes
    ]
    assert list(tree.aligned_prefixes(2)) == expected


def test_radix_node_grows_through_all_node_types_under_compressed_path():
    tree = AdaptiveRadixTree()
    labels = random.Random(0).sample(range(256), 256)
    capacities = {}
    for count, label in enumerate(labels, start=1):
        for key_byte in (label, labels[count // 2]):
            tree.insert(b"shared" + bytes([key_byte]), key_byte)
        capacities[type(tree.root.children.get(ord("s")).children).__name__] = count
        assert [
            value for depth, _, value in tree.aligned_prefixes(7) if depth
        ] == sorted(labels[:count])
    assert capacities == {"Node4": 4, "Node16": 16, "Node48": 48, "Node256": 256}
    assert tree.root.children.get(ord("s")).path == b"shared"


@pytest.mark.parametrize("part_keys", [1, 3, 4096])
def test_trie_matches_brute_force_for_any_partition_size(spark, part_keys):
    rng = random.Random(part_keys)
    choices = [("user", "hi"), ("use", "rhi"), ("assistant", "hi"), ("user", "é😀")]
    ids = rng.sample(range(-300_000, 300_000), 600)
    conversations = {
        conv_id: rng.choices(choices, [9, 2, 2, 1], k=rng.randrange(7))
        for conv_id in ids
    }
    conversations |= dict.fromkeys(ids[:200], choices)
    conv_ids_df = spark.createDataFrame([(conv_id,) for conv_id in ids], "conv_id long")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trie = build_trie(
            turn_table(spark, conversations), conv_ids_df, part_keys=part_keys
        )
        assert rows(build_trie_report(trie)) == reference_prefix_report(conversations)


@pytest.mark.parametrize(("band_turns", "part_keys"), [(1, 4096), (3, 2), (4, 4096)])
def test_conversations_that_diverge_and_end_in_any_band_match_brute_force(
    spark, band_turns, part_keys
):
    rng = random.Random(band_turns)
    choices = [("user", "a"), ("user", "bb")]
    conversations = {
        1000 + length: choices[:1] * length for length in range(3 * band_turns + 1)
    }
    for conv_id in rng.sample(range(1, 1000), 150):
        prefix = rng.choice(list(conversations.values()))[: rng.randrange(30)]
        conversations[conv_id] = prefix + rng.choices(choices, k=rng.randrange(6))
    assert set(map(len, conversations.values())) >= set(range(3 * band_turns + 1))
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trie = build_trie(
            turn_table(spark, conversations),
            conv_ids_df,
            part_keys=part_keys,
            band_turns=band_turns,
        )
        assert rows(build_trie_report(trie)) == reference_prefix_report(conversations)
    edges = rows(trie.nodes, "node", "parent", "depth")
    depths = {node: depth for node, _, depth in edges}
    assert len(depths) == len(edges) and all(
        depths.get(parent, -1) == depth - 1 for _, parent, depth in edges
    )


def test_key_length_is_bounded_for_skewed_conversation(spark):
    turns_df = spark.range(90_000).selectExpr(
        "if(id < 30000, 0, id) AS conv_id", "0 AS turn", "'' AS role", "'a' AS text"
    )
    keys_df = build_band_keys(turns_df, None, None, band_turns=100)
    key_lengths_df = keys_df.groupBy(
        (F.length("key") / TURN_BYTES - 1).alias("turns")
    ).agg(F.count("*"), F.count_distinct("key"))
    assert rows(key_lengths_df) == [(0, 1, 1), (1, 60_000, 1), (100, 300, 300)]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    turns = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    turns += [
        (3, -4, "", None),
        (3, 9, "user", f"{long_text}!"),
        (None, 0, "user", "nobody's"),
    ]
    empty_turn = ("", "")
    long_turn = ("user", long_text)
    expected = {
        1: [empty_turn, long_turn],
        2: [empty_turn, long_turn, long_turn],
        3: [empty_turn, ("user", f"{long_text}!")],
    }
    assert rows(
        build_trie_report(build_trie(spark.createDataFrame(turns, TURNS_SCHEMA)))
    ) == reference_prefix_report(expected)


def test_breaks_turn_ties_deterministically_and_accepts_custom_size(spark):
    turns = [
        (1, 0, "user", "one two"),
        (1, 0, "user", "three"),
        (2, 0, "user", "three"),
        (2, 0, "user", "one two"),
    ]
    trie = build_trie(
        spark.createDataFrame(turns, TURNS_SCHEMA), size=F.size(F.split("text", " "))
    )
    assert rows(trie.nodes.filter("depth = 0"), "n_leaves", "saved_tokens") == [(1, 3)]
    assert rows(
        trie.endings.join(trie.nodes.drop("conv_id"), "node"), "conv_id", "depth"
    ) == [(1, 2), (2, 2)]


def test_very_long_conversations(spark):
    turns_df = spark.range(40_001).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'abc' AS text"
    )
    nodes_df = build_trie(turns_df).nodes
    assert nodes_df.count() == 20_002
    assert rows(
        nodes_df.filter("depth = 0"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ) == [(2, 1, 1, 60_000)]


def test_empty_input_returns_no_nodes(spark):
    assert build_trie_report(build_trie(turn_table(spark, {}))).count() == 0
