"""Build a prefix trie of conversation turns and compute the savings from caching shared prefixes.

Each turn is encoded as a fixed-width big-endian id, and a conversation's key is the concatenation of its turn
ids (see ``turn_keys``). No text is shuffled. The distinct keys are sorted and split into partitions of bounded size.
Each partition is loaded into an adaptive radix tree, whose turn-aligned prefixes are the nodes of the trie.

Keys are partitioned by rank rather than by prefix, so a prefix shared by most conversations is spread over many
tasks. Each partition also receives the key on either side of it. These identify which nodes span partitions and
which were already counted in an earlier one, so the partial metrics of those few nodes can simply be summed.

A long conversation has one key per band of turns, so it is also spread over many tasks. The trees for the
later bands are built first, and their metrics are propagated to the keys that precede them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.adaptive_radix import AdaptiveRadixTree, common_prefix_length
from fleetlens.llm.batches import map_rows, get_shuffle_partitions
from fleetlens.llm.turn_keys import (
    BAND_COLUMNS,
    DIGEST_BYTES,
    TURN_BYTES,
    build_band_keys,
)
from fleetlens.operators.joins import spread_join
from fleetlens.operators.numbering import numbered
from fleetlens.sources.scratch import staged, store_and_tally

SUBTREE_SUMS = ("n_leaves", "saved_tokens")
DESCENDANT_METRICS = ("n_children", *SUBTREE_SUMS)
NODE_METRICS = ("n_convs", *DESCENDANT_METRICS)
NODE_SCHEMA = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long,"
    "n_convs long, n_children long, n_leaves long, saved_tokens long, is_partial boolean"
)
# A node's conversation ids are sorted in runs, each covering a range of 2**ID_RUN_BITS ids.
ID_RUN_BITS = 16


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, and ``endings``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    part_keys: int = 4096,
    band_turns: int = 256,
) -> PrefixTrie:
    """Build a trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with one node per distinct prefix.

    Each node has a ``node`` id, ``parent``, ``depth``, the minimum ``conv_id`` of the ``n_convs`` conversations with
    that prefix, ``parent_conv_id`` and ``n_children``. ``n_leaves`` and ``saved_tokens`` are summed over its subtree,
    including itself. A turn saves its ``size`` times the number of conversations that repeat it. ``size`` is a function
    of role and text, by default the text length in characters. The root has depth 0 and no parent. ``conversations``
    may supply additional ``conv_id`` values; those without turns end at the root.

    A null ``turn`` sorts first, ties are broken deterministically by content, and a duplicate row counts as an
    additional turn. A null role or text is treated as empty, and texts are hashed without truncation. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored, and empty input gives no nodes.
    Each tree holds at most ``part_keys`` keys of ``band_turns`` turns. These settings affect the node ids but
    nothing else in the result.
    """
    if min(part_keys, band_turns) < 1:
        raise ValueError("part_keys and band_turns must be at least 1")
    is_later_band = F.col("band") > 0
    keys, counts = store_and_tally(
        build_band_keys(turns, conversations, size, band_turns),
        keys=F.lit(True),
        later=is_later_band,
    )
    part_keys = max(
        min(part_keys, counts["keys"] // (2 * get_shuffle_partitions(turns))), 1
    )
    key_metrics = keys.withColumns(dict.fromkeys(DESCENDANT_METRICS, F.lit(0)))
    if counts["later"]:
        band_roots = _build_nodes(
            key_metrics.filter(is_later_band),
            part_keys,
            band_turns,
            wanted=F.isnull("parent"),
        )
        key_metrics = keys.join(
            _compute_band_contributions(
                keys.filter(is_later_band), band_roots, band_turns
            ),
            BAND_COLUMNS,
            "left",
        )
    nodes = _build_nodes(key_metrics, part_keys, band_turns, wanted=F.lit(True)).filter(
        "parent IS NOT NULL OR depth = 0"
    )
    return PrefixTrie(nodes, keys.selectExpr("conv_id", "ends_at AS node").dropna())


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per ``node``: the SHA-256 of the ids that end there, ascending and comma-separated.

    Runs of ids are sorted and serialized in parallel. Only the hashing, which cannot be split, is sequential per node.
    """

    def hash_runs(runs: Iterator[tuple]) -> Iterator[tuple]:
        for node, node_runs in groupby(runs, itemgetter(0)):
            digest = sha256(next(node_runs)[-1])
            for *_, ids in node_runs:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    serialized_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    runs = endings.groupBy(
        "node", F.shiftright("conv_id", ID_RUN_BITS).alias("run")
    ).agg(serialized_ids.alias("ids"))
    sorted_runs = runs.repartition("node").sortWithinPartitions("node", "run")
    return map_rows(sorted_runs, hash_runs, "node binary, ends_sha256 string")


def _build_nodes(
    keys: DataFrame, part_keys: int, band_turns: int, wanted: Column
) -> DataFrame:
    """Build the nodes for ``keys``, filtered by ``wanted``. Each band root is a separate node with no parent."""
    metric_sums = (F.zeroifnull(F.sum(name)).alias(name) for name in DESCENDANT_METRICS)
    ranked_keys = numbered(
        keys.groupBy("key").agg(F.min("conv_id"), F.count("*"), *metric_sums),
        "rank",
        "key",
    )
    part_ids = F.array_distinct(
        F.array(
            *(F.expr(f"(rank + {offset}) div {part_keys}") for offset in (-1, 0, 1))
        )
    )
    partitioned = ranked_keys.select(
        F.explode(part_ids).alias("part"), "*"
    ).repartition(get_shuffle_partitions(keys), "part")
    nodes = map_rows(
        partitioned.sortWithinPartitions("part", "rank"),
        partial(_build_partition_nodes, part_keys, band_turns),
        NODE_SCHEMA,
    )
    return _merge_partial_nodes(staged(nodes.filter(wanted)))


def _compute_band_contributions(
    later_keys: DataFrame, band_roots: DataFrame, band_turns: int
) -> DataFrame:
    """For each non-final band of a conversation, compute what later bands add to the metrics of its last node.

    Each band root's subtree replaces a leaf and is counted once, under its minimum ``conv_id``.
    """
    subtrees = band_roots.withColumns(
        {"band": F.expr(f"depth div {band_turns}"), "n_leaves": F.col("n_leaves") - 1}
    )
    band_desc_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    running_sums = (
        F.sum(name).over(band_desc_window).alias(name) for name in SUBTREE_SUMS
    )
    band_metrics = later_keys.select(*BAND_COLUMNS).join(subtrees, BAND_COLUMNS, "left")
    return band_metrics.select(
        "conv_id", (F.col("band") - 1).alias("band"), "n_children", *running_sums
    )


def _merge_partial_nodes(nodes: DataFrame) -> DataFrame:
    """Aggregate the nodes that span partitions, and fill in ``parent_conv_id`` for their children."""
    columns = nodes.drop("is_partial").columns
    complete = nodes.filter("NOT is_partial")
    merged = staged(
        nodes.filter("is_partial")
        .groupBy("node", "parent", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in NODE_METRICS),
        )
    )
    unresolved = (
        complete.filter("parent_conv_id IS NULL")
        .select(*merged.columns)
        .unionByName(merged)
    )
    parents = merged.selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    ).distinct()
    resolved = spread_join(unresolved, parents, "parent", "left")
    return (
        complete.filter("parent_conv_id IS NOT NULL")
        .select(*columns)
        .unionByName(resolved)
    )


@dataclass(slots=True)
class _Prefix:
    """Partition-local state of a trie node."""

    node: bytes
    parent: "_Prefix | None"
    depth: int
    size: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    began_earlier: bool = False
    is_partial: bool = False
    is_leaf: bool = True

    def close(self) -> None:
        """Add this node's own contribution to its subtree metrics, then roll them up into its parent."""
        self.n_leaves += self.is_leaf
        self.saved_tokens += (self.n_convs - (not self.began_earlier)) * self.size
        if parent := self.parent:
            parent.conv_id = (
                self.conv_id
                if parent.conv_id is None
                else min(parent.conv_id, self.conv_id)
            )
            parent.n_convs += self.n_convs
            parent.n_children += not self.began_earlier
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens
            parent.is_leaf = False

    def row(self) -> tuple:
        parent = self.parent and self.parent.node
        parent_conv_id = (
            self.parent.conv_id if self.parent and not self.parent.is_partial else None
        )
        metrics = self.n_convs, self.n_children, self.n_leaves, self.saved_tokens
        return (
            self.node,
            parent,
            self.depth,
            self.conv_id,
            parent_conv_id,
            *metrics,
            self.is_partial,
        )


def _build_partition_nodes(
    part_keys: int, band_turns: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for part_id, part_rows in groupby(rows, itemgetter(0)):
        tree = AdaptiveRadixTree()
        keys_by_offset = {-1: [], 0: [], 1: []}
        for _, key, *key_stats, rank in part_rows:
            keys_by_offset[rank // part_keys - part_id].append(key)
            if rank // part_keys == part_id:
                tree.insert(key, key_stats)
        prev_keys, keys, next_keys = keys_by_offset.values()
        if keys:
            yield from _iter_node_rows(
                tree,
                band_turns,
                _count_shared_nodes(keys[0], prev_keys),
                _count_shared_nodes(keys[-1], next_keys),
            )


def _count_shared_nodes(key: bytes, adjacent_keys: Iterable[bytes]) -> int:
    """Count the nodes, including the band root, that ``key`` shares with its adjacent key, or 0 if it has none."""
    return sum(
        common_prefix_length(key, other) // TURN_BYTES for other in adjacent_keys
    )


def _iter_node_rows(
    tree: AdaptiveRadixTree, band_turns: int, n_shared_prev: int, n_shared_next: int
) -> Iterator[tuple]:
    prefixes: list[_Prefix] = []
    path: list[tuple] = []
    for n_symbols, symbol, key_stats in islice(
        tree.aligned_prefixes(TURN_BYTES), 1, None
    ):
        id_bytes = symbol[:DIGEST_BYTES]
        int_bytes = symbol[DIGEST_BYTES:]
        if n_symbols == 1:
            root_id = int.from_bytes(id_bytes)
            digest = sha256(int_bytes)
            prefix = _Prefix(
                id_bytes,
                None,
                int.from_bytes(int_bytes) * band_turns,
                0,
                *key_stats or (),
            )
        else:
            parent, digest = path[n_symbols - 2]
            digest = digest.copy()
            digest.update(symbol)
            node_id = (
                root_id ^ int.from_bytes(digest.digest()[:DIGEST_BYTES])
            ).to_bytes(DIGEST_BYTES)
            prefix = _Prefix(
                node_id,
                parent,
                parent.depth + 1,
                int.from_bytes(int_bytes),
                *key_stats or (),
            )
        prefixes.append(prefix)
        path[n_symbols - 1 :] = [(prefix, digest)]
    for prefix in prefixes[:n_shared_prev]:
        prefix.is_partial = prefix.began_earlier = True
    for prefix, _ in path[:n_shared_next]:
        prefix.is_partial, prefix.is_leaf = True, False
    for prefix in reversed(prefixes):
        prefix.close()
    return map(_Prefix.row, prefixes)
