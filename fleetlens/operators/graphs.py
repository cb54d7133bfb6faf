"""Graph reachability algorithms over DataFrames of ``(source, target)`` edges.

Each algorithm runs a few joins per iteration until convergence, regardless of graph depth, and materializes
the result of every iteration. Only a row count is returned to the driver between iterations.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import spread_join
from fleetlens.sources.scratch import checkpointed, staged, store_and_count

# Most searches finish within this many iterations; only deeper ones justify the extra join for chain contraction.
PLAIN_SEARCH_STEPS = 3


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every ``(source, target)`` pair connected by a path, with the shortest path length as ``hops``.

    A node is paired with itself only if it is on a cycle. Each iteration extends the longest known shortest
    paths with all known paths, doubling the search depth.
    """
    max_hops = 1
    paths = edges.select("source", "target", F.lit(1).alias("hops")).distinct()
    while True:
        paths, frontier_size = store_and_count(staged, paths, F.col("hops") == max_hops)
        if not frontier_size:
            return paths
        prefixes = paths.filter(F.col("hops") == max_hops).select(
            "source", F.col("target").alias("via")
        )
        suffixes = paths.select(
            F.col("source").alias("via"),
            "target",
            (F.col("hops") + max_hops).alias("hops"),
        )
        extended_paths = prefixes.join(suffixes, "via").drop("via")
        paths = (
            paths.unionByName(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a connected ``component`` label for each ``node`` that has an edge to another node.

    Edges are treated as undirected. Each iteration merges a node into the lowest-hash node among itself and
    its neighbors, which shrinks any graph by a constant factor (randomized contraction: Bögeholz, Brand and
    Todor, ICDE 2020). The hashes are deterministic, so a recomputed iteration gives the same result. The first
    iteration compares node IDs instead, which immediately contracts any star centered on its minimum node.
    """
    label_mappings = []
    for iteration in count():
        endpoints = F.least("source", "target").alias("source"), F.greatest(
            "source", "target"
        ).alias("target")
        canonical_edges, edge_count = store_and_count(
            staged, edges.filter("source != target").select(*endpoints).distinct()
        )
        if not edge_count:
            break
        symmetric_edges = F.array(
            F.struct("source", "target"),
            F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
        )
        source_key, target_key = (
            F.xxhash64(F.lit(iteration), column) if iteration else F.col(column)
            for column in ("source", "target")
        )
        min_key_node = F.when(target_key < source_key, F.col("target")).otherwise(
            F.col("source")
        )
        labels = staged(
            canonical_edges.select(F.inline(symmetric_edges))
            .groupBy(F.col("source").alias("node"))
            .agg(
                F.min_by(min_key_node, F.least(source_key, target_key)).alias(
                    "component"
                )
            )
        )
        label_mappings.append(labels)
        edges = _relabel(_relabel(canonical_edges, "source", labels), "target", labels)
    if not label_mappings:
        return canonical_edges.toDF("node", "component")
    return reduce(
        lambda acc, mapping: _relabel(mapping, "component", acc),
        reversed(label_mappings),
    )


def reachable(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` reachable from ``seeds``, including the seeds themselves."""
    visited, next_nodes = [], seeds.select("node")
    while True:
        frontier, frontier_size = store_and_count(checkpointed, next_nodes.distinct())
        if not frontier_size:
            return reduce(DataFrame.unionByName, visited or [frontier])
        visited.append(frontier)
        edges = edges.join(frontier.toDF("target"), "target", "anti")
        if len(visited) > PLAIN_SEARCH_STEPS:
            edges = staged(_contract_chains(edges))
        next_nodes = edges.join(frontier.toDF("source"), "source", "semi").select(
            F.col("target").alias("node")
        )


def _contract_chains(edges: DataFrame) -> DataFrame:
    """Halve chain lengths by pointer jumping.

    A node with a single predecessor is reachable if and only if that predecessor is.
    """
    predecessors = edges.groupBy(F.col("target").alias("node")).agg(
        F.min("source").alias("component"), F.max("source").alias("other")
    )
    return _relabel(
        edges, "source", predecessors.filter(F.col("component") == F.col("other"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, leaving unmatched nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        spread_join(df, label_lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
