"""Group near-duplicates into connected components without materializing or emitting all pairs in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.graphs import connected_components
from fleetlens.operators.joins import spread_join
from fleetlens.sources.scratch import staged


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a task-local union-find forest, where ``roots[i]`` is the smallest index connected to ``i``.

    A task emits only the edge from each index to its root, which preserves connectivity with fewer edges than rows.
    """
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component_id`` to each ``node``: the minimum ``first_id`` in its component, including its own.

    ``edges`` has the node columns ``source`` and ``target``. ``nodes`` is read twice, so it should be materialized.
    """
    connected_nodes = staged(
        nodes.select("node", "first_id").join(connected_components(edges), "node")
    )
    component_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = spread_join(connected_nodes, component_ids, "component").select(
        "node", "component_id"
    )
    return nodes.join(assignments, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
