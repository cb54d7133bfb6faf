import random
from collections import defaultdict

import pytest

from fleetlens.operators import graphs
from fleetlens.sources.parameters import literal_table, values_table
from tests.models import shortest_distances
from tests.support import rows


def random_edges(seed: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {(rng.randrange(60), rng.randrange(60)) for _ in range(30 + 15 * seed)}


GRAPHS = {
    "none": set(),
    "loop": {(1, 1)},
    "chain": {(n, n + 1) for n in range(40)},
    "ring with a tail": {(n, (n + 1) % 16) for n in range(16)} | {(3, 20), (20, 21)},
    "star": {(n, 0) for n in range(1, 40)} | {(0, -1)},
    **{f"random {seed}": random_edges(seed) for seed in (0, 2)},
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


def make_edges_df(spark, edges):
    return literal_table(spark, [*edges, *edges], "source BIGINT, target BIGINT")


def test_transitive_closure_returns_shortest_distances(spark, edges):
    expected = [
        (s, t, hops)
        for s in {s for s, _ in edges}
        for t, hops in shortest_distances(edges, s).items()
    ]
    assert rows(graphs.transitive_closure(make_edges_df(spark, edges))) == sorted(
        expected
    )


def test_connected_components_match_reference(spark, edges):
    undirected_edges = {edge for s, t in edges if s != t for edge in [(s, t), (t, s)]}
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        graphs.connected_components(make_edges_df(spark, edges)), "node", "component"
    ):
        nodes_by_component[component].append(node)
    assert set(map(tuple, nodes_by_component.values())) == {
        tuple(sorted(shortest_distances(undirected_edges, node)))
        for node, _ in undirected_edges
    }


def test_reachable_returns_each_node_once(spark, edges):
    seeds = {1, 7}
    expected = seeds.union(*[shortest_distances(edges, seed) for seed in seeds])
    reachable_df = graphs.reachable(
        values_table(spark, seeds, "node", "BIGINT"), make_edges_df(spark, edges)
    )
    assert rows(reachable_df) == [(node,) for node in sorted(expected)]


def test_iteration_count_is_logarithmic_in_graph_depth(spark, monkeypatch):
    calls = []
    original_store_and_count = graphs.store_and_count
    monkeypatch.setattr(
        graphs,
        "store_and_count",
        lambda *args: calls.append(1) or original_store_and_count(*args),
    )
    chain_df = spark.range(200).selectExpr("id AS source", "id + 1 AS target")
    algorithms = [
        graphs.transitive_closure,
        graphs.connected_components,
        lambda edges_df: graphs.reachable(spark.range(1).toDF("node"), edges_df),
    ]
    for algorithm in algorithms:
        calls.clear()
        algorithm(chain_df)
        assert len(calls) <= 13
