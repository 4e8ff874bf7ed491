"""Compare the graph algorithms with in-memory reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from lakeferry.operators import graph, skew
from tests.support import create_df, to_sorted_tuples


def build_mixed_graph() -> list[tuple[int, int]]:
    """Return edges for a long chain, stacked diamonds, a hub, cycles with tails and a random DAG."""
    rng = random.Random(3)
    chain = [(n + 1, n) for n in range(150)]
    diamonds = [(n + step, n) for n in range(200, 206) for step in (1, 2)]
    hub = [(n, 300) for n in range(301, 400)]
    cycles = [
        (400, 400),
        (401, 400),
        (401, 3),
        (410, 411),
        (411, 412),
        (412, 410),
        (412, 200),
    ]
    random_dag = {tuple(sorted(rng.sample(range(500, 560), 2))) for _ in range(60)}
    node_ids = rng.sample(range(1000), 1000)
    return [
        (node_ids[a], node_ids[b])
        for a, b in [*chain, *diamonds, *hub, *cycles, *sorted(random_dag)]
    ]


def search(edges, start) -> set[int]:
    reachable, queue = set(), [start]
    for node in queue:
        unvisited = {dst for src, dst in edges if src == node} - reachable
        reachable |= unvisited
        queue.extend(unvisited)
    return reachable


@pytest.fixture(
    params=[build_mixed_graph(), [(1, 1)], []], ids=["mixed", "loop", "empty"]
)
def edges(request):
    return request.param


@pytest.mark.parametrize("every", [1, 40])
def test_finds_reachable_terminals(spark, edges, every):
    """Attach a terminal with a negative ID to every nth node and compare results with BFS."""
    nodes = sorted({node for edge in edges for node in edge})
    edges = [*edges, *((node, -1 - node) for node in nodes[::every])]
    expected = [(src, dst) for src in nodes for dst in search(edges, src) if dst < 0]
    flagged_edges = [(src, dst, dst < 0) for src, dst in edges]
    actual_df = graph.find_reachable_terminals(
        create_df(spark, "src int, dst int, is_end boolean", *flagged_edges * 2)
    )
    assert to_sorted_tuples(actual_df) == sorted(expected, key=repr)


def test_hub_node_propagation_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "BLOCK_ROWS", 10)
    schema = "src int, dst int, is_new boolean"
    edges_df = create_df(spark, schema, *((src, 0, src > 100) for src in range(1, 301)))
    terminals_df = create_df(spark, schema, *((0, -n, n > 20) for n in range(1, 51)))
    rows_per_partition = dict(
        graph._propagate_terminals(edges_df, terminals_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(rows_per_partition.values()) == 300 * 50 - 100 * 20
    assert max(rows_per_partition.values()) < sum(rows_per_partition.values()) / 3


def test_node_depths_exclude_nodes_that_reach_a_cycle(spark, edges):
    nodes = {node for edge in edges for node in edge} | {-1}
    successors = {node: [dst for src, dst in edges if src == node] for node in nodes}
    expected = {}
    while ready := [
        n for n in nodes - set(expected) if set(successors[n]) <= set(expected)
    ]:
        expected |= {
            n: 1 + max((expected[dst] for dst in successors[n]), default=0)
            for n in ready
        }
    actual_df = graph.compute_node_depths(
        create_df(spark, "node int", *zip(nodes)),
        create_df(spark, "src int, dst int", *edges),
    )
    assert to_sorted_tuples(actual_df) == sorted(expected.items(), key=repr)


def test_finds_connected_components(spark, edges):
    undirected_edges = [*edges, *((dst, src) for src, dst in edges)]
    component_ids = {}
    for node in sorted({src for src, _ in undirected_edges}):
        if node not in component_ids:
            component_ids |= dict.fromkeys(search(undirected_edges, node), node)
    expected = [
        (node, component_id)
        for node, component_id in component_ids.items()
        if node != component_id
    ]
    actual_df = graph.find_connected_components(
        create_df(spark, "src int, dst int", *edges)
    )
    assert to_sorted_tuples(actual_df) == sorted(expected, key=repr)
