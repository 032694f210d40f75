"""Tests comparing graph traversals with a reference breadth-first search."""

import random

import pytest

from tests.compare import assert_rows_equal
from tests.rows import arrow_table
from ticketloom.operators import graph
from ticketloom.session import materialize

EDGE_SCHEMA = "source bigint, destination bigint"


def _random_edges(seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return list({tuple(rng.sample(range(80), 2)) for _ in range(85)})


def _chain_edges(nodes) -> list[tuple[int, int]]:
    return list(zip(nodes, nodes[1:]))


GRAPHS = {
    "empty": [],
    "random": _random_edges(3),
    "rings and a diamond": [
        *_chain_edges([1, 2, 3, 1]),
        *_chain_edges([3, 4, 5]),
        *_chain_edges([10, 11, 12, 13, 11]),
        *_chain_edges([21, 22, 24, 25]),
        *_chain_edges([20, 23, 24]),
        *_chain_edges([30, 31, 30]),
    ],
    "trees on a ring and below shared nodes": [
        *_chain_edges([1, 2, 3, 4, 5, 1]),
        *_chain_edges([2, *range(10, 19)]),
        *_chain_edges([4, 20, 21, 22]),
        *_chain_edges([30, 31, 21]),
        *_chain_edges([31, *range(40, 45)]),
    ],
    "rings with chords and uneven trees": [
        *_chain_edges([1, 2, 3, 4, 1]),
        *_chain_edges([2, 10, 11, 12, 13]),
        *_chain_edges([3, 20, 21, 22]),
        *_chain_edges([1, 30, 31, 1]),
        *_chain_edges([4, 40, 41, 42, 40]),
        *_chain_edges([50, 51, 52, 53, 54, 55]),
        *_chain_edges([56, 57, 54]),
        (58, 57),
    ],
    "long chain": _chain_edges(random.Random(0).sample(range(200), 200)),
}
parametrize_graphs = pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)


def reference_distances(edges, start) -> dict[int, int]:
    distances, frontier = {start: 0}, {start}
    while frontier:
        distance = max(distances.values()) + 1
        frontier = {b for a, b in edges if a in frontier and b not in distances}
        distances |= dict.fromkeys(frontier, distance)
    return distances


@pytest.fixture
def walk(spark, monkeypatch):
    """Yield a traversal runner, and check the materialization count to catch one-iteration-per-edge behavior."""
    calls = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: calls.append(df) or materialize(df)
    )
    yield lambda traversal, edges: traversal(
        spark.createDataFrame(arrow_table(EDGE_SCHEMA, edges))
    )
    assert len(calls) < 16


@parametrize_graphs
def test_connected_components(walk, links):
    undirected_edges = links + [(b, a) for a, b in links]
    expected = [
        (node, min(reference_distances(undirected_edges, node)))
        for node in {a for a, _ in undirected_edges}
    ]
    assert_rows_equal(walk(graph.connected_components, links), expected)


@parametrize_graphs
def test_reachable(walk, links):
    expected = [
        (a, b, n)
        for a in {a for a, _ in links}
        for b, n in reference_distances(links, a).items()
        if n
    ]
    assert_rows_equal(walk(graph.reachable, links), expected)


def _reference_nearest_roots(edges) -> list[tuple[int, int, int]]:
    non_roots = {b for _, b in edges}
    dists_by_root = {
        root: reference_distances(edges, root)
        for root in {a for a, _ in edges} - non_roots
    }
    candidates = {
        node: [
            (dists[node], root)
            for root, dists in dists_by_root.items()
            if node in dists
        ]
        for node in non_roots
    }
    return [(node, *min(pairs)) for node, pairs in candidates.items() if pairs]


@parametrize_graphs
def test_nearest_roots(walk, links):
    assert_rows_equal(walk(graph.nearest_roots, links), _reference_nearest_roots(links))


@parametrize_graphs
def test_descendant_totals(spark, walk, links):
    values = spark.range(200).selectExpr("id", "id * id as square")
    dists_by_node = {node: reference_distances(links, node) for node, _ in links}
    expected = [
        (node, len(dists) - 1, max(dists.values()), sum(b * b for b in dists))
        for node, dists in dists_by_node.items()
    ]
    assert_rows_equal(
        walk(lambda df: graph.descendant_totals(df, values), links), expected
    )


def test_descendant_totals_avoids_transitive_closure_on_large_tree(
    spark, no_broadcasts, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    edges = spark.range(1, 9_000).selectExpr(
        "least(id - 1, 500) as source", "id as destination"
    )
    totals = graph.descendant_totals(
        edges, spark.range(9_000).selectExpr("id", "2L as two")
    )
    assert_rows_equal(
        totals, [(id, 8_999 - id, 501 - id, 2 * (9_000 - id)) for id in range(501)]
    )
    assert max(df.count() for df in materialized) == 9_000


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each DataFrame that a traversal materializes."""
    row_counts = []

    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(graph, "materialize", materialize_and_count)
    return row_counts


def test_descendant_totals_scales_linearly_on_converging_chain_and_cycle(
    spark, stored_rows
):
    n, cycle = 20_000, range(100_000, 120_000)
    edges = [*_chain_edges(range(n + 1)), (-1, n), *_chain_edges([*cycle, cycle[0]])]
    values = spark.range(-1, cycle.stop).selectExpr("id", "1L as one")
    totals = graph.descendant_totals(
        materialize(spark.createDataFrame(arrow_table(EDGE_SCHEMA, edges))), values
    )
    chain_totals = [(id, n - id, n - id, n - id + 1) for id in range(n)]
    assert_rows_equal(
        totals, [(-1, 1, 1, 2), *chain_totals, *((id, n - 1, n - 1, n) for id in cycle)]
    )
    assert max(stored_rows) <= 2 * len(edges) + 2


def _diamond_edges(start: int, count: int) -> list[tuple[int, int]]:
    """Return the edges of a chain of diamonds, each with a two-edge branch and a three-edge branch."""
    forks = range(start, start + 4 * count, 4)
    return [
        edge
        for fork in forks
        for branch in ([0, 1, 4], [0, 2, 3, 4])
        for edge in _chain_edges([fork + offset for offset in branch])
    ]


def _nested_diamond_edges(start: int, count: int) -> list[tuple[int, int]]:
    """Return the edges of a chain of diamonds with another diamond nested in each branch."""
    branches = [
        (fork, fork + offset)
        for fork in range(start, start + 11 * count, 11)
        for offset in (1, 6)
    ]
    return [
        edge
        for fork, branch in branches
        for edge in [
            (fork, branch),
            *_diamond_edges(branch, 1),
            (branch + 4, fork + 11),
        ]
    ]


def test_descendant_totals_scales_linearly_on_diamond_chain(spark, stored_rows):
    last = 4 * 1_000
    edges = [(-1, 0), (-2, 0), *_diamond_edges(0, last // 4), (-3, last)]
    values = spark.range(-3, last + 1).selectExpr("id", "1L as one")
    totals = graph.descendant_totals(
        materialize(spark.createDataFrame(arrow_table(EDGE_SCHEMA, edges))), values
    )

    expected = [
        (-1, last + 1, last // 2 + 1),
        (-2, last + 1, last // 2 + 1),
        (-3, 1, 1),
    ]
    for fork in range(0, last, 4):
        num_downstream = last - fork - 4
        for offset, (num_descendants, depth) in enumerate(
            [(4, 2), (1, 1), (2, 2), (1, 1)]
        ):
            expected.append(
                (
                    fork + offset,
                    num_descendants + num_downstream,
                    depth + num_downstream // 2,
                )
            )
    assert_rows_equal(
        totals,
        [
            (id, num_descendants, max_depth, num_descendants + 1)
            for id, num_descendants, max_depth in expected
        ],
    )
    assert max(stored_rows) <= 2 * len(edges)


def test_descendant_totals_is_exact_for_nested_cross_linked_and_cyclic_diamonds(
    spark, monkeypatch
):
    rng = random.Random(5)
    cycle_with_tail = [
        *_diamond_edges(400, 6),
        (424, 400),
        (409, 430),
        *_diamond_edges(430, 8),
        (462, 470),
        (470, 462),
    ]
    cross_linked = [
        *_diamond_edges(500, 40),
        *(tuple(rng.sample(range(560, 661), 2)) for _ in range(6)),
        (505, 720),
    ]
    edges = list(
        {
            *_nested_diamond_edges(700, 50),
            *cycle_with_tail,
            *cross_linked,
            *_random_edges(3),
            (1_250, 430),
        }
    )
    calls, original_absorb = [], graph._absorb_regions
    monkeypatch.setattr(
        graph,
        "_absorb_regions",
        lambda *args: calls.append(args) or original_absorb(*args),
    )

    values = spark.range(1_300).selectExpr("id", "id * id as square")
    totals = graph.descendant_totals(
        materialize(spark.createDataFrame(arrow_table(EDGE_SCHEMA, edges))), values
    )
    dists_by_node = {
        node: reference_distances(edges, node) for node in {a for a, _ in edges}
    }
    expected = [
        (node, len(dists) - 1, max(dists.values()), sum(b * b for b in dists))
        for node, dists in dists_by_node.items()
    ]
    assert_rows_equal(totals, expected)
    assert len(calls) > 1


def _layered_graph_edges(
    start: int, depth: int, width: int = 2
) -> list[tuple[int, int]]:
    """Return edges connecting every node in each layer to every node in the next."""
    layer_starts = range(start, start + width * depth, width)
    offsets = range(width)
    return [
        (layer_start + i, layer_start + width + j)
        for layer_start in layer_starts
        for i in offsets
        for j in offsets
    ]


def test_nearest_roots_converges_quickly_and_prunes_settled_nodes_on_deep_graph(
    spark, stored_rows
):
    depth = 600
    result = graph.nearest_roots(
        spark.createDataFrame(arrow_table(EDGE_SCHEMA, _layered_graph_edges(0, depth)))
    )
    assert_rows_equal(result, [(id, id // 2, 0) for id in range(2, 2 * depth + 2)])
    assert len(stored_rows) < 16
    assert max(stored_rows) == 2 * depth + 2
    assert stored_rows[-2] < depth and stored_rows[-1] == 0


def test_nearest_roots_is_exact_for_high_fan_in_random_and_cyclic_graphs(
    spark, no_broadcasts
):
    rng = random.Random(7)
    random_edges = [tuple(rng.sample(range(100, 220), 2)) for _ in range(420)]
    high_fan_in = [
        *_layered_graph_edges(300, 3, width=graph.MAX_JUMP_POINTERS + 2),
        *((source, 400) for source in range(150, 190)),
    ]
    unreachable_cycle = [(500 + a, 500 + b % 14) for a, b in _layered_graph_edges(0, 7)]
    tied_roots = [
        *_chain_edges([2, 600]),
        *_diamond_edges(600, 5),
        *_chain_edges([1, *range(700, 710), 620]),
    ]
    edges = list(
        {
            *random_edges,
            *high_fan_in,
            *unreachable_cycle,
            *tied_roots,
            (335, 100),
            (505, 101),
            (400, 800),
            (620, 800),
        }
    )
    result = graph.nearest_roots(
        materialize(spark.createDataFrame(arrow_table(EDGE_SCHEMA, edges)))
    )
    assert_rows_equal(result, _reference_nearest_roots(edges))
