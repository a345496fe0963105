from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tests.support import create_df, values
from tripmart.operators import graphs


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that gains an entry each time an intermediate result is materialized."""
    calls, materialize = [], graphs.materialize

    def materialize_spy(*args, **kwargs):
        calls.append(None)
        return materialize(*args, **kwargs)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return calls


def reference_shortest_paths(edges, sources) -> list[tuple]:
    best = {node: (0, node) for node in sources}
    changed = True
    while changed:
        changed = False
        for src, dst, length in edges:
            if src in best:
                candidate = best[src][0] + length, best[src][1]
                if dst not in best or candidate < best[dst]:
                    best[dst], changed = candidate, True
    return sorted((node, *label) for node, label in best.items())


def search(spark, edges, sources) -> list[tuple]:
    sources_df = create_df(spark, "node source", [(node, node) for node in sources])
    return values(
        graphs.shortest_paths(
            create_df(spark, "node neighbour length", edges), sources_df
        )
    )


def test_connected_components_on_chain_star_and_random_edges(spark, passes):
    rng = random.Random(4)
    chain_edges = list(pairwise(rng.sample(range(1000), 1000)))
    star_edges = [(2999, node) for node in range(2000, 2600)]
    random_edges = [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(220)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (9000, 9000), *star_edges[:5]]
    directed_edges = [
        edge for a, b in edges + edges[::-1] for edge in ((a, b, 0), (b, a, 0))
    ]
    expected = reference_shortest_paths(
        directed_edges, {node for edge in edges for node in edge}
    )
    components_df = graphs.connected_components(
        create_df(spark, "node neighbour", edges)
    )
    assert values(components_df) == [
        (node, root) for node, _, root in expected if node != root
    ]
    assert len(passes) < 15


def test_follow_pointers_detects_complete_broken_and_cyclic_chains(spark, passes):
    complete = [(0, None), *[(node, node - 1) for node in range(1, 300)]]
    broken = [(node, node - 1) for node in range(1000, 1009)]
    cycles = [
        (2000, 2000),
        (2001, 2002),
        (2002, 2003),
        (2003, 2001),
        (2004, 2003),
        (2005, 2004),
    ]
    result_df = graphs.follow_pointers(
        create_df(spark, "node pointer", complete + broken + cycles)
    )
    assert values(result_df) == [
        *[(node, 0, node, "complete") for node, _ in complete],
        *[(node, 1000, node - 1000, "broken") for node, _ in broken],
        *[(node, None, None, "cycle") for node, _ in cycles],
    ]
    assert len(passes) < 13


@pytest.mark.parametrize("count", [200, 90], ids=["dense", "chains and cycles"])
def test_shortest_paths_match_brute_force(spark, count):
    rng = random.Random(5)
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.randrange(4)) for _ in range(count)
    ]
    edges += [(100 + node, 100 + (node + 1) % 11, 2) for node in range(11)]
    assert search(spark, edges, [3, 7, 99, 104]) == reference_shortest_paths(
        edges, [3, 7, 99, 104]
    )


def test_shortest_paths_on_star_with_long_tail_limits_materializations(spark, passes):
    edges = [(0, node) for node in range(1, 3000)] + list(pairwise(range(2999, 3500)))
    directed_edges = [edge for a, b in edges for edge in ((a, b, 1), (b, a, 1))]
    assert search(spark, directed_edges, [0]) == reference_shortest_paths(
        directed_edges, [0]
    )
    assert len(passes) < 40


def test_shortest_paths_on_long_chain_limits_materializations(spark, passes):
    nodes = random.Random(6).sample(range(3001), 3001)
    edges = [edge for a, b in pairwise(nodes) for edge in ((a, b, a % 3), (b, a, 1))]
    assert search(spark, edges, nodes[:1]) == reference_shortest_paths(edges, nodes[:1])
    assert len(passes) < 45
