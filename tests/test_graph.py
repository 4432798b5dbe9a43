"""Tests for the correctness and convergence of connected components."""

import random

import pytest

from feedmill.operators.graph import connected_components
from feedmill.sources.folders import Scratch
from tests.helpers import create_df, collect_sorted_tuples


@pytest.fixture
def stored_links(monkeypatch):
    """Record the edge count before each iteration and after the last one."""
    edge_counts, original_keep = [], Scratch.keep

    def spy_keep(scratch, df, *layout):
        stored_df = original_keep(scratch, df, *layout)
        if stored_df.columns == ["a", "b"]:
            edge_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    return edge_counts


def test_star_graphs_centred_on_min_node_converge_in_one_iteration(spark, stored_links):
    edges_df = spark.range(2000).selectExpr("id as a", "id - id % 100 as b")
    assert dict(collect_sorted_tuples(connected_components(edges_df))) == {
        node: node - node % 100 for node in range(2000)
    }
    assert stored_links == [1980, 0]


def test_components_match_reference_implementation(spark, stored_links):
    rng = random.Random(3)
    edges = [tuple(rng.sample(range(300), 2)) for _ in range(150)] + [
        (node, node + 1) for node in range(1000, 1200)
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected[src] | expected[dst]
        expected |= dict.fromkeys(merged, merged)

    actual = {}
    for node, component in collect_sorted_tuples(
        connected_components(create_df(spark, "a long, b long", [*edges * 2, (-1, -1)]))
    ):
        actual.setdefault(component, set()).add(node)
    assert set(map(frozenset, actual.values())) == set(expected.values())
    assert all(component in members for component, members in actual.items())
    assert len(stored_links) < 20
