"""Connected components: long chains contract in few passes, and odd edges are harmless."""

from __future__ import annotations

from lodgeline.operators import graph


def test_chain_contracts_in_few_passes(spark, monkeypatch):
    passes, step = [], graph._small_star
    monkeypatch.setattr(graph, "_small_star", lambda edges: passes.append(1) or step(edges))
    order = [(k * 611) % 1000 for k in range(1000)]  # a chain through all of 0..999
    edges = spark.createDataFrame(list(zip(order, order[1:])), "u long, v long")
    found = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert found == dict.fromkeys(range(1000), 0)
    assert len(passes) < 50


def test_repeated_looped_and_null_edges(spark):
    edges = spark.createDataFrame([(5, 3), (3, 5), (3, 3), (9, 8), (None, 1), (7, 7)], "u long, v long")
    found = sorted(tuple(r) for r in graph.connected_components(edges).collect())
    assert found == [(3, 3), (5, 3), (8, 8), (9, 8)]
    assert graph.connected_components(edges.where("u > 100")).count() == 0
