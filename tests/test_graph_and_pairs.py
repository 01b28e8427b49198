"""Connected components and sorted-neighbourhood pairs against brute force."""

from __future__ import annotations

import random

from medledger.operators import graph, pairs
from medledger.operators.graph import connected_components, link_components
from medledger.operators.pairs import shared_value_pairs, sorted_neighbourhood
from pyspark.sql import functions as F


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for n, a in edges:
        by_attr.setdefault(a, []).append(n)
    for ns in by_attr.values():
        for other in ns[1:]:
            ra, rb = find(ns[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_components_match_union_find_with_a_hot_attribute(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:04d}" for i in range(400)]
    edges = [(n, f"a{rnd.randrange(300)}") for n in nodes if rnd.random() < 0.8]
    edges += [(n, "HOT") for n in nodes[:150]]
    edges += [(nodes[i], f"chain{i}") for i in range(200, 260)] + [(nodes[i + 1], f"chain{i}") for i in range(200, 260)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "node string, attr string")
    got = {r["node"]: r["label"] for r in connected_components(ndf, edf).collect()}
    assert got == brute_components(nodes, edges)


def test_sorted_neighbourhood_pairs_are_window_neighbours(spark):
    rows = [(f"id{i}", k) for i, k in enumerate(["b", "a", "c", "a", None, "b", "a"])]
    df = spark.createDataFrame(rows, "id string, k string")
    got = {(r["id_a"], r["id_b"]) for r in sorted_neighbourhood(df, "id", F.col("k"), window=1).collect()}
    order = sorted([(k, i) for i, k in rows if k is not None])
    want = {tuple(sorted((order[j][1], order[j + 1][1]))) for j in range(len(order) - 1)}
    assert got == want


def test_many_records_with_one_value_are_held_together_by_few_pairs(spark):
    df = spark.createDataFrame([(f"p{i:03d}", "same" if i % 2 else f"own{i}") for i in range(200)], "id string, k string")
    pairs = [tuple(r) for r in shared_value_pairs(df, "id", F.col("k")).collect()]
    assert sorted(pairs) == [("p001", f"p{i:03d}") for i in range(3, 200, 2)]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 3000).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = link_components(links)
    assert found.count() == 3000 and found.where("label != 0").count() == 0


def test_components_do_not_depend_on_how_links_are_joined(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 3) for i in range(30)] + [(100, 101), (102, 101), (7, 7)], "a long, b long")
    monkeypatch.setattr(graph, "BROADCAST_ROWS", 0)
    found = {r.node: r.label for r in graph.link_components(links).collect()}
    assert found == {i: i % 3 for i in range(33)} | {100: 100, 101: 100, 102: 100}


def test_many_links_are_joined_without_sending_them_through_the_driver(spark):
    links = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long")
    plan = graph._stars(links, 50_000)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan and "strategy=broadcast" not in plan


def test_neighbours_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK", 4)
    df = spark.range(1, 31).select(F.format_string("%02d", "id").alias("id"), F.col("id").alias("k"))
    got = sorted(tuple(r) for r in sorted_neighbourhood(df, "id", F.col("k"), window=3).collect())
    assert got == [(f"{i:02d}", f"{i + d:02d}") for i in range(1, 31) for d in (1, 2, 3) if i + d <= 30]
