"""Connected components on long chains, hubs and random graphs."""

import random

from arrears.operators import graph


def labels_of(edges):
    label = {}
    members = {}
    for a, b in edges:
        for x in (a, b):
            if x not in label:
                label[x], members[x] = x, {x}
        low, high = sorted((label[a], label[b]))
        if low != high:
            for x in members[high]:
                label[x] = low
            members[low] |= members.pop(high)
    return label


def check(spark, edges):
    rows = spark.createDataFrame(edges, "a bigint, b bigint")
    found = graph.connected_components(rows, "a", "b").collect()
    assert {r.node: r.label for r in found} == labels_of([(a, b) for a, b in edges if a is not None and b is not None and a != b])
    assert len(found) == len({r.node for r in found})


def test_shuffled_chain_is_one_component_after_few_rounds(spark, monkeypatch):
    ids = list(range(5000))
    random.Random(1).shuffle(ids)
    rounds = []
    star = graph._star
    monkeypatch.setattr(graph, "_star", lambda *a: rounds.append(1) or star(*a))
    check(spark, list(zip(ids, ids[1:])))
    assert len(rounds) / 2 <= 24


def test_random_graph_with_hub_loops_and_missing_ends(spark, monkeypatch):
    rng = random.Random(2)
    edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(500)] + [(7, 1000 + i) for i in range(300)]
    check(spark, [*edges, *edges[:50], (3, 3), (None, 4), (5, None)])
    monkeypatch.setattr(graph, "BROADCAST_MAX_ROWS", 0)
    check(spark, edges)
    assert graph.connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").collect() == []
