"""Ordered neighbours and graph loops against brute-force versions."""

import random

import numpy as np
from pyspark.sql import functions as F

from tunelake.operators.graph import connected_components, pagerank
from tunelake.operators.sequence import sequence_neighbors


def test_sequence_neighbors_match_sorted_python(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{rnd.randrange(5)}"  # one key holds two thirds of the rows
        rows.append((key, rnd.choice([None] + list(range(50))), i, rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "key string, t int, seq int, v string")
    out = sequence_neighbors(df, ["key"], ["t", "seq"], (F.col("t") / 10).cast("int"), ["v"])
    got = {(r.key, r.seq): (r.prev_v, r.position) for r in out.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        for pos, r in enumerate(ordered, 1):
            want[(key, r[2])] = (ordered[pos - 2][3] if pos > 1 else None, pos)
    assert got == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(40), f"u{rnd.randrange(60):02d}") for _ in range(90)]
    pairs += [(999, f"u{i:02d}") for i in range(0, 60, 7)]  # one large group
    df = spark.createDataFrame(pairs, "g int, n string")
    got = {r.n: r.label for r in connected_components(df, "n", "g").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = {}
    for g, n in pairs:
        by_group.setdefault(g, []).append(n)
    for ns in by_group.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            parent[max(a, b)] = min(a, b)
    nodes = {n for _, n in pairs}
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in comps.values() for n in members}
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark):
    rnd = random.Random(9)
    names = [f"s{i}" for i in range(25)]
    edges = {}
    for _ in range(60):
        a, b = rnd.choice(names[:20]), rnd.choice(names)  # s20..s24 have no out-edges
        edges[(a, b)] = edges.get((a, b), 0) + 1.0
    e = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src string, dst string, weight double")
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    got = {r.node: r.rank for r in pagerank(e, nodes).collect()}
    n = len(names)
    idx = {s: i for i, s in enumerate(names)}
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - 0.85) / n + 0.85 * (m @ spread + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for s in names:
        assert abs(got[s] - r[idx[s]]) < 1e-9


def test_sequence_neighbors_descending_with_ties(spark):
    rows = [("k", t, v) for t, v in [(3, "x"), (3, "y"), (2, "z"), (None, "n"), (1, "w"), (1, "w")]]
    df = spark.createDataFrame(rows, "key string, t int, v string")
    out = sequence_neighbors(df, ["key"], ["t"], F.col("t"), ["v"], descending=True)
    got = sorted((r.position, r.t, r.v, r.prev_v) for r in out.collect())
    seq = [(p, t, v) for p, (t, v) in enumerate([(3, "y"), (3, "x"), (2, "z"), (1, "w"), (1, "w"), (None, "n")], 1)]
    want = [(p, t, v, seq[i - 1][2] if i else None) for i, (p, t, v) in enumerate(seq)]
    assert got == sorted(want, key=lambda x: x[0])
