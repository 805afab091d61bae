"""Phrases, nearest vectors and hard negatives against brute force.

All texts and vectors are made up for the tests.
"""

import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelake.llm import phrases
from tunelake.llm.hard_negatives import mine_hard_negatives, over_threshold
from tunelake.llm.vector_search import nearest_vectors, tile_best
from tunelake.llm.vectors import products

VECTORS = "vec_id long, embedding array<float>, label int, score int"


def texts():
    r = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Ümlaut", "it's"]
    rows = []
    for i in range(400):
        text = " ".join(r.choice(words) + r.choice(["", "", "", ".", ",\n"]) for _ in range(60))
        rows.append((text + " New York City hall\tof fame! new york", r.choice(["en", "de", None]), i))
    return rows + [(None, "en", 1), ("", None, 2), (" . ,", "fr", 3), (rows[0][0], rows[0][1], 0)] + [("same words here " * 900, "en", 4)]


def expected_phrases(rows, support, covered, top):
    """The definition, phrase by phrase, over exact counts from SQL."""
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in rows])
    found = con.execute(phrases.PHRASE_COUNTS_SQL).fetchall()
    out = []
    for lang in {r[0] for r in found}:
        f = {tuple(p.split(" ")): a for x, p, _, a in found if x == lang}
        inside = {
            p[i : i + n]
            for p, a in f.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
            if 100 * a >= covered * f[p[i : i + n]]
        }
        scored = []
        for p, a in f.items():
            if len(p) > 1 and p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, x, y, -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("chunk", [phrases.CHUNK_BYTES, 500])
def test_phrases_match_exact_counts(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    rows = texts()
    docs = spark.createDataFrame(rows, "text string, lang string, rank int").repartition(5)
    got = phrases.find_phrases(docs, top=50).collect()
    assert sorted((r.lang, r.rank, r.phrase, r.a, r.l, r.r, r.score) for r in got) == expected_phrases(rows, 30, 80, 50)
    assert any(r.phrase == "new york city hall" for r in got)
    total = sum(len(p.split()) for t, x, _ in rows if x == "en" for p in [(t or "").translate({ord(c): " " for c in ".,!"})])
    assert {r.n for r in got if r.lang == "en"} == {total}


def test_only_phrases_that_can_reach_the_support_are_counted(spark):
    places = {"often": [5] * 6, "here": [9, 0, 0, 0, 0, 0], "maybe": [10, 0, 0, 0, 0, 0], "two": [8, 5, 0, 0, 0, 0]}
    rows = [(shard, "en", (word + ". ") * n) for word, counts in places.items() for shard, n in enumerate(counts)]
    texts = spark.createDataFrame(rows, "shard int, lang string, text string").withColumn("text", F.encode("text", "UTF-8"))
    # a shard in which a word isn't frequent may still hold it four times
    assert phrases._mined(texts, (1,), 30, 6, 2).count() == 2


def test_no_phrases_in_an_empty_table(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def vectors(n=600, size=20):
    r = np.random.default_rng(5)
    rows = [(i, [float(x) for x in r.normal(size=size).astype(np.float32)], int(r.integers(4)), 7) for i in range(n)]
    same = rows[3][1]
    rows += [(1000 + i, same, i % 5, 7) for i in range(200)]  # a very common vector
    rows += [
        (2000, None, 1, 0), (2050, [1.0] * (size - 1) + [None], 1, 0), (2100, [math.nan] * size, 1, 0),
        (2150, [math.inf] * size, 1, 0), (None, same, 1, 0), (2200, [0.5, 0.25], 2, 0), (2201, [0.5, 1.0], 2, 0),
        (2202, [0.5, -1.0], 3, 0), (2300, same, None, 0), (2350, [], 1, 0), (50, same, 2, 0),
    ]
    return rows


def usable(rows, scale=256):
    return [
        (i, tuple(math.floor(scale * float(np.float32(x))) for x in v), label)
        for i, v, label, _ in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]


def ranked(rows, own, vector):
    found = [(-sum(a * b for a, b in zip(vector, v)), i, label) for i, v, label in rows if len(v) == len(vector) and i != own]
    return sorted(found, key=lambda x: x[:2])


def test_nearest_vectors_match_brute_force(spark):
    rows = vectors()
    got = nearest_vectors(spark.createDataFrame(rows, VECTORS).repartition(20), F.col("vec_id") % 50 == 0, k=5).collect()
    want = Counter()
    for i, v, _ in (good := usable(rows)):
        if i % 50 == 0:
            want.update((i, n + 1, other, -s) for n, (s, other, _) in enumerate(ranked(good, i, v)[:5]))
    assert Counter(map(tuple, got)) == want


def test_hard_negatives_match_brute_force(spark):
    rows = vectors()
    got = mine_hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(20), F.col("vec_id") % 50 == 0).collect()
    good = [r for r in usable(rows) if r[2] is not None]
    want = Counter()
    for i, v, label in good:
        if i % 50 == 0:
            near = ranked(good, i, v)
            for p, positive, _ in [x for x in near if x[2] == label][:5]:
                window = [x for x in near if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
                want.update((i, positive, n + 1, other, -p, -s) for n, (s, other, _) in enumerate(window))
    assert Counter(map(tuple, got)) == want


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert nearest_vectors(none, F.lit(True)).collect() == []
    assert mine_hard_negatives(none, F.lit(True)).collect() == []


@pytest.mark.parametrize("size", [1, 1e4, 1e12])
def test_products_and_thresholds_are_exact(size):
    r = np.random.default_rng(1)
    a, b = (np.floor(size * r.normal(size=(n, 40))) for n in (7, 90))
    want = np.array([[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a], dtype=object)
    clipped = np.clip(want, -(2**63), 2**63 - 1)
    assert (products(a, b).astype(object) == clipped).all()
    least = np.quantile(clipped.astype(float), 0.9, axis=1)
    i, j, s = over_threshold(a, b, least)
    assert {(x, y): z for x, y, z in zip(i.tolist(), j.tolist(), s.tolist())} == {
        (x, y): clipped[x, y] for x in range(7) for y in range(90) if clipped[x, y] >= least[x]
    }


def test_ties_go_to_the_first_columns():
    scores = np.array([[1, 5, 5, 5, 0], [2, 2, 2, 2, 9]])
    assert sorted(zip(*(x.tolist() for x in tile_best(scores, 2)))) == [(0, 1), (0, 2), (1, 0), (1, 4)]
