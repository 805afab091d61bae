"""Hard negatives: rows of another label that score almost as high as a positive.

Both searches are threshold joins.  A tile of the data is indexed for the lowest
score still wanted: dimensions at the end of a vector stay out of the index while
their norm is too small to reach that score.  Partial scores are summed up
dimension by dimension, and a row is dropped once the rest of its norm can't lift
it over the threshold.  Thresholds start high and are lowered until every window
is full; from then on its last place is the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tunelake.llm.tables import arrow_schema
from tunelake.llm.vectors import (
    TILE_QUERIES,
    TILE_ROWS,
    leaders,
    lengths_of,
    merged_lists,
    products,
    query_passes,
    union_of,
    vector_rows,
    whole_numbers,
)
from tunelake.session import written

#: Dimensions whose partial scores are added before rows are dropped.
STEP = 16


@dataclass
class Windows:
    """Wanted lists of the best scores from ``low`` to ``high``, each for one row of ``vectors``.

    ``anchor`` is that row, in ascending order.  A list takes rows of the
    anchor's label, or of all others, but none with the anchor's id.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def norms_from(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from the start of each step on; 0 at the end."""
    steps = np.add.reduceat(np.square(vectors), np.arange(0, vectors.shape[1], STEP), axis=1)
    rest = np.cumsum(steps[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([rest, np.zeros((len(vectors), 1))])) * (1 + 1e-9)


def over_threshold(anchors: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every pair of an anchor and a vector that scores the anchor's ``least`` or
    more: row of the anchor, row of the vector, score."""
    most = lengths_of(anchors).max(initial=0) * lengths_of(vectors).max(initial=0)
    if most >= 1 << 53 or not anchors.size or not vectors.size:
        scores = products(anchors, vectors)
        a, v = np.nonzero(scores >= least[:, None])
        return a, v, scores[a, v].astype(np.int64)

    of_anchor, of_vector = norms_from(anchors), norms_from(vectors)
    ends = of_vector.shape[1] - 1
    # the index: each vector's steps before the tail that alone reaches no anchor's threshold
    reach = np.min(least / np.maximum(of_anchor[:, 0], 1e-300))
    steps = np.count_nonzero(of_vector[:, :-1] >= reach, axis=1) if reach > 0 else np.full(len(vectors), ends)
    rows = np.argsort(-steps, kind="stable")[: np.count_nonzero(steps)]
    exact = np.float32 if most < 1 << 24 else np.float64
    partial = np.zeros((len(anchors), len(rows)), dtype=exact)
    for i in range(ends):
        indexed = int(np.count_nonzero(steps[rows] > i))
        if not indexed:
            break
        at = slice(i * STEP, (i + 1) * STEP)
        partial[:, :indexed] += anchors[:, at].astype(exact) @ vectors[rows[:indexed], at].astype(exact).T
        # still to come: later steps, and those that the index leaves out
        left = np.minimum(i + 1, steps[rows])
        fits = partial + of_anchor[:, left] * of_vector[rows, left] >= least[:, None]
        if i + 1 < ends and np.count_nonzero(some := fits.any(axis=0)) < 0.8 * len(rows):
            rows, partial, fits = rows[some], partial[:, some], fits[:, some]
    if not len(rows):
        return tuple(np.empty(0, dtype=np.int64) for _ in range(3))
    a, v = np.nonzero(fits)
    scores, v = partial[a, v].astype(np.int64), rows[v]
    short = np.flatnonzero(steps[v] < ends)
    for i in range(0, len(short), 1 << 16):  # whole scores where dimensions were left out
        at = short[i : i + (1 << 16)]
        scores[at] = np.einsum("ij,ij->i", anchors[a[at]], vectors[v[at]])
    good = scores >= least[a]
    return a[good], v[good], scores[good]


def fill(w: Windows, held: tuple, ids, labels, vectors, same_label: bool, places: int) -> tuple:
    """``held`` lists (window, id, score) after the given rows have been searched too."""
    anchors, at = np.unique(w.anchor, return_inverse=True)
    reach = lengths_of(w.vectors[w.anchor]) * lengths_of(vectors).max(initial=0) + 1
    high, low = np.minimum(w.high, reach), np.maximum(w.low, -reach)
    first, several = np.searchsorted(w.anchor, anchors), np.bincount(at)
    window, _, score = held
    full = np.bincount(window, minlength=len(at)) >= places
    last = np.full(len(at), np.inf)
    np.minimum.at(last, window, score)
    done = [tuple(x[:0] for x in held)]
    todo, depth = np.ones(len(at), dtype=bool), 1 / 8
    while todo.any():
        least = np.where(full, np.maximum(last, low), high - (high - low) * depth)
        of_anchor = np.full(len(anchors), np.inf)
        np.minimum.at(of_anchor, at[todo], least[todo])
        open_ = np.flatnonzero(of_anchor < np.inf)
        a, v, s = over_threshold(w.vectors[anchors[open_]], vectors, of_anchor[open_])
        a = open_[a]
        good = ((labels[v] == w.labels[anchors[a]]) == same_label) & (ids[v] != w.ids[anchors[a]])
        a, v, s = a[good], v[good], s[good]
        # each pair for all windows of its anchor
        n = several[a]
        own = np.repeat(first[a] - np.cumsum(n) + n, n) + np.arange(n.sum())
        v, s = np.repeat(v, n), np.repeat(s, n)
        good = todo[own] & (s >= np.maximum(w.low[own], least[own])) & (s <= w.high[own])
        mine = todo[window]
        found = [np.concatenate(x) for x in zip((own[good], ids[v[good]], s[good]), tuple(x[mine] for x in held))]
        kept = leaders(found[0], found[2], found[1], places)
        found = tuple(x[kept] for x in found)
        # a window is settled if it is full above its threshold, or nothing is left below
        enough = np.bincount(found[0][found[2] >= least[found[0]]], minlength=len(at)) >= places
        settled = todo & (enough | full | (depth >= 1))
        done.append(tuple(x[settled[found[0]]] for x in found))
        todo &= ~settled
        depth *= 2
    return tuple(np.concatenate(x) for x in zip(*done))


def _search(rows: DataFrame, asked: dict[int, Windows], same_label: bool, places: int, scale: float) -> DataFrame:
    """The lists of every task: ``shard``, ``size`` (of the vectors), ``window``, ``id`` and ``score``."""
    ddl = "shard int, size int, window int, id long, score long"
    schema = arrow_schema(ddl)
    shared = rows.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        lists: dict[tuple, tuple] = {}
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            for at, vectors in whole_numbers(batch["vector"], scale):
                n = vectors.shape[1]
                w = shared.value.get(n)
                for i in range(0, len(at) if w else 0, TILE_ROWS):
                    tile = at[i : i + TILE_ROWS]
                    for j in range(0, len(w.anchor), TILE_QUERIES):
                        part = slice(j, j + TILE_QUERIES)
                        some = Windows(w.ids, w.labels, w.vectors, w.anchor[part], w.low[part], w.high[part])
                        held = lists.get((n, j)) or tuple(np.empty(0, dtype=np.int64) for _ in range(3))
                        lists[n, j] = fill(some, held, ids[tile], labels[tile], vectors[i : i + TILE_ROWS], same_label, places)
        shard = TaskContext.get().partitionId()
        for (n, j), (window, found, score) in lists.items():
            columns = [np.full(len(window), shard), np.full(len(window), n), window + j, found, score]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, schema.types)], schema=schema)

    return written(rows.select("id", "label", "vector").mapInArrow(run, ddl), "window-lists")


def _anchors(part: DataFrame, scale: float) -> dict[int, Windows]:
    """One window over all scores for each anchor of a pass, by length of the vectors."""
    found: dict[int, list] = {}
    for batch in part.select("id", "label", "vector").toArrow().to_batches():  # bounded by the size of a pass
        for at, vectors in whole_numbers(batch["vector"], scale):
            found.setdefault(vectors.shape[1], []).append((batch["id"].to_numpy()[at], batch["label"].to_numpy()[at], vectors))
    out = {}
    for n, parts in found.items():
        ids, labels, vectors = (np.concatenate(x) for x in zip(*parts))
        every = np.full(len(ids), np.inf)
        out[n] = Windows(ids, labels, vectors, np.arange(len(ids)), -every, every)
    return out


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Negatives for each anchor (rows where ``anchors`` holds) and positive.

    An anchor's positives are the ``positives`` rows of its label with the
    highest inner product.  The negatives of a positive are the first
    ``negatives`` rows of other labels whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; scores are inner products of the
    vectors times ``scale``, rounded down.  Of equal scores the smaller id comes
    first; where fewer rows qualify, all are returned.

    Rows with the anchor's own id are neither.  A row takes no part if its id,
    label or vector is NULL, or a component is NULL or infinite; vectors meet
    only others of their length.
    """
    kind = vectors.schema[label_col].dataType
    label = F.col(f"`{label_col}`")
    label = label.cast("long") if isinstance(kind, IntegralType) else F.when(label.isNotNull(), F.xxhash64(label))
    rows = vector_rows(vectors, id_col, vector_col, label=label, asked=anchors).where(F.col("label").isNotNull())
    spark = vectors.sparkSession
    found = []
    for part in query_passes(rows.where("asked")):
        asked = _anchors(part, scale)
        near = merged_lists(_search(rows, asked, True, positives, scale), ["size", "window"], positives)
        near = near.select("size", "window", "id", "score").toArrow().to_pandas()
        near = near.sort_values(["size", "window", "score", "id"])
        wanted, pairs = {}, []
        for n, own in near.groupby("size"):
            w, anchor, score = asked[n], own["window"].to_numpy(), own["score"].to_numpy()
            low = np.array([-(-least_percent * s // 100) for s in score.tolist()], dtype=np.float64)
            high = np.array([most_percent * s // 100 for s in score.tolist()], dtype=np.float64)
            wanted[n] = Windows(w.ids, w.labels, w.vectors, anchor, low, high)
            pairs.append(own.assign(anchor_id=w.ids[anchor], window=np.arange(len(own))))
        ddl = "size int, window int, anchor_id long, positive_id long, positive_score long"
        named = spark.createDataFrame([], ddl)
        if pairs:
            named = pd.concat(pairs).rename(columns={"id": "positive_id", "score": "positive_score"})
            named = spark.createDataFrame(named[[c.split()[0] for c in ddl.split(", ")]], ddl)
        lists = merged_lists(_search(rows, wanted, False, negatives, scale), ["size", "window"], negatives)
        found.append(lists.join(F.broadcast(named), ["size", "window"]))
    return union_of(found).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
