"""Exact nearest vectors by inner product.

Queries go to every task in passes of bounded size; each task multiplies them
with its rows in tiles, keeps the best of each tile, and the tasks' lists are
merged as a tree.  The data itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.tables import arrow_schema
from tunelake.llm.vectors import (
    TILE_QUERIES,
    TILE_ROWS,
    leaders,
    merged_lists,
    products,
    query_passes,
    union_of,
    vector_rows,
    whole_numbers,
)
from tunelake.session import written


def tile_best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row; of equal ones the first columns."""
    n = scores.shape[1]
    if n <= k:
        return tuple(x.ravel() for x in np.indices(scores.shape))
    last = np.partition(scores, n - k, axis=1)[:, n - k, None]
    found = scores >= last
    crowded = np.flatnonzero(np.count_nonzero(found, axis=1) > k)
    if len(crowded):
        above = scores[crowded] > last[crowded]
        tied = found[crowded] & ~above
        room = k - np.count_nonzero(above, axis=1)[:, None]
        found[crowded] = above | (tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= room))
    return np.nonzero(found)


def _search(rows: DataFrame, queries: DataFrame, k: int, scale: float) -> DataFrame:
    ddl = "shard int, size int, query int, query_id long, id long, score long"
    schema = arrow_schema(ddl)
    asked: dict[int, list] = {}
    for batch in queries.select("id", "vector").toArrow().to_batches():  # one pass, bounded by PASS_BYTES
        for at, vectors in whole_numbers(batch["vector"], scale):
            asked.setdefault(vectors.shape[1], []).append((batch["id"].to_numpy()[at], vectors))
    asked = {n: tuple(np.concatenate(x) for x in zip(*parts)) for n, parts in asked.items()}
    shared = rows.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        best: dict[int, tuple] = {}  # by length of the vectors: query, id, score

        def meet(n: int, ids: np.ndarray, vectors: np.ndarray) -> None:
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], vectors[order]
            names, wanted = shared.value[n]
            found = [best[n]] if n in best else []
            for at in range(0, len(names), TILE_QUERIES):
                scores = products(wanted[at : at + TILE_QUERIES], vectors)
                # a row is no candidate for its own id: look one place further for each such row
                own = names[at : at + TILE_QUERIES]
                low, high = np.searchsorted(ids, own, "left"), np.searchsorted(ids, own, "right")
                q, c = tile_best(scores, k + int((high - low).max(initial=0)))
                other = ids[c] != own[q]
                q, c = q[other], c[other]
                found.append((q + at, ids[c], scores[q, c].astype(np.int64)))
            q, c, s = (np.concatenate(x) for x in zip(*found))
            kept = leaders(q, s, c, k)
            best[n] = q[kept], c[kept], s[kept]

        for batch in batches:
            ids = batch["id"].to_numpy()
            for at, vectors in whole_numbers(batch["vector"], scale):
                if vectors.shape[1] in shared.value:
                    for i in range(0, len(at), TILE_ROWS):
                        meet(vectors.shape[1], ids[at[i : i + TILE_ROWS]], vectors[i : i + TILE_ROWS])
        shard = TaskContext.get().partitionId()
        for n, (q, c, s) in best.items():
            names = shared.value[n][0]
            columns = [np.full(len(q), shard), np.full(len(q), n), q, names[q], c, s]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, schema.types)], schema=schema)

    return rows.select("id", "vector").mapInArrow(run, ddl)


def nearest_vectors(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the inner
    product of both vectors times ``scale``, rounded down.  Of equal scores the
    smaller id comes first; with fewer rows than ``k`` all are returned.  Rows
    with the query's own id are no candidates for it.  A NULL id or vector, and
    one with NULL or infinite components, takes no part; vectors meet only
    others of their length.
    """
    rows = vector_rows(vectors, id_col, vector_col, asked=queries)
    lists = [
        written(_search(rows, part, k, scale).withColumn("part", F.lit(i)), "nearest-vectors")
        for i, part in enumerate(query_passes(rows.where("asked")))
    ]
    found = merged_lists(union_of(lists), ["part", "size", "query", "query_id"], k)
    return found.select("query_id", "rank", "id", "score")
