"""Integer vectors in Arrow batches, and top lists merged over many tasks.

Components are rounded down to multiples of ``1 / scale``.  Inner products are
then whole numbers and come out the same in any order of work, so results don't
change with the number of tasks, and equal scores are really ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of query vectors that one pass over the data carries to every task.
PASS_BYTES = 64 << 20
#: Vectors of the data that are compared at once, and queries they meet at once.
TILE_ROWS, TILE_QUERIES = 4096, 512
#: Top lists of one query that one merging step takes in.
FAN = 16
LONG = np.iinfo(np.int64)


def vector_rows(df: DataFrame, id_col: str, vector_col: str, **more: Column) -> DataFrame:
    """``id`` (long), ``vector`` (doubles) and the columns ``more`` of all rows
    that take part: those with an id and a vector of finite components."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"), *[c.alias(k) for k, c in more.items()])
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return rows.where(F.col("id").isNotNull() & finite)


def whole_numbers(column, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and matrix of the vectors of each length in an Arrow list column."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False))
    ends = np.cumsum(lengths)
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        at = (ends[rows] - n)[:, None] + np.arange(n)
        yield rows, flat[at]


def lengths_of(vectors: np.ndarray) -> np.ndarray:
    """Euclidean norms, never too small."""
    return np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1)) * (1 + 1e-9)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``, all whole numbers.

    No partial sum exceeds the product of two norms, which says how wide the
    numbers must be.  Products beyond 64 bits are held at the largest long.
    """
    most = lengths_of(a).max(initial=0) * lengths_of(b).max(initial=0)
    if most < 1 << 24:
        return a.astype(np.float32) @ b.astype(np.float32).T
    if most < 1 << 53:
        return a @ b.T
    exact = np.array([[int(x) for x in row] for row in a], dtype=object).reshape(a.shape)
    other = np.array([[int(x) for x in row] for row in b], dtype=object).reshape(b.shape)
    found = np.zeros((len(a), len(b)), dtype=object) + exact @ other.T
    return np.clip(found, LONG.min, LONG.max).astype(np.int64)


def leaders(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of each group: highest score, then smallest id."""
    order = np.lexsort((ids, -score, group))
    own = group[order]
    first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))) if len(own) else own
    rank = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))
    return order[rank < k]


def query_passes(queries: DataFrame, vector_col: str = "vector") -> Iterator[DataFrame]:
    """``queries`` in parts of about ``PASS_BYTES``, so that each can go to every task."""
    size = queries.agg(F.sum(8 * F.size(vector_col) + 64)).first()[0] or 0
    passes = int(size // PASS_BYTES) + 1
    for i in range(passes):
        yield queries.where(F.pmod(F.xxhash64("id", vector_col), F.lit(passes)) == i)


def merged_lists(lists: DataFrame, key: list[str], k: int) -> DataFrame:
    """The first ``k`` of each ``key`` as ``rank``, from the lists of all shards.

    ``lists`` is a written table with ``shard``, ``score`` and ``id``.  Lists are merged as a tree, so
    no step sees more than ``FAN`` lists of one key, however many tasks made them.
    """
    order = [F.desc("score"), F.asc("id")]
    shards = (lists.agg(F.max("shard")).first()[0] or 0) + 1
    while shards > FAN:
        shards = -(-shards // FAN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN).cast("int"))
        rank = F.row_number().over(Window.partitionBy(*key, "shard").orderBy(*order))
        lists = lists.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return lists.drop("shard").withColumn("rank", rank).where(F.col("rank") <= k)


def union_of(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
