"""Shards of equal bytes whose documents resemble each other in their metadata.

The table is cut as a k-d tree: each node is split at the weighted median of
its widest metadata dimension until the leaves have the target size.  Medians
come from histograms that Spark sums over all rows; only those sums, a bounded
number for each node, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tunelake.session import written

BINS = 512
#: A median may miss its place by this share of a shard's bytes.
TOLERANCE = 0.002
#: Rows that one task numbers.
NUMBERED_TOGETHER = 200_000
SCALE = float(1 << 31)


@dataclass
class Node:
    """A part of the table that becomes shards ``first`` to ``first + shards - 1``."""

    first: int
    shards: int
    dimension: str | None = None
    cut: int | None = None
    below: Node | None = None
    above: Node | None = None

    def leaves(self) -> list[Node]:
        return [self] if self.below is None else self.below.leaves() + self.above.leaves()

    def place(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        if self.below is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.below.place()).otherwise(self.above.place())


def coordinate(df: DataFrame, name: str) -> Column:
    """A column as a number below 2**31: numbers keep their order on a
    logarithmic scale, anything else is hashed; NULL is 0."""
    value = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, T.NumericType):
        size = F.log2(F.abs(value.cast("double")) + 1) / 1024
        n = (F.signum(value.cast("double")) * size + 1) / 2 * SCALE
        n = F.when(F.isnan(n), 0.0).otherwise(F.least(F.greatest(n, F.lit(0.0)), F.lit(SCALE - 1)))
    else:
        n = F.shiftrightunsigned(F.xxhash64(value.cast("string")), 33)
    return F.when(value.isNull(), 0).otherwise(n.cast("long"))


def _widest(rows: DataFrame, nodes: dict[int, Node], dimensions: list[str]) -> dict[int, tuple[int, int, int]]:
    """Choose each node's dimension; returns its lowest and highest position and its bytes."""
    ends = [f(F.col(d)).alias(f"{d}_{n}") for d in dimensions for f, n in ((F.min, "low"), (F.max, "high"))]
    found = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *ends).collect()}
    spread = {
        d: max(1, max(r[f"{d}_high"] for r in found.values()) - min(r[f"{d}_low"] for r in found.values()))
        for d in dimensions
    } if found else {}
    out = {}
    for first, node in nodes.items():
        if first in found:
            r = found[first]
            node.dimension = max(dimensions, key=lambda d: (r[f"{d}_high"] - r[f"{d}_low"]) / spread[d])
            out[first] = (r[f"{node.dimension}_low"], r[f"{node.dimension}_high"], r["bytes"])
        else:
            node.dimension = dimensions[0]
            out[first] = (0, 0, 0)
    return out


def split_tree(rows: DataFrame, shards: int, dimensions: list[str]) -> Node:
    """The tree over ``rows``, which hold ``size`` and a position (long) for each dimension."""
    root = Node(0, shards)
    while open_ := {n.first: n for n in root.leaves() if n.shards > 1}:
        placed = rows.withColumn("node", root.place()).where(F.col("node").isin(list(open_)))
        ranges = _widest(placed, open_, dimensions)
        # (low, high, bytes wanted from low on, bytes that may be missed)
        search = {
            first: (low, high, total * (n.shards // 2) / n.shards, total / n.shards * TOLERANCE)
            for first, n in open_.items()
            for low, high, total in [ranges[first]]
        }
        cuts = {first: low for first, (low, high, _, _) in search.items() if low >= high}
        while todo := {k: v for k, v in search.items() if k not in cuts}:
            # one row for each node that is still searched, fewer than there are shards
            searched = rows.sparkSession.createDataFrame(
                [
                    (k, dimensions.index(open_[k].dimension), low, high, max(1, -(-(high - low + 1) // BINS)))
                    for k, (low, high, _, _) in todo.items()
                ],
                "node int, dimension int, from long, to long, width long",
            )
            inside = placed.join(F.broadcast(searched), "node").withColumn("p", F.get(F.array(*dimensions), "dimension"))
            bins = (
                inside.where(F.col("p").between(F.col("from"), F.col("to")))
                .groupBy("node", F.floor((F.col("p") - F.col("from")) / F.col("width")).alias("bin"))
                .agg(F.sum("size").alias("bytes"), F.min("p").alias("low"), F.max("p").alias("high"))
            )
            by_node: dict[int, list] = {k: [] for k in todo}
            for r in bins.collect():  # at most BINS for each node
                by_node[r["node"]].append(r)
            for k, (_, _, wanted, missed) in todo.items():
                for r in sorted(by_node[k], key=lambda r: r["low"]):
                    if wanted < r["bytes"]:
                        break
                    wanted -= r["bytes"]
                if min(wanted, r["bytes"] - wanted) <= missed or r["low"] == r["high"]:
                    cuts[k] = r["low"] if wanted <= r["bytes"] / 2 else r["high"] + 1
                else:
                    search[k] = (r["low"], r["high"], wanted, missed)
        for first, node in open_.items():
            left = node.shards // 2
            node.cut = int(cuts[first])
            node.below, node.above = Node(first, left), Node(first + left, node.shards - left)
    return root


def numbered(rows: DataFrame, group: str, row: str, count: int, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    Rows are numbered in parts of bounded size, so a large group is not sorted
    in one task.  ``row`` is unique; ``count`` is the number of all rows.
    """
    parts = max(1, math.ceil(count / NUMBERED_TOGETHER))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(row), F.lit(parts)))
    sums = dealt.groupBy(group, "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy(group, "part").orderBy(row))
    out = dealt.withColumn("own", own).join(sums, [group, "part"])
    return out.withColumn(name, F.col("before") + F.col("own") - 1).drop("part", "own", "before")


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: tuple[str, ...] = ("source", "lang", "n_chars"),
    id_col: str = "doc_id",
    text_col: str = "text",
    row_bytes: int = 16,
) -> DataFrame:
    """The shard of every document and its ``slot`` there.

    A document's ``size`` is its text's UTF-8 bytes and ``row_bytes``.  With
    ``shards`` given, the target is that part of all bytes.  Rows that agree in
    all dimensions are cut anywhere, equal texts next to each other, so one
    large source or text doesn't make a large shard.  A NULL text is empty;
    NULL metadata is a value of its own; ids may be NULL or repeat.  An empty
    table gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
        *[coordinate(docs, c).alias(f"d{i}") for i, c in enumerate(dimensions)],
    )
    # the low half of a position orders rows with equal metadata: by text, then by row
    tie = F.shiftleft(F.pmod("text_crc32", F.lit(1 << 16)), 16) + F.pmod(F.xxhash64("row"), F.lit(1 << 16))
    names = [f"d{i}" for i in range(len(dimensions))]
    rows = written(rows.withColumns({d: F.shiftleft(F.col(d), 32) + tie for d in names}), "shard-rows")
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    shards = shards or max(1, math.ceil((total or 0) / target_bytes))
    placed = rows.withColumn("shard", split_tree(rows, shards, names).place().cast("int"))
    return numbered(placed, "shard", "row", count, "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
