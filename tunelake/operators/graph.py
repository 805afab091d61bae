"""Iterative graph algorithms as DataFrame plans.

Both run a fixed-point loop whose state is checkpointed to the shared
checkpoint folder, so the lineage stays short and a lost executor only costs
the current steps.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.session import cut_lineage


def edge_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``component`` (the smallest node reached) of every ``node`` in ``edges``.

    Every node points at its smallest neighbour; pointers are followed to
    their ends by doubling, and the ends become the nodes of the next, smaller
    graph.  Rounds grow with the logarithm of the longest chain.  NULL ends
    and edges from a node to itself are ignored.
    """
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v").distinct()
    pairs = cut_lineage(pairs)
    found = None
    while pairs.limit(1).count():
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        ends = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("to"))
        ends = cut_lineage(ends.select("node", F.least("node", "to").alias("to")))
        moved = True
        while moved:
            onward = ends.select(F.col("node").alias("to"), F.col("to").alias("further"))
            ends = cut_lineage(
                ends.join(onward, "to").select("node", F.col("further").alias("to"), (F.col("to") != F.col("further")).alias("moved"))
            )
            moved = bool(ends.where("moved").limit(1).count())
            ends = ends.select("node", "to")
        if found is None:
            found = ends
        else:
            later = ends.select(F.col("node").alias("to"), F.col("to").alias("last"))
            found = found.join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
        u = ends.select(F.col("node").alias("u"), F.col("to").alias("x"))
        v = ends.select(F.col("node").alias("v"), F.col("to").alias("y"))
        pairs = cut_lineage(
            pairs.join(u, "u").join(v, "v").select(F.col("x").alias("u"), F.col("y").alias("v")).where("u != v").distinct()
        )
    if found is None:
        found = pairs.select(F.col("u").alias("node"), F.col("v").alias("to"))
    return found.select("node", F.col("to").alias("component"))


def connected_components(pairs: DataFrame, node: str, group: str) -> DataFrame:
    """Label every ``node`` with the smallest node of its component, where
    nodes are linked when they share a ``group`` value.

    ``pairs`` holds (group, node) rows.  Each group links its nodes to its
    smallest one; no pairs within a group are ever formed, so a large group
    costs rows, not rows squared.
    """
    pairs = cut_lineage(pairs.select(group, node).distinct())
    hubs = pairs.groupBy(group).agg(F.min(node).alias("hub"))
    found = edge_components(pairs.join(hubs, group), node, "hub").withColumnRenamed("node", node)
    nodes = pairs.select(node).where(F.col(node).isNotNull()).distinct()
    return nodes.join(found, node, "left").select(node, F.coalesce("component", node).alias("label"))


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    block: int = 5,
    extrapolate: bool = True,
) -> DataFrame:
    """PageRank of weighted ``edges`` (src, dst, weight) over ``nodes`` (node).

    Teleport is uniform, out-edges are followed in proportion to weight and
    nodes without out-edges spread their rank uniformly, so ranks sum to 1.

    With uniform teleport and uniform redistribution of dangling rank, the
    rank vector is proportional to the fixed point of
    ``x = damping * P'x + 1/n`` where dangling nodes simply send nothing.
    That iteration needs no global sum per step, so a block of steps is one
    lazy plan that reads the previous state once; the state is checkpointed
    after each block, and a single normalisation at the end gives ranks that
    sum to 1.  Iteration stops when a block changes the normalised ranks by
    less than ``tol`` in total (L1).

    With ``extrapolate`` the iterates at three consecutive block ends are
    combined by Aitken's delta-squared rule per node (the error of a power
    iteration decays geometrically, so equally spaced iterates qualify).
    Iteration always continues from there until the stopping rule holds, so
    extrapolation can only change how many steps are needed, not the answer.

    Nodes are numbered, and the edges are kept dealt out by their source for as
    long as the loop runs, so a step shuffles numbers only and never the edges.
    """
    names = cut_lineage(cut_lineage(nodes.select("node").distinct()).withColumn("id", F.monotonically_increasing_id()))
    nodes = names.select(F.col("id").alias("node"))
    n = nodes.count()
    if n == 0:
        return names.select("node", F.lit(0.0).alias("rank"))
    src, dst = (names.select(F.col("node").alias(c), F.col("id").alias(f"{c}_id")) for c in ("src", "dst"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    numbered = edges.join(out_w, "src").join(src, "src").join(dst, "dst").select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), (F.col("weight") / F.col("out_w")).alias("p")
    )
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trans = cut_lineage(numbered).repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    x = cut_lineage(nodes.withColumn("x", F.lit(1.0 / n)))

    zero = nodes.select(F.col("node").alias("dst"), F.lit(0.0).alias("c"))

    def step(cur: DataFrame) -> DataFrame:
        # every node gets a zero contribution, so one aggregation yields all
        # nodes and no join back to the node list is needed
        flows = trans.join(cur.select(F.col("node").alias("src"), "x"), "src").select(
            "dst", (F.col("p") * F.col("x")).alias("c")
        )
        contrib = flows.unionByName(zero).groupBy("dst").agg(F.sum("c").alias("c"))
        return contrib.select(
            F.col("dst").alias("node"), (F.lit(1.0 / n) + F.lit(damping) * F.col("c")).alias("x")
        )

    total = float(x.agg(F.sum("x")).first()[0])
    history: list[DataFrame] = []
    while True:
        cur = x
        for _ in range(block):
            cur = step(cur)
        cur = cut_lineage(cur)
        stats = cur.join(x.select("node", F.col("x").alias("old")), "node").agg(
            F.sum("x").alias("s"), F.sum(F.abs(F.col("x") / F.lit(total) - F.col("old") / F.lit(total))).alias("d")
        ).first()
        new_total, delta = float(stats["s"]), stats["d"]
        x, prev_total = cur, total
        total = new_total
        # the change is measured on ranks normalised by each state's own sum
        if delta is not None and abs(delta) + abs(new_total - prev_total) / new_total < tol:
            break
        history = (history + [x])[-3:]
        if extrapolate and len(history) == 3:
            x = cut_lineage(_aitken(*history))
            total = float(x.agg(F.sum("x")).first()[0])
            history = [x]
    trans.unpersist()
    ranks = x.select(F.col("node").alias("id"), (F.col("x") / F.lit(total)).alias("rank"))
    return names.join(ranks, "id").select("node", "rank")


def _aitken(x0: DataFrame, x1: DataFrame, x2: DataFrame) -> DataFrame:
    """Per-node Aitken delta-squared estimate of the limit of x0, x1, x2."""
    j = x2.join(x1.withColumnRenamed("x", "x1"), "node").join(x0.withColumnRenamed("x", "x0"), "node")
    d1 = F.col("x") - F.col("x1")
    d2 = F.col("x") - F.lit(2.0) * F.col("x1") + F.col("x0")
    est = F.col("x") - d1 * d1 / d2
    safe = (F.abs(d2) > F.lit(1e-300)) & (est > F.lit(0.0))
    return j.select("node", F.when(safe, est).otherwise(F.col("x")).alias("x"))
