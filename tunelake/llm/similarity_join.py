"""Near duplicates: documents linked by the Jaccard similarity of their shingles.

The join is exact.  Texts with equal shingle sets form one class.  Two classes
can only link if they share some of their rarest shingles (as many as may be
missing, and a tenth more) and are of about the same size, so classes are first
gathered into pools that share such a shingle, apart for each band of sizes.  Within a pool signature trees find the links.  A pool too
large for one task is dealt out in blocks: each block is linked by itself, then
a few members of each group found, and at last every set outside the pool's
main group with all blocks, so no pair in different groups goes unseen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tunelake.llm.bitmaps import bit_map, marked
from tunelake.llm.signature_tree import SignatureTree, link
from tunelake.llm.tables import arrow_schema, packed, record_batch, unpacked
from tunelake.llm.wordhash import distinct, mixed, shingles, word_hashes
from tunelake.operators.graph import edge_components
from tunelake.operators.joins import broadcast_if_small
from tunelake.session import written

#: Sets, and shingles, that one task compares.
BLOCK_SETS = 4096
BLOCK_SHINGLES = 4_000_000
SALTS = 64


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    return distinct(shingles(word_hashes(text or ""), size))


def class_of(found: np.ndarray) -> int:
    """The same number for equal sets; 0 for the empty one."""
    if not len(found):
        return 0
    return int((np.bitwise_xor.reduce(mixed(found + np.uint64(1))) + np.uint64(len(found))).view(np.int64)) or 1


def rare_shingles(found: np.ndarray, shared: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """As many of the rarest shingles that a linked set shares ``shared_at_least``
    of them, and whether each is marked in ``shared``, a map of a power of two bits."""
    n = len(found)
    wanted = n - -(-percent * n // 100) + n // 10 + 1
    common = marked(found, shared)
    picked = np.concatenate([np.flatnonzero(~common)[:wanted], np.flatnonzero(common)])[:wanted]
    return found[picked], common[picked]


def shared_at_least(n: Column, percent: int) -> Column:
    """How many of its ``rare_shingles`` a set of ``n`` shares with any set it links
    with.  Of both sets' rarest, at least as many are shared as the smaller set takes
    beyond those that may be missing, and it has ``percent`` of ``n`` or more."""
    return F.floor(F.lit(percent) * n / 1000) + 1


def _classes(texts: DataFrame, size: int) -> DataFrame:
    """For each document its class; and shingles that several documents of a task share."""
    ddl = "doc_id long, text_hash long, class long, n_shingles long, shingle long"
    schema = arrow_schema(ddl)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        seen: set[int] = set()
        held: list[np.ndarray] = []

        def shared():
            values = np.sort(np.concatenate(held))
            held.clear()
            often = distinct(values[1:][values[1:] == values[:-1]])
            columns = [pa.nulls(len(often), pa.int64())] * 4 + [pa.array(often.view(np.int64))]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            rows = []
            for doc, text, text_hash in zip(*(c.to_pylist() for c in batch.columns)):
                found = shingle_set(text, size)
                name = class_of(found)
                rows.append((doc, text_hash, name, len(found)))
                if len(found) and name not in seen:
                    seen.add(name)
                    held.append(found)
                if len(held) == 8192:
                    yield shared()
            none = pa.nulls(len(rows), pa.int64())
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [none] * 4
            yield pa.RecordBatch.from_arrays([*columns, none], schema=schema)
        if held:
            yield shared()

    return texts.mapInArrow(run, ddl)


def _postings(texts: DataFrame, shared: np.ndarray, size: int, percent: int) -> DataFrame:
    known = texts.sparkSession.sparkContext.broadcast(shared)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        seen: set[int] = set()
        held: list[tuple] = []

        def out():
            columns = [pa.array(np.concatenate(x)) for x in zip(*held)]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["shingle", "class", "salt", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = shingle_set(text, size)
                name = class_of(found)
                if name and name not in seen:
                    seen.add(name)
                    keys, common = rare_shingles(found, known.value, percent)
                    # a shared shingle's classes meet in parts first
                    salts = np.where(common, name % SALTS + 1, 0).astype(np.int32)
                    held.append((keys.view(np.int64), np.full(len(keys), name), salts, np.full(len(keys), len(found))))
                    if len(held) == 2048:
                        yield out()
        if held:
            yield out()

    return texts.select("text").mapInArrow(run, "shingle long, class long, salt int, n long")


def _pools(postings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``classes`` with their ``pool``; sets that can link have one in common.

    A size lies in a band of its own, as wide as the sizes of linked sets can
    differ, so linked sets are in the same band or in neighbouring ones.  Each
    set takes part in its own band and in the next.
    """
    width = max(math.log(100 / percent), 0.001) * 1.0001
    band = F.floor(F.log("n") / width).cast("int")
    node = lambda name: F.xxhash64(name, "band")

    def met(sets: DataFrame) -> DataFrame:
        """Sets that share a shingle, each with the smallest of them in both its bands."""
        near = Window.partitionBy("shingle", "salt").orderBy("own")
        hub = lambda low, high: F.min("class").over(near.rangeBetween(low, high))
        several = F.max("class").over(near.rangeBetween(-1, 1)) != F.min("class").over(near.rangeBetween(-1, 1))
        found = sets.withColumns({"below": hub(-1, 0), "above": hub(0, 1), "several": several})
        return found.where("salt > 0 OR several").drop("several")

    # a set that shares too few of its shingles with any others has no link
    shared = written(met(postings.withColumn("own", band)).drop("below", "above"), "shared-shingles")
    enough = shared.groupBy("class").agg(F.count("*").alias("shared"), F.first("n").alias("n"))
    enough = enough.where(F.col("shared") >= shared_at_least(F.col("n"), percent)).select("class")
    both = F.array(
        F.struct(F.col("own").alias("band"), F.col("below").alias("hub")),
        F.struct((F.col("own") + 1).alias("band"), F.col("above").alias("hub")),
    )
    met = met(shared.join(enough, "class")).select("shingle", "salt", "class", F.inline(both)).where("salt > 0 OR class != hub")
    met = written(met, "met-sets")
    parts = met.where("salt > 0").select("shingle", "band", F.col("hub").alias("class")).distinct()
    parts = parts.withColumn("hub", F.min("class").over(Window.partitionBy("shingle", "band")))
    ties = met.select("class", "band", "hub").unionByName(parts.select("class", "band", "hub")).where("class != hub")
    found = edge_components(ties.select(node("class").alias("a"), node("hub").alias("b")), "a", "b")

    placed = classes.withColumn("own", band).withColumn("band", F.explode(F.array("own", F.col("own") + 1)))
    placed = placed.withColumn("node", node("class")).join(found, "node").withColumnRenamed("component", "pool")
    placed = written(placed.select("class", "text_hash", "n", "pool", (F.col("own") < F.col("band")).alias("lower")), "pools")
    # sets that are all of their band's own size meet in the next band too
    needed = placed.groupBy("pool").agg(F.max("lower").alias("needed")).where("needed").select("pool")
    return placed.join(needed, "pool").drop("lower")


def _linked(texts: DataFrame, tasks: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the groups of each task's sets.

    ``tasks`` has ``text_hash``, ``class``, ``pool``, ``label``, ``side`` and
    ``task``; the sets are made from the texts on their way to the task, so
    they move once and are never stored.  Side 0 is compared with itself,
    side 1 with side 2.
    """
    columns = ["task", "pool", "class", "label", "side"]
    arrow = arrow_schema("task long, pool long, class long, label long, side int, set binary")

    def sets(batches: Iterator) -> Iterator:
        seen: set[tuple] = set()
        last = None
        for batch in batches:
            rows = []
            for text, *place in zip(*(c.to_pylist() for c in batch.columns)):
                if (own := tuple(place)) not in seen:
                    seen.add(own)
                    if text != last:
                        last, found = text, shingle_set(text, size)
                        name = class_of(found)
                    if name == own[2]:
                        rows.append((*own, found.tobytes()))
                if len(rows) == 2000:
                    yield record_batch(rows, arrow)
                    rows = []
            yield record_batch(rows, arrow)

    def links(key, frame):
        import pandas as pd

        joined = []
        for _, pool in frame.groupby("pool"):
            sides = []
            for side in range(3):
                own = pool[pool["side"] == side].drop_duplicates("class")
                found = [np.frombuffer(s, dtype=np.uint64) for s in own["set"]]
                sides.append((SignatureTree(found), own["label"].to_numpy()) if found else None)
            if sides[0]:
                joined += link(*sides[0], *sides[0], percent)
            if sides[1] and sides[2]:
                joined += link(*sides[1], *sides[2], percent)
        return pd.DataFrame(joined, columns=["a", "b"], dtype="int64")

    near, _ = broadcast_if_small(written(tasks.select("text_hash", *columns), "tasks"))
    placed = texts.select("text", "text_hash").join(near, "text_hash").select("text", *columns)
    made = placed.mapInArrow(sets, "task long, pool long, class long, label long, side int, set binary")
    return written(made.groupBy("task").applyInPandas(links, "a long, b long"), "links")


def _link_large_pools(texts: DataFrame, members: DataFrame, links: DataFrame, size: int, percent: int) -> DataFrame:
    """The links that blocks of the same pool have with each other.

    ``members`` are the classes of pools with several blocks, ``links`` the
    links found within blocks.
    """

    def labelled(found: DataFrame) -> DataFrame:
        groups = edge_components(found, "a", "b").withColumnRenamed("node", "class")
        now = members.join(groups, "class", "left").withColumn("label", F.coalesce("component", "class"))
        return written(now.drop("component"), "pool-groups")

    # a few members of each group, the largest groups first
    now = labelled(links)
    sizes = now.groupBy("pool", "label").agg(F.count("*").alias("members"))
    ranked = sizes.withColumn("rank", F.row_number().over(Window.partitionBy("pool").orderBy(F.desc("members"), "label")))
    few = ranked.where(F.col("rank") <= max(2, BLOCK_SETS // 32)).select("pool", "label")
    picked = now.join(few, ["pool", "label"]).withColumn(
        "nth", F.row_number().over(Window.partitionBy("pool", "label").orderBy(F.xxhash64("class")))
    )
    first = picked.where(F.col("nth") <= 32).withColumns({"task": F.col("pool"), "side": F.lit(0)})
    links = links.unionByName(_linked(texts, first, size, percent))

    # whatever is still outside its pool's largest group meets every other block
    now = labelled(links)
    sizes = now.groupBy("pool", "label").agg(F.count("*").alias("members"))
    main = sizes.groupBy("pool").agg(F.max_by("label", F.struct("members", "label")).alias("main"))
    outside = now.join(main, "pool").where(F.col("label") != F.col("main")).drop("main")
    chunks = outside.select("pool", F.col("block").alias("chunk")).distinct()
    blocks = now.select("pool", "block").distinct()
    apart = F.col("block") != F.col("chunk")
    left = now.join(chunks, "pool").where(apart).withColumn("side", F.lit(1))
    right = outside.withColumnRenamed("block", "chunk").join(blocks, "pool").where(apart).withColumn("side", F.lit(2))
    tasks = left.unionByName(right).withColumn("task", F.xxhash64("pool", "block", "chunk"))
    return links.unionByName(_linked(texts, tasks, size, percent))


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` and ``group_key``.

    Two documents link when their sets of ``size``-word shingles (A-Z read as
    a-z) share ``percent`` of all their shingles; ``component_id`` is the
    smallest id that a document reaches over links, its own included.  A text
    of fewer words is one shingle; one without words, or NULL, links with
    nothing.  Documents without an id still link others; their component is
    NULL only if no member has an id.  ``group_key`` is the same number for all
    documents of a component, and NULL for those without words.  Columns with the names of results are
    replaced.
    """
    rows = docs.select(
        packed(docs).alias("row"),
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.col(f"`{text_col}`").alias("text"),
        F.xxhash64(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("text_hash"),
    )
    texts = rows.select("doc_id", "text", "text_hash")
    read = written(_classes(texts, size), "shingle-classes")
    shared = bit_map(read.where(F.col("shingle").isNotNull()).select("shingle"), "shingle")

    members = read.where(F.col("shingle").isNull() & (F.col("class") != 0))
    classes = members.groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.min("text_hash").alias("text_hash"), F.max("n_shingles").alias("n")
    )

    pools = written(_pools(_postings(texts, shared, size, percent), classes, percent), "needed-pools")
    large = pools.groupBy("pool").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    total = pools.agg(F.sum("n")).first()[0] or 0
    spread = max(int(total // BLOCK_SHINGLES) + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    members_of = pools.join(large, "pool").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    members_of = written(members_of, "pool-blocks")
    # small pools share tasks; each block of a large one has its own
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("pool"), F.lit(spread))).otherwise(F.xxhash64("pool", "block"))
    tasks = members_of.withColumns({"task": task, "label": F.col("class"), "side": F.lit(0)})
    links = _linked(texts, tasks, size, percent)
    several = members_of.where(F.col("blocks") > 1).select("text_hash", "class", "pool", "block")
    if several.limit(1).count():
        links = _link_large_pools(texts, several, links, size, percent)

    groups = edge_components(links, "a", "b").select(F.col("node").alias("class"), F.col("component").alias("label"))
    named = classes.join(groups, "class", "left").withColumn("label", F.coalesce("label", "class"))
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "label").select("class", "label", "component_id")
    found = members.select("doc_id", "text_hash", "class", "n_shingles").distinct().join(named, "class")
    out = rows.select("row", "doc_id", "text_hash").alias("a").join(
        found.alias("b"),
        F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_hash") == F.col("b.text_hash")),
        "left",
    )
    out = out.select(
        "row",
        F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
        F.when(F.col("class").isNull(), F.col("a.doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.col("label").alias("group_key"),
    )
    return unpacked(out, "row", docs.columns, {c: F.col(c) for c in ("n_shingles", "component_id", "group_key")})
