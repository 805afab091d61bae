"""Collocations: phrases whose words occur together more often than apart.

Counting every phrase of a corpus moves far more rows than the frequent ones
need.  So documents are dealt into shards, and each shard is mined for phrases
with their share of the support: a phrase that is frequent overall is frequent
in at least one shard.  The counts of the shards that found a phrase also bound
how often it can occur in all, and what can't reach the support is left out.  The
rest is counted over all documents, by its text, so the counts are exact.  Each
shard is mined by many tasks, which exchange sorted hashes instead of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.bitmaps import bit_map, marked
from tunelake.llm.tables import arrow_schema, record_batch
from tunelake.llm.wordhash import byte_set, hashes_between, mixed, shingles, word_bounds
from tunelake.session import written

#: Characters that end a piece of text; no phrase goes over them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_break = byte_set(BREAKS)
_gap = byte_set(BREAKS + b" \t")

SHARDS = 6
#: Text that is hashed at once, and words that are counted at once.
CHUNK_BYTES = 1 << 19
HELD_WORDS = 1 << 21
#: Hashes that one group of the exchange counts, on average.
GROUP_HASHES = 1 << 21
BATCH_ROWS = 50_000

PHRASE_COUNTS_SQL = r"""
WITH piece AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n-\r]')) AS p
  FROM documents
), word AS (
  SELECT lang, list_filter(regexp_split_to_array(p, '[ \t]+'), lambda x: x <> '') AS w FROM piece
)
SELECT lang, array_to_string(w[i : i + k - 1], ' ') AS phrase, k AS words, count(*) AS a
FROM word, unnest([1, 2, 3, 4]) AS s(k), unnest(range(1, greatest(len(w) - k + 2, 1))) AS u(i)
GROUP BY ALL HAVING count(*) >= 30
"""


def _parts(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about ``CHUNK_BYTES``, cut where a piece ends."""
    while len(text) > CHUNK_BYTES:
        cut = max(text.rfind(bytes([c]), 0, CHUNK_BYTES) for c in BREAKS)
        if cut < 0:
            found = [at for c in BREAKS if (at := text.find(bytes([c]), CHUNK_BYTES)) >= 0]
            if not found:
                break
            cut = min(found)
        yield text[:cut]
        text = text[cut + 1 :]
    yield text


def _rows(batches: Iterator) -> Iterator[tuple]:
    """The rows of ``batches``, of which few are copied out at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 256).columns))


def _chunks(batches: Iterator) -> Iterator[tuple]:
    """(shard, lang, text) with the texts of many documents joined; NULL at the end of the input."""
    waiting: dict[tuple, list[bytes]] = {}
    sizes: dict[tuple, int] = {}
    for shard, lang, text in _rows(batches):
        for part in _parts(text):
            key = shard, lang
            waiting.setdefault(key, []).append(part)
            sizes[key] = sizes.get(key, 0) + len(part) + 1
            if sizes[key] >= CHUNK_BYTES:
                yield *key, b"\n".join(waiting.pop(key))
                sizes[key] = 0
    for key, parts in waiting.items():
        yield *key, b"\n".join(parts)


class _Words:
    """The words of a text, and hashes of its phrases."""

    def __init__(self, text: bytes, lang: str):
        data = np.frombuffer(text, dtype=np.uint8)
        self.starts, self.ends = word_bounds(data, _gap)
        self.hashes = hashes_between(data, self.starts, self.ends)
        self.piece = np.cumsum(_break[data], dtype=np.int32)[self.starts]
        name = np.frombuffer(lang.encode(), dtype=np.uint8)
        self.lang = hashes_between(name, np.array([0]), np.array([len(name)]))[0]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of ``size`` words from each word on, and whether one piece holds them."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.empty(0, dtype=np.uint64), np.empty(0, dtype=bool)
        return mixed(shingles(self.hashes, size) ^ self.lang), self.piece[:n] == self.piece[size - 1 :]

    def longer(self, size: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``phrases``; only where each pair of neighbours is in the map ``known``."""
        hashes, whole = self.phrases(size)
        if len(hashes):
            pairs, _ = self.phrases(2)
            good = marked(pairs, known)
            for i in range(size - 1):
                whole = whole & good[i : i + len(whole)]
        return hashes, whole


def _counted(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ``hashes`` in order, with the sums of their ``counts``."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[first], np.add.reduceat(counts[order], first, dtype=counts.dtype)


def _mined(texts: DataFrame, sizes: tuple[int, ...], support: int, shards: int, groups: int, known=None) -> DataFrame:
    """Hashes of phrases of ``sizes`` words that may occur ``support`` times in all shards.

    Each is frequent in some shard, and a shard that didn't find it has it less
    often than its share of the support.
    """
    local = -(-support // shards)
    ddl = "place int, shard int, hashes binary, counts binary"
    schema = arrow_schema(ddl)

    def count(batches: Iterator) -> Iterator:
        held: dict[int, list[np.ndarray]] = {}
        words = 0

        def out() -> Iterator:
            for shard, found in held.items():
                hashes = np.concatenate(found)
                if not len(hashes):
                    continue
                hashes, counts = _counted(hashes, np.ones(len(hashes), dtype=np.int32))
                # in order, so each group's hashes lie together
                bounds = np.array([(i << 64) // groups for i in range(1, groups)], dtype=np.uint64)
                cuts = [0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)]
                rows = [(i, shard, hashes[a:b].tobytes(), counts[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield record_batch(rows, schema)
            held.clear()

        for shard, lang, text in _chunks(batches):
            own = _Words(text, lang)
            for size in sizes:
                hashes, good = own.phrases(size) if known is None else own.longer(size, known.value)
                held.setdefault(shard, []).append(hashes[good])
            words += len(own.starts)
            if words >= HELD_WORDS:
                yield from out()
                words = 0
        yield from out()

    def frequent(table):
        import pyarrow as pa

        hashes, counts = (
            [np.frombuffer(x, dtype=t) for x in table[name].to_pylist()]
            for name, t in (("hashes", np.uint64), ("counts", np.int32))
        )
        hashes, counts = _counted(np.concatenate(hashes), np.concatenate(counts).astype(np.int64))
        found = counts >= local
        return pa.table({"hash": hashes[found].view(np.int64), "n": counts[found]})

    parts = texts.select("shard", "lang", "text").mapInArrow(count, ddl)
    found = parts.groupBy("place", "shard").applyInArrow(frequent, "hash long, n long")
    most = F.sum("n") + (shards - F.count("n")) * (local - 1)
    return written(found.groupBy("hash").agg(most.alias("most")).where(F.col("most") >= support).select("hash"), "frequent-phrases")


def phrase_counts(texts: DataFrame, known: np.ndarray, most_words: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``a`` of all phrases in the map ``known``.

    A row without a phrase has the number of all words of its language.
    """
    ddl = "lang string, phrase string, words int, a long"
    schema = arrow_schema(ddl)
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        held: dict[str, list] = {}
        totals: dict[str, int] = {}
        words = 0

        def out() -> Iterator:
            for lang, found in held.items():
                hashes = np.concatenate([x[1] for x in found])
                order = np.argsort(hashes, kind="stable")
                hashes = hashes[order]
                firsts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
                counts = np.diff(firsts, append=len(hashes))
                firsts = order[firsts]  # where each phrase is first met
                del hashes, order
                end = 0
                for size, own, text, starts, ends in found:
                    begin, end = end, end + len(own)
                    here = np.flatnonzero((firsts >= begin) & (firsts < end))
                    for at in range(0, len(here), BATCH_ROWS):
                        part = here[at : at + BATCH_ROWS]
                        place = firsts[part] - begin
                        # no break lies inside a phrase, so only spaces and tabs part its words
                        names = [
                            b" ".join(text[i:j].split()).decode("utf-8", "replace")
                            for i, j in zip(starts[place].tolist(), ends[place].tolist())
                        ]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(([lang] * len(part), names, [size] * len(part), counts[part]), schema.types)],
                            schema=schema,
                        )
            held.clear()

        for _, lang, text in _chunks(batches):
            own = _Words(text, lang)
            text = text.lower()
            for size in range(1, most_words + 1):
                hashes, whole = own.phrases(size)
                at = np.flatnonzero(whole & marked(hashes, shared.value)) if len(hashes) else []
                if len(at):
                    bounds = (x.astype(np.int32) for x in (own.starts[at], own.ends[at + size - 1]))
                    held.setdefault(lang, []).append((size, hashes[at], text, *bounds))
            words += len(own.starts)
            totals[lang] = totals.get(lang, 0) + len(own.starts)
            if words >= HELD_WORDS // 2:  # their text is held too
                yield from out()
                words = 0
        yield from out()
        yield record_batch([(lang, None, 0, n) for lang, n in totals.items()], schema)

    found = texts.select(F.lit(0).alias("shard"), "lang", "text").mapInArrow(count, ddl)
    return found.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a"))


def score_phrases(counts: DataFrame, covered: int = 80) -> DataFrame:
    """Phrases of ``counts`` with ``l``, ``r`` and ``score``.

    A phrase is cut after one of its words; ``l`` and ``r`` count both parts,
    and the score is 2,000,000 times ``a`` through their sum, rounded down.  The
    cut with the lowest score holds, the first of several.  Phrases that lie in a
    longer one in ``covered`` percent of their places are left out.
    """
    words = F.split("phrase", " ")
    many = counts.where("words > 1")
    cuts = many.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    span = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = cuts.withColumns({
        "first": span(F.lit(1), F.col("k")), "rest": span(F.col("k") + 1, F.col("words") - F.col("k"))
    })
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    met = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    wide = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    score = F.expr(f"(2000000BD * {wide('a')}) div ({wide('l')} + {wide('r')})")
    lowest = met.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr(
        "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"
    )
    inside = counts.where("words > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(inside, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))
    )
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def find_phrases(
    docs: DataFrame,
    support: int = 30,
    most_words: int = 4,
    covered: int = 80,
    top: int | None = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
    shards: int = SHARDS,
) -> DataFrame:
    """The strongest phrases of two to ``most_words`` words of each language.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``, as in ``score_phrases``; the first
    ``top`` of each language, or all.  Words are what spaces and tabs part, with
    A-Z read as a-z, and no phrase goes over one of ``BREAKS``.  A NULL language
    is ``und``, a NULL text has no words.  Repeated rows count again, and other
    columns are not used.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    texts = docs.select(
        F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"),
        F.pmod(F.xxhash64(text), F.lit(shards)).cast("int").alias("shard"),
        F.encode(text, "UTF-8").alias("text"),
    )
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(1, int(total // (4 * shards * GROUP_HASHES)))
    short = _mined(texts, (1, 2), support, shards, groups)
    known = bit_map(short, "hash")
    if most_words > 2:
        shared = docs.sparkSession.sparkContext.broadcast(known)
        long = _mined(texts, tuple(range(3, most_words + 1)), support, shards, groups, shared)
        known = bit_map(short.unionByName(long), "hash")
    frequent = (F.col("a") >= support) | (F.col("words") == 0)
    counts = written(phrase_counts(texts, known, most_words).where(frequent), "phrase-counts")

    scored = score_phrases(counts.where("words > 0"), covered)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
