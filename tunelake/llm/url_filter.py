"""Allow and block rules for urls, answered by a cascade of Bloom filters.

A rule names a host and the start of a path.  Every host suffix and path start
of a url is a possible rule key; the distinct keys of all urls are the universe
in which the filters have to be right.  The first filter holds the listed keys,
the second those other keys of the universe that pass the first, the third the
listed keys that pass the second, and so on until none is left.  Looking a url
up then needs no join: the first level that turns a key away decides it, exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.tables import lower_ascii, packed, unpacked
from tunelake.session import written

#: Bits that one of Spark's bitmaps holds.
BITMAP_BITS = 32_768
#: Rules in one cascade: its filters stay below 16 MB.  Longer lists take several.
CASCADE_RULES = 4_000_000

URL_RULES_SQL = r"""
WITH rule(verdict, host, path) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), part AS (
  SELECT row_number() OVER () AS r, page_id,
         translate(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's') AS path
  FROM pages
), fit AS (
  SELECT r, arg_max(rule.host || rule.path, length(rule.host || rule.path)) AS rule,
         arg_max(verdict, length(rule.host || rule.path)) AS verdict
  FROM part JOIN rule ON ('.' || part.host) LIKE ('%.' || rule.host) AND starts_with(part.path, rule.path)
  GROUP BY r
)
SELECT page_id, coalesce(host, '') AS host, coalesce(path, '') AS path, rule, coalesce(verdict, 'allow') AS verdict
FROM part LEFT JOIN fit USING (r)
"""


@dataclass(frozen=True)
class BloomFilter:
    """``bits`` has eight bits a byte, the lowest first."""

    bits: bytes
    size: int
    hashes: int

    def passes(self, key: Column) -> Column:
        found = F.lit(True)
        for p in _positions(key, self.size, self.hashes):
            byte = F.conv(F.hex(F.substring(F.lit(self.bits), (F.floor(p / 8) + 1).cast("int"), F.lit(1))), 16, 10)
            found = found & (F.getbit(byte.cast("int"), F.pmod(p, F.lit(8)).cast("int")) == 1)
        return found


def _positions(key: Column, size: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(size)) for i in range(hashes)]


def bloom_filter(keys: DataFrame, count: int, bits_per_key: float = 10) -> BloomFilter:
    """A filter of the column ``key``, built as bitmaps that Spark combines."""
    size = max(1, math.ceil(count * bits_per_key / BITMAP_BITS)) * BITMAP_BITS
    hashes = max(1, round(math.log(2) * bits_per_key))
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), size, hashes))).alias("p"))
    maps = at.groupBy(F.floor(F.col("p") / BITMAP_BITS).alias("n")).agg(
        F.bitmap_construct_agg(F.pmod("p", F.lit(BITMAP_BITS))).alias("bits")
    )
    bits = bytearray(size // 8)
    for r in maps.collect():  # the filter itself, bounded by CASCADE_RULES
        bits[r["n"] * BITMAP_BITS // 8 : (r["n"] + 1) * BITMAP_BITS // 8] = r["bits"]
    return BloomFilter(bytes(bits), size, hashes)


def build_cascade(universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell the ``listed`` keys of ``universe`` from all others."""
    levels: list[BloomFilter] = []
    passed = universe
    inside = True
    while count := passed.where(F.col("listed") == inside).count():
        # from the second level on, the next filter mends what one bit lets through
        level = bloom_filter(passed.where(F.col("listed") == inside), count, 10 if not levels else 3)
        levels.append(level)
        passed = passed.where((F.col("listed") == inside) | level.passes(F.col("key")))
        inside = not inside
    return levels


def in_cascade(levels: list[BloomFilter], key: Column) -> Column:
    """Whether ``key`` is listed, for any key of the universe."""
    answer = F.lit(len(levels) % 2 == 1)
    for i, level in reversed(list(enumerate(levels))):
        answer = F.when(level.passes(key), answer).otherwise(i % 2 == 1)
    return answer


def possible_keys(host: Column, path: Column, depths: list[int], lengths: list[int]) -> Column:
    """Every rule key that could fit, the longest first: the host's last labels,
    as many as some rule has, with the first characters of the path."""
    labels = F.split(host, r"\.", -1)
    n = F.size(labels)
    ends = [F.when(n >= k, F.array_join(F.slice(labels, F.greatest(n - k + 1, F.lit(1)), F.lit(k)), ".")) for k in depths]
    hosts = F.filter(F.array(*ends), lambda x: x.isNotNull())
    starts = F.filter(F.array(*[F.when(F.char_length(path) >= k, F.substring(path, 1, k)) for k in lengths]), lambda x: x.isNotNull())
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    ordered = F.sort_array(F.transform(keys, lambda k: F.struct((-F.char_length(k)).alias("n"), k.alias("key"))))
    return F.transform(ordered, lambda x: x["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``.  A rule
    fits its host and all subdomains where the url's path starts with the
    rule's; the longest host and path wins, and allow wins over block for the
    same key.  ``rule`` is that host and path, or NULL, and then the verdict is
    ``otherwise``.  A NULL url, or one without ``://``, has an empty host and
    path.  Columns with the names of results are replaced.
    """
    keys = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.concat(lower_ascii(F.col("host")), F.col("path")).alias("key"), F.char_length("path").alias("n"), (F.col("verdict") == "allow").alias("allow")
    )
    keys = keys.withColumn("depth", F.size(F.split(F.expr("left(key, char_length(key) - n)"), r"\.", -1)))
    keys = keys.groupBy("key").agg(F.max("n").alias("n"), F.max("depth").alias("depth"), F.max("allow").alias("allow"))
    keys = written(keys, "url-rules")
    # as many as the rules have path lengths, and host depths
    lengths, depths = (sorted(r[0] for r in keys.select(c).distinct().collect()) for c in ("n", "depth"))
    cascades = max(1, math.ceil(keys.count() / CASCADE_RULES))

    url = F.col(f"`{url_col}`")
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    rows = pages.select(packed(pages).alias("row"), lower_ascii(part(1)).alias("host"), part(2).alias("path"))
    rows = rows.withColumns({"rule": F.lit(None).cast("string"), "allowed": F.lit(None).cast("boolean")})
    if lengths:
        asked = rows.select("host", "path").select(F.explode(possible_keys(F.col("host"), F.col("path"), depths, lengths)).alias("key"))
        universe = written(
            asked.distinct().join(keys.select("key", "allow"), "key", "left").withColumn("listed", F.col("allow").isNotNull()),
            "url-keys",
        )
        for i in range(cascades):
            own = universe.where(F.pmod(F.hash("key"), F.lit(cascades)) == i) if cascades > 1 else universe
            listed = build_cascade(own)
            allowed = build_cascade(own.where("listed").select("key", F.col("allow").alias("listed")))
            fits = lambda k: in_cascade(listed, k) & (F.pmod(F.hash(k), F.lit(cascades)) == i if cascades > 1 else F.lit(True))
            found = F.get(F.filter(possible_keys(F.col("host"), F.col("path"), depths, lengths), fits), F.lit(0))
            rows = rows.withColumn("found", found)
            longer = F.col("found").isNotNull() & (F.char_length("found") > F.coalesce(F.char_length("rule"), F.lit(-1)))
            rows = rows.select(
                "row", "host", "path",
                F.when(longer, F.col("found")).otherwise(F.col("rule")).alias("rule"),
                F.when(longer, in_cascade(allowed, F.col("found"))).otherwise(F.col("allowed")).alias("allowed"),
            )
            if cascades > 1:  # only one cascade's filters are in a plan at a time
                rows = written(rows, "judged-urls")
    verdict = F.when(F.col("allowed").isNull(), otherwise).when(F.col("allowed"), "allow").otherwise("block")
    return unpacked(
        rows, "row", pages.columns, {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": verdict}
    )
