"""Crawled pages as WARC archives, and their records back from any such files.

Files are read in parallel by cutting them at the text that starts a record.
Payloads can hold that text too, so a cut is only a candidate: each candidate
names the offset behind its own content, and a record is real only if this
chain reaches it from the start of its file.  Most candidates lead straight to
the next cut.  The few that don't are followed by pointer jumping.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tunelake.llm.tables import arrow_schema, record_batch
from tunelake.operators.joins import broadcast_if_small
from tunelake.session import cut_lineage, written

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
PIECE = f"file string, split long, at long, size long, next long, whole boolean, {RECORD}"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in base 32: four characters for five hexadecimal digits."""
    digest = F.sha1(data)
    out = []
    for group in range(8):
        n = F.conv(F.substring(digest, 5 * group + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            out.append(F.substring(F.lit(BASE32), F.shiftright(n, shift).bitwiseAND(31) + 1, F.lit(1)))
    return F.concat(*out)


def _record_text(kind: str, refers_to: Column, payload: Column, date: str) -> Column:
    """A record without its first line and the blank lines behind it."""
    name = lambda i: F.concat(F.lit("<urn:page:"), F.coalesce(i.cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(BLANK)
    )
    block = F.concat(http, payload)
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20")
    fields = {
        "WARC-Type": F.lit(kind),
        "WARC-Record-ID": name(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    if kind == "revisit":
        fields["WARC-Profile"] = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        fields["WARC-Refers-To"] = name(refers_to)
    lines = [F.concat(F.lit(f"{k}: "), v.cast("string")) for k, v in fields.items()]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(BLANK), block)


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Of equal payloads that of the smallest ``page_id`` is a response and the
    others revisit it; NULL ids count as the largest.  A NULL ``html`` is an
    empty payload.  Repeated rows give as many records, one of them the response.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload")), "bytes": F.octet_length("payload")})
    rank = F.struct(F.col("page_id").isNull(), F.col("page_id"), F.col("url"))
    same = rows.groupBy("digest", "bytes", "page_id", "url").agg(F.count("*").alias("n"))
    repeated = same.groupBy("digest").agg(
        F.min_by(F.struct("page_id", "url", "bytes", "n"), rank).alias("first"), F.sum("n").alias("all")
    )
    # only payloads that occur again; beyond the size limit this is a shuffled join
    repeated = written(repeated.where("all > 1").select("digest", "first"), "repeated-payloads")
    near, _ = broadcast_if_small(repeated)
    met = rows.join(near, "digest", "left")
    is_first = F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url"))
    none = F.lit(None).cast("long")
    response = _record_text("response", none, F.col("payload"), date)
    revisit = _record_text("revisit", F.col("first.page_id"), F.lit(""), date)
    # of a first row that is itself repeated, one stays and the others come from its count
    once = met.where(F.col("first").isNull() | ~is_first | (F.col("first.n") == 1))
    text = F.when(F.col("first").isNull() | is_first, response).otherwise(revisit)
    again = repeated.where("first.n > 1")
    shared, _ = broadcast_if_small(again)
    one = rows.join(shared, "digest").where(is_first).dropDuplicates(["digest"])
    others = again.select("digest", "first", "first.*", F.explode(F.sequence(F.lit(2), F.col("first.n").cast("int"))))
    records = once.select(text.alias("value")).unionByName(one.select(response.alias("value")))
    records = records.unionByName(others.select(revisit.alias("value")))
    # each line starts a record and Spark's writer ends it with the blank lines
    records.select(F.concat(F.lit(MAGIC), "value").alias("value")).write.text(path, lineSep=BLANK)


def parse_record(data: bytes) -> tuple[int | None, bool, tuple]:
    """For the bytes behind a record's first line: where the record ends, or
    None if no record starts here; whether all its content is there; the record."""
    head, blank, content = data.partition(BLANK.encode())
    fields = dict(x.split(b": ", 1) for x in head.split(b"\r\n") if b": " in x)
    length = fields.get(b"Content-Length", b"")
    nothing = (None,) * 5
    if not blank or not length.isdigit() or b"WARC-Type" not in fields:
        return None, False, nothing
    end = len(head) + 4 + int(length) + 4
    if len(content) < int(length):
        return end, False, nothing
    http, _, payload = content[: int(length)].partition(BLANK.encode())
    number = lambda name: int(x) if (x := fields.get(name, b"")[10:-1]).lstrip(b"-").isdigit() else None
    kind = fields[b"WARC-Type"].decode("latin-1")
    if kind == "revisit":
        sizes = [x[16:] for x in http.split(b"\r\n") if x.startswith(b"Content-Length: ")]
        size, digest = int(sizes[0]) if sizes else None, fields.get(b"WARC-Payload-Digest", b"").decode("latin-1")[5:]
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return end, True, (number(b"WARC-Record-ID"), size, digest, kind, number(b"WARC-Refers-To"))


def _pieces(spark: SparkSession, path: str, keep_text: bool) -> DataFrame:
    """What lies between two record starts, with its place in its file's split."""
    schema = "file string, split long, at long, value binary" if keep_text else PIECE
    arrow = arrow_schema(schema)

    def run(batches: Iterator) -> Iterator:
        last, at = None, 0
        for batch in batches:
            rows = []
            for file, split, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, split) != last:
                    last, at = (file, split), 0
                if keep_text:
                    rows.append((file, split, at, value))
                else:
                    end, whole, record = parse_record(value)
                    rows.append((file, split, at, len(value), end, whole, *record))
                at += len(value) + len(MAGIC)
            yield record_batch(rows, arrow)

    cut = spark.read.text(path, lineSep=MAGIC)
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")]
    return cut.select(*place, F.col("value").cast("binary").alias("value")).mapInArrow(run, schema)


def reached_from_start(odd: DataFrame) -> DataFrame:
    """Those of ``odd`` (``file``, ``place``, ``next``) that a file's chain visits.

    Between them the chain runs from cut to cut, so each one leads to the first
    of them at or behind its ``next``.
    """
    ahead = Window.partitionBy("file").orderBy("position").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    points = odd.select("file", F.col("place").alias("position"), "place", F.lit(None).cast("long").alias("of")).unionByName(
        odd.select("file", F.col("next").alias("position"), F.lit(None).cast("long").alias("place"), F.col("place").alias("of"))
    )
    jump = points.withColumn("to", F.min("place").over(ahead)).where("of IS NOT NULL AND to IS NOT NULL")
    jump = cut_lineage(jump.select("file", F.col("of").alias("place"), "to"))
    reached = cut_lineage(odd.groupBy("file").agg(F.min("place").alias("place")))
    count, before = reached.count(), 0
    while count > before:
        further = reached.join(jump, ["file", "place"]).select("file", F.col("to").alias("place"))
        reached = cut_lineage(reached.unionByName(further).distinct())
        onward = jump.select("file", F.col("place").alias("to"), F.col("to").alias("last"))
        jump = cut_lineage(jump.join(onward, ["file", "to"]).select("file", "place", F.col("last").alias("to")))
        before, count = count, reached.count()
    return reached.join(odd, ["file", "place"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives below ``path``: page, size and digest of the
    whole payload, type, and the page that a revisit refers to.

    Records may hold any bytes, also complete records; files may be cut at any
    place for reading.  A record that its file breaks off is left out.
    """
    pieces = written(_pieces(spark, path, False), "archive-pieces")
    # a split begins where the pieces of all earlier ones end; one row for each split
    splits = pieces.groupBy("file", "split").agg(F.sum(F.col("size") + len(MAGIC)).alias("length"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("start"))
    placed = pieces.join(splits, ["file", "split"]).withColumn("place", F.col("start") + F.col("at") - len(MAGIC))
    placed = placed.where("place >= 0")
    straight = F.col("whole") & (F.col("next") == F.col("size"))
    columns = [c.split()[0] for c in RECORD.split(", ")]
    odd = placed.where(F.col("next").isNotNull() & ~straight).select(
        "file", "place", (F.col("place") + len(MAGIC) + F.col("next")).alias("next")
    )
    odd = written(odd, "archive-detours")
    if not odd.limit(1).count():
        return placed.where(straight).select(*columns)

    detours = reached_from_start(odd).select("file", F.col("place").alias("owner"), F.col("next").alias("until"))
    detours = written(detours, "archive-records")
    last = Window.partitionBy("file").orderBy("place", F.col("owner").isNull())
    marks = placed.withColumns({"owner": F.lit(None).cast("long"), "until": F.lit(None).cast("long")}).unionByName(
        detours.withColumn("place", F.col("owner")), allowMissingColumns=True
    )
    marks = marks.withColumns({c: F.last(c, ignorenulls=True).over(last) for c in ("owner", "until")})
    marks = written(marks.where(F.col("size").isNotNull()), "archive-owners")
    inside = F.coalesce(F.col("place") < F.col("until"), F.lit(False))
    direct = marks.where(~inside & straight).select(*columns)

    wanted, _ = broadcast_if_small(marks.where(inside).select("file", "split", "at", "place", "owner"))
    texts = _pieces(spark, path, True).join(wanted, ["file", "split", "at"])
    arrow = arrow_schema(RECORD)

    def parse(batches: Iterator) -> Iterator:
        for batch in batches:
            found = [parse_record(MAGIC.encode().join(parts)) for parts in batch.column(0).to_pylist()]
            yield record_batch([record for _, whole, record in found if whole], arrow)

    parts = F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"])
    mended = texts.groupBy("file", "owner").agg(parts.alias("parts")).select("parts").mapInArrow(parse, RECORD)
    return direct.unionByName(mended)
