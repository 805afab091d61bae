"""Token ids as length-delimited binary records with a separate offset index.

A record is framed as

    length of the payload           unsigned 64-bit
    masked CRC-32 of those 8 bytes  unsigned 32-bit
    payload                         document id (signed 64-bit), bytes of an id (2 or 4), then the ids
    masked CRC-32 of the payload    unsigned 32-bit
    line feed

with little-endian numbers.  The line feed lets Spark's own text writer make
the files, with its commit of finished tasks, on any store.  Files and the
records in them are in ascending order of document id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tunelake.llm.encoding import text_encoder
from tunelake.llm.tables import arrow_schema, record_batch

#: Marks a record without a document id.
NO_ID = -(1 << 63)
INDEX_SCHEMA = "file string, offset long, size long, doc_id long, tokens_before long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    """A checksum that stays useful when it is itself part of checked data."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes) -> bytes:
    """One record of ``ids``, given as 32-bit numbers and kept as 16-bit ones where they fit."""
    numbers = np.frombuffer(ids, dtype="<u4")
    width = 2 if not len(numbers) or numbers.max() < 1 << 16 else 4
    payload = struct.pack("<qB", NO_ID if doc_id is None else doc_id, width) + numbers.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def records(data: bytes) -> Iterator[tuple[int, int, int | None, bytes]]:
    """(offset, size, document id, ids) of each record; a damaged one raises ValueError."""
    at = 0
    while at < len(data):
        head = data[at : at + 8]
        if len(data) < at + 12 or struct.unpack_from("<I", data, at + 8)[0] != masked_crc(head):
            raise ValueError(f"damaged record length at byte {at}")
        end = at + 12 + struct.unpack("<Q", head)[0]
        payload = data[at + 12 : end]
        if len(data) < end + 5 or struct.unpack_from("<I", data, end)[0] != masked_crc(payload):
            raise ValueError(f"damaged record at byte {at}")
        doc_id, width = struct.unpack_from("<qB", payload)
        ids = np.frombuffer(payload, dtype=f"<u{width}", offset=9).astype("<u4").tobytes()
        yield at, end + 5 - at, None if doc_id == NO_ID else doc_id, ids
        at = end + 5


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_bytes: int = 32 << 20,
) -> DataFrame:
    """Encode whole texts and write them below ``path``: the records to
    ``data``, the index to ``index``.  Returns the index.

    ``end_id`` closes each document; a NULL or empty text is ``end_id`` alone.
    Rows without an id come first; rows with equal ids follow each other.
    Files hold about ``file_bytes`` of text each.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, -(-total // file_bytes), docs.sparkSession.sparkContext.defaultParallelism)

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder, end = text_encoder(tokenizer), struct.pack("<I", end_id)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                framed = [frame(i, encoder(t or "") + end) for i, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(framed, pa.binary())], ["frame"])

    # the text's hash parts a repeated id that would fill a file of its own
    ordered = rows.repartitionByRange(files, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    framed = ordered.mapInArrow(encode, "frame binary")
    framed.select(F.col("frame").cast("string").alias("value")).write.text(f"{path}/data", lineSep="\n")
    index_records(docs.sparkSession, path).write.parquet(f"{path}/index")
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def index_records(spark: SparkSession, path: str) -> DataFrame:
    """The place and checksum of every record in the files, each verified."""

    arrow = arrow_schema(INDEX_SCHEMA)

    def scan(batches: Iterator) -> Iterator:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                before, out = 0, []
                for offset, size, doc_id, ids in records(data.as_py()):
                    out.append((name, offset, size, doc_id, before, len(ids) // 4, zlib.crc32(ids)))
                    before += len(ids) // 4
                yield record_batch(out, arrow)

    files = spark.read.format("binaryFile").load(f"{path}/data")
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(scan, INDEX_SCHEMA)


def with_global_start(index: DataFrame) -> DataFrame:
    """Adds ``start``: the ids of all records in earlier files and before this
    one in its file.  Files are numbered by document id, and numbers beyond
    99,999 are longer, so names alone don't order them."""
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
    number = F.regexp_extract("file", r"part-(\d+)", 1).try_cast("long")
    # one row for each file
    before = files.select(
        "file",
        F.coalesce(
            F.sum("in_file").over(Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("in_earlier"),
    )
    return index.join(before, "file").withColumn("start", F.col("in_earlier") + F.col("tokens_before"))


def read_records(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``ids`` of the index rows ``wanted``, such as a shuffled sample."""

    arrow = arrow_schema("doc_id long, ids binary")

    def cut(batches: Iterator) -> Iterator:
        for batch in batches:
            for data, places in zip(batch.column(0), batch.column(1).to_pylist()):
                whole = data.as_py()
                found = [next(records(whole[p["offset"] : p["offset"] + p["size"]])) for p in places]
                yield record_batch([(doc_id, ids) for _, _, doc_id, ids in found], arrow)

    places = wanted.groupBy("file").agg(F.collect_list(F.struct("offset", "size")).alias("places"))
    files = spark.read.format("binaryFile").load(f"{path}/data")
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.join(places, "file").select("content", "places").mapInArrow(cut, "doc_id long, ids binary")
