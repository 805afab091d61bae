"""Packing of tokenised documents into training sequences of equal cost.

Attention inside a packed document costs time in proportion to its length plus
the square of its length.  Full-length pieces fill sequences of their own; the
remainders are dealt out in descending order, each to the cheapest sequence
that still has room, so sequences come out full and similarly expensive.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.encoding import text_encoder
from tunelake.llm.tables import arrow_schema, record_batch

#: Remainders that are packed together; each such set wastes less than one sequence.
PACK_TOGETHER = 8192
PIECE_SCHEMA = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_cost double"
)


def piece_cost(length: int, linear: float, quadratic: float) -> float:
    return linear * length + quadratic * length * length


def deal_out(lengths: list[int], capacity: int, linear: float, quadratic: float) -> tuple[list[list[tuple[int, int, int]]], list[float]]:
    """Pack pieces shorter than ``capacity`` into as few sequences as their
    total allows.

    Returns for each sequence its parts (piece, start in piece, length), and
    the sequences' costs.  A piece that fits nowhere whole is cut to fill the
    room that is left.
    """
    n = -(-sum(lengths) // capacity)
    room, cost = np.full(n, capacity), np.zeros(n)
    parts: list[list[tuple[int, int, int]]] = [[] for _ in range(n)]

    def put(s: int, piece: int, start: int, length: int) -> None:
        parts[s].append((piece, start, length))
        room[s] -= length
        cost[s] += piece_cost(length, linear, quadratic)

    left = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        s = int(np.where(room >= lengths[piece], cost, np.inf).argmin())
        if room[s] >= lengths[piece]:
            put(s, piece, 0, lengths[piece])
        else:
            left.append(piece)
    gaps = sorted((s for s in range(n) if room[s]), key=lambda s: (cost[s], s), reverse=True)
    for piece in left:
        start = 0
        while start < lengths[piece]:
            s = gaps[-1]
            length = min(int(room[s]), lengths[piece] - start)
            put(s, piece, start, length)
            start += length
            if not room[s]:
                gaps.pop()
    return parts, cost.tolist()


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    linear: float = 1.0,
    quadratic: float = 1 / 1024,
    with_ids: bool = False,
) -> DataFrame:
    """One row for each piece of a document in a sequence.

    A document is the ids of its text, encoded with the tokenizer file
    ``tokenizer``, and ``end_id``; a NULL or empty text is ``end_id`` alone.
    ``start`` and ``length`` are the piece within the document, ``offset`` its
    place in sequence ``sequence_id``, ``sequence_cost`` the estimated cost of
    that whole sequence.  ``with_ids`` adds the ids themselves.  Ids may be
    NULL or repeat; other columns are not used.

    Each task packs the rows it reads, so nothing is shuffled and a repeated
    task gives the same rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, {PIECE_SCHEMA}" + (", ids binary" if with_ids else "")
    arrow = arrow_schema(schema)

    def run(batches: Iterator) -> Iterator:
        from pyspark import TaskContext

        encode, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        number = TaskContext.get().partitionId() << 36
        short: list[tuple] = []
        rows: list[tuple] = []

        def piece(doc, start: int, ids: bytes, total: int, sequence: int, offset: int, cost: float) -> None:
            row = (doc, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, cost)
            rows.append((*row, ids) if with_ids else row)

        def flush() -> Iterator:
            nonlocal rows
            if rows:
                yield record_batch(rows, arrow)
            rows = []

        def pack() -> None:
            nonlocal number, short
            parts, cost = deal_out([len(s[2]) // 4 for s in short], capacity, linear, quadratic)
            for at, total in zip(parts, cost):
                offset = 0
                for i, start, length in at:
                    doc, first, ids, tokens = short[i]
                    piece(doc, first + start, ids[4 * start : 4 * (start + length)], tokens, number, offset, total)
                    offset += length
                number += 1
            short = []

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                full = total - total % capacity
                for start in range(0, full, capacity):
                    piece(doc, start, ids[4 * start : 4 * (start + capacity)], total, number, 0, piece_cost(capacity, linear, quadratic))
                    number += 1
                if full < total:
                    short.append((doc, full, ids[4 * full :], total))
                if len(short) == PACK_TOGETHER:
                    pack()
                if len(rows) >= 20_000:
                    yield from flush()
        pack()
        yield from flush()

    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(run, schema)
