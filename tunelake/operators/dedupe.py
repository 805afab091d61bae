"""Deduplication with a deterministic survivor.

``keep_one`` is written as an aggregation rather than a window: Spark
combines rows map-side before the shuffle, so a key holding a third of the
rows (a load-test account, a hit song) is reduced to one row per map task
instead of landing whole in one reducer.  The survivor is the least (or
greatest) row by the preference columns and then by every remaining column,
so a rebuild over the same input always keeps the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[Column] = (),
    descending: bool = False,
) -> DataFrame:
    """One row per distinct ``keys`` value (NULL equal to NULL).

    ``prefer`` are column expressions compared first, in order; the row with
    the smallest values wins, or the largest with ``descending=True``.
    Fields are never mixed across rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    packed = F.struct(
        *[p.alias(f"__prefer{i}") for i, p in enumerate(prefer)],
        *[F.col(f"`{c}`") for c in rest],
    )
    pick = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("__kept"))
    return out.select(*[F.col(f"`{c}`") for c in keys], *[F.col("__kept").getField(c).alias(c) for c in rest]).select(
        *df.columns
    )


# Bits of the map of repeated keys, 16 MB at most, in pieces of as many as one of
# Spark's bitmaps holds.
MAP_BITS = 1 << 27
BITMAP_BITS = 32_768


def _place(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(MAP_BITS))


def repeat_map(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The bits of the keys that occur again, in pieces.

    Whole hashes are counted, not bits: keys that occur once set none, however many
    there are for each bit.  One that shares the bit of a repeated key is only
    compared in vain.
    """
    hashed = df.select(F.xxhash64(*[F.col(f"`{c}`") for c in keys]).alias("hashed"))
    again = hashed.groupBy("hashed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    again = again.select(_place(F.col("hashed")).alias("place"))
    return again.groupBy(F.shiftright("place", 15).alias("__piece")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND(BITMAP_BITS - 1)).alias("__bits")
    )


def drop_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keep_one`` for wide tables in which most keys occur once.

    Only the hashes of the keys are shuffled to find those that occur again.  They
    are kept as a map of bits, which every task gets; rows whose bit isn't set are
    the only ones of their key and stay where they are, all others go through
    ``keep_one``.
    """
    place = _place(F.xxhash64(*[F.col(f"`{c}`") for c in keys]))
    maps = repeat_map(df, keys)
    bit = place.bitwiseAND(BITMAP_BITS - 1)
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    repeated = (F.shiftright(place, 15) == F.col("__piece")) & (F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1)
    maps = F.broadcast(maps)
    return df.join(maps, repeated, "left_anti").unionByName(keep_one(df.join(maps, repeated, "left_semi"), keys))
