"""Bounded maps of bits that hold which hashes are in a set.

A map never misses a member.  Others may be taken for members by chance, so it
only narrows a search that something exact follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a map, at most; 32 MB.
MAP_BITS = 1 << 28
#: Bits that one of Spark's bitmaps holds.
BITMAP_BITS = 32_768


def bit_map(hashes: DataFrame, column: str) -> np.ndarray:
    """The numbers in ``column`` as a map, with eight bits for each where there is room."""
    bits = min(MAP_BITS, max(BITMAP_BITS, 1 << (8 * hashes.count()).bit_length()))
    place = F.col(column).bitwiseAND(bits - 1)
    maps = hashes.groupBy(F.shiftright(place, 15).alias("n")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(BITMAP_BITS - 1)).alias("bits")
    )
    out = np.zeros((bits // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for r in maps.toLocalIterator():  # the map itself, bounded by MAP_BITS
        out[r["n"]] = np.frombuffer(r["bits"], dtype=np.uint8)
    return out.ravel()


def marked(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` is in the map."""
    place = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
