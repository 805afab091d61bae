"""Joins whose strategy depends on a measured size.

A broadcast is only safe when the broadcast side has a proven bound.  The
lookup side is measured with one aggregate (bytes of its payload); below the
limit it is broadcast, above it the join stays a shuffle join, where adaptive
execution splits skewed partitions (one hit song can hold a few percent of all
plays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def payload_bytes(df: DataFrame) -> int:
    """Upper estimate of the data bytes in ``df``: string bytes plus 8 per
    fixed-width value and array element, and 16 per row of overhead."""
    parts = [F.lit(16)]
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)))
        elif isinstance(f.dataType, T.ArrayType):
            size = 8 * F.size(F.col(f"`{f.name}`"))
            if isinstance(f.dataType.elementType, T.StringType):
                size = size + F.octet_length(F.array_join(F.col(f"`{f.name}`"), ""))
            parts.append(F.greatest(F.coalesce(size, F.lit(0)), F.lit(8)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    row = df.select(F.sum(total.cast("long")).alias("b")).first()
    return int(row["b"] or 0)


def broadcast_if_small(df: DataFrame, limit: int | None = DEFAULT_BROADCAST_LIMIT) -> tuple[DataFrame, bool]:
    """Return ``(df_or_broadcast_df, broadcast_chosen)`` after measuring ``df``.

    ``limit=None`` skips the hint and leaves the choice to the optimizer.
    """
    if limit is None:
        return df, False
    if payload_bytes(df) <= limit:
        return F.broadcast(df), True
    return df, False
