"""Ordered neighbours within a key, without one window per key.

Window functions partitioned by a key put the whole key in one task, which
fails when a single key (a load-test listener, a marathon session) holds a
large share of the rows.  ``sequence_neighbors`` instead windows over
``(key, bucket)`` where the bucket is a coarse, order-preserving function of
the ordering (for example the hour of a timestamp).  Each bucket's last row
and row count come from a separate aggregation, combined map-side, and are
carried to the next bucket of the same key through that small per-bucket
summary, so every row still gets:

* ``prev_<c>`` - the value of ``c`` on the previous row of its key, and
* ``position`` - its 1-based place in the key's order.

The order is made total by the carried columns, so the window and the
summary agree on which row is last even where the order columns tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_neighbors(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols`` and ``position``.

    ``order`` names the ordering columns, ascending with NULLs first (or
    descending with NULLs last).  ``bucket`` must be non-decreasing along the
    order (non-increasing when ``descending``).  Key columns must not be NULL.
    """
    key = list(key)
    full = list(order) + [c for c in cols if c not in order]
    sort = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in full]
    # bucket identity as non-NULL columns, so the window's partitioning is the
    # join key below and the large side is shuffled only once; a NULL bucket
    # (a row without a timestamp) is a bucket like any other
    based = df.select(
        "*",
        bucket.alias("__bucket"),
        bucket.isNull().alias("__bnull"),
        F.coalesce(bucket.cast("string"), F.lit("")).alias("__bkey"),
    )
    part = [*key, "__bnull", "__bkey"]
    w = Window.partitionBy(*part).orderBy(*sort)
    b = based.select(
        "*",
        F.row_number().over(w).alias("__rn"),
        *[F.lag(F.col(c)).over(w).alias(f"__lag_{c}") for c in cols],
    )
    # struct ordering is ascending with NULLs first, the reverse of a
    # descending, NULLs-last sort: the window's last row is the struct max,
    # or the struct min when descending
    last = (F.min if descending else F.max)(F.struct(*[F.col(c) for c in full]))
    summary = based.groupBy(*part).agg(
        F.min("__bucket").alias("__bucket"), F.count(F.lit(1)).alias("__cnt"), last.alias("__last")
    )
    if descending:
        bucket_order = [F.col("__bnull").asc(), F.col("__bucket").desc()]
    else:
        bucket_order = [F.col("__bnull").desc(), F.col("__bucket").asc()]
    kw = Window.partitionBy(*key).orderBy(*bucket_order)
    carried = summary.select(
        *part,
        F.lag("__last").over(kw).alias("__carry"),
        F.coalesce(F.sum("__cnt").over(kw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
    )
    joined = b.join(carried, part, "inner")
    first = F.col("__rn") == 1
    return joined.select(
        *df.columns,
        *[
            F.when(first, F.col("__carry").getField(c)).otherwise(F.col(f"__lag_{c}")).alias(f"prev_{c}")
            for c in cols
        ],
        (F.col("__before") + F.col("__rn")).alias("position"),
    )
