"""Key-quality checks: emptiness, duplicate keys and NULL keys.

Each table is checked in a single grouped pass: group by the key (NULL is a
key value, so ``1, 1, NULL, NULL, 2`` has two duplicates), then sum the group
sizes.  Only one metrics row per table reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table", "rows", "duplicate_keys", "null_keys", "status"]


def key_report(df: DataFrame, name: str, key: Sequence[str], label: str = "table") -> DataFrame:
    """One row: ``label``, rows, duplicate_keys, null_keys, status."""
    key = list(key)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.max(any_null).alias("has_null"))
    stats = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
    )
    ok = (F.col("rows") > 0) & (F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)
    return stats.select(
        F.lit(name).alias(label),
        "rows",
        "duplicate_keys",
        "null_keys",
        F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def gate_report(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Key reports of several tables as one DataFrame, in the given order."""
    reports = [key_report(df, name, key) for name, (df, key) in tables.items()]
    return reduce(DataFrame.unionByName, reports)
