"""Erasing listeners from a published lake.

Only partitions that hold an erased listener's rows are written again; all others
keep their files.  The remaining rows are written to the shared folder first and
then replace the partition, so no file of the lake is left with an erased row.

``songplays`` is rewritten last, because its rows tell which partitions are
concerned: if the job stops before, running it again does what is missing.  A stop
while Spark replaces a partition can leave it empty; its remaining rows are then in
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators import broadcast_if_small
from tunelake.plans.incremental import month_filter
from tunelake.schemas import LAKE_TABLES
from tunelake.session import written
from tunelake.sources import lake

MONTH = ["year", "month"]


def erase_listeners(spark: SparkSession, out: str, listeners: DataFrame) -> DataFrame:
    """Erase the ``user_id`` values of ``listeners`` from the lake at ``out``.

    users, songplays and time become what they would be had these listeners never
    played: instants at which nobody else played go too.  NULL is nobody's id and
    erases nothing.  Returns ``table, year, month, rows_before, rows_after`` for
    every partition that the three tables had.
    """
    gone = written(listeners.select("user_id").where(F.col("user_id").isNotNull()).distinct(), "erased")
    gone, _ = broadcast_if_small(gone)
    users, time, plays = (
        lake.read_table(spark, f"{out}/{t}", LAKE_TABLES[t][0]) for t in ("users", "time", "songplays")
    )

    hit = plays.join(gone, "user_id", "left_semi").select(*MONTH).distinct().collect()
    months = [(r["year"], r["month"]) for r in hit]
    left_plays = written(plays.where(month_filter(months)).join(gone, "user_id", "left_anti"), "left-plays")
    played = left_plays.select(F.col("start_time").alias("played")).distinct()
    left_time = written(
        time.where(month_filter(months)).join(played, F.col("start_time").eqNullSafe(F.col("played")), "left_semi"), "left-time"
    )
    left_users = written(users.join(gone, "user_id", "left_anti"), "left-users")

    report = []
    for table, df, left in (("time", time, left_time), ("users", users, left_users), ("songplays", plays, left_plays)):
        parts = LAKE_TABLES[table][2]
        before = _rows(df, table, parts)
        after = _rows(left, table, parts)
        concerned = months if parts else [(None, None)]
        changed = [m for m in concerned if m in before and after.get(m, 0) < before[m]]
        _replace(left, f"{out}/{table}", parts, changed, after)
        report += [(table, *m, n, after.get(m, 0) if m in changed else n) for m, n in before.items()]
    return spark.createDataFrame(report, "table string, year int, month int, rows_before bigint, rows_after bigint")


def _rows(df: DataFrame, table: str, parts: list[str]) -> dict[tuple, int]:
    """Rows of each partition: one entry a month, or a single one."""
    return {(r["year"], r["month"]): r["rows"] for r in lake.partition_counts(df, table, parts).collect()}


def _replace(left: DataFrame, path: str, parts: list[str], changed: list[tuple], after: dict[tuple, int]) -> None:
    """Put the remaining rows in place of the changed partitions, emptied ones included."""
    if not parts:
        if changed:
            lake.write_compact(left, path)
        return
    full = [m for m in changed if after.get(m)]
    if full:
        # the rows come from the partition's own files, so they lie together already
        lake.write_partitioned(left.where(month_filter(full)), path, parts, dealt=True)
    for year, month in (m for m in changed if not after.get(m)):
        folder = "/".join(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in zip(MONTH, (year, month)))
        left.where(F.lit(False)).drop(*parts).write.mode("overwrite").parquet(f"{path}/{folder}")
