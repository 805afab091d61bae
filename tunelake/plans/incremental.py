"""Incremental loads: new log files merged into an existing lake.

* ``upsert_users`` merges a batch into a stored users table.  The stored
  table keeps, next to the published columns, the ordering of the play
  behind each row, so a late event never overwrites a newer one.
* ``append_new_plays`` adds plays whose event key is not yet loaded.  The
  keys of loaded plays are kept in a companion table; the anti-join against
  it is null-safe because key parts can be NULL.
* ``backfill_touched_months`` rebuilds only the play months a batch reaches,
  late events included, and overwrites just those partitions.
"""

from __future__ import annotations

import calendar
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.timeparts import FIRST_MS, LAST_MS
from tunelake.operators import keep_one
from tunelake.plans import star
from tunelake.schemas import SONGPLAYS
from tunelake.session import written
from tunelake.sources import lake

USER_ORDER = ["ts", "sessionId", "itemInSession"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def users_state(plays: DataFrame) -> DataFrame:
    """Latest play per user_id with the fields that order plays."""
    u = plays.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *USER_ORDER,
    )
    return latest_per_user(u)


def latest_per_user(u: DataFrame) -> DataFrame:
    return keep_one(
        u,
        ["user_id"],
        prefer=[F.col("ts").isNotNull(), F.col("ts"), F.col("sessionId"), F.col("itemInSession")],
        descending=True,
    )


def upsert_users(stored: DataFrame, batch_plays: DataFrame) -> DataFrame:
    """Stored users state merged with a batch of plays (same state schema).

    Same ordering as the users dimension, so merging in any number of batches
    gives the same table as one rebuild over all plays.
    """
    cols = stored.columns
    return latest_per_user(stored.unionByName(users_state(batch_plays).select(*cols)))


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def unseen_plays(spark: SparkSession, keys_table: str, batch_plays: DataFrame, load: str) -> DataFrame:
    """The batch's plays that no other load has brought, as a written table.

    Only the keys of the batch's months are read, and never those of ``load``
    itself, so a load that runs again finds the same plays.
    """
    new = batch_plays
    if lake.path_exists(spark, keys_table):
        known = lake.read_table(spark, keys_table, EVENT_KEYS_SCHEMA)
        known = known.where(month_filter(touched_months(batch_plays)) & (F.col("load") != load))
        new = batch_plays.join(known, _null_safe(batch_plays, known, star.EVENT_KEY), "left_anti")
    return written(new, "new-plays")


def append_plays(new: DataFrame, table: str, keys_table: str, songs: DataFrame, artists: DataFrame, load: str) -> None:
    """Add unseen plays to the fact and their keys to the companion table.

    Both have partitions of their own for each ``load``: after a stop anywhere,
    running the load again replaces what it had written.
    """
    parts = ["year", "month", "load"]
    fact = star.fact_songplays(new, songs, artists, by_month=True).withColumn("load", F.lit(load))
    lake.write_partitioned(fact, table, parts, "overwrite", 5_000_000, False, True)  # dealt by month already
    month = {"year": F.year("start_time"), "month": F.month("start_time"), "load": F.lit(load)}
    lake.write_partitioned(new.withColumns(month).select(*star.EVENT_KEY, *parts), keys_table, parts)


def append_new_plays(
    spark: SparkSession,
    table: str,
    keys_table: str,
    batch_plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    load: str,
) -> int:
    """Append the batch's plays that no other load has brought; return how many."""
    new = unseen_plays(spark, keys_table, batch_plays, load)
    append_plays(new, table, keys_table, songs, artists, load)
    return new.count()


EVENT_KEYS_SCHEMA = (
    "userId string, sessionId bigint, itemInSession bigint, ts bigint, year int, month int, load string"
)


def touched_months(batch_plays: DataFrame) -> list[tuple]:
    """Distinct play (year, month) of a batch, NULL included.  The list is
    bounded by the calendar span of the batch, so it is collected."""
    rows = batch_plays.select(
        F.year("start_time").alias("year"), F.month("start_time").alias("month")
    ).distinct().collect()
    return sorted(((r["year"], r["month"]) for r in rows), key=lambda m: (m[0] is None, m))


def sent_in(months: list[tuple]) -> Column:
    """Whether an event's ``ts`` lies in one of ``months``, as ranges that the scan can skip files by."""

    def first_ms(year: int, month: int) -> int:
        return calendar.timegm((year + (month - 1) // 12, (month - 1) % 12 + 1, 1, 0, 0, 0)) * 1000

    ts, found = F.col("ts"), F.lit(False)
    for year, month in months:
        if year is None:
            found = found | ts.isNull() | (ts < FIRST_MS) | (ts > LAST_MS)
        else:
            found = found | ((ts >= first_ms(year, month)) & (ts < first_ms(year, month + 1)))
    return found


def month_filter(months: list[tuple]):
    conds = [
        F.col("year").eqNullSafe(F.lit(y).cast("int")) & F.col("month").eqNullSafe(F.lit(m).cast("int"))
        for y, m in months
    ]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def backfill_touched_months(
    table: str, all_plays: DataFrame, songs: DataFrame, artists: DataFrame, months: list[tuple]
) -> None:
    """Rebuild the fact for ``months`` from all plays and replace just those
    partitions; every other partition keeps its files."""
    if not months:
        return
    fact = star.fact_songplays(all_plays, songs, artists, by_month=True).where(month_filter(months))
    lake.write_partitioned(fact.select(*SONGPLAYS.fieldNames()), table, ["year", "month"], mode="overwrite", dealt=True)
