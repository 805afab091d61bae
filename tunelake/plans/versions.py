"""Publishing a lake as versions, and merging the small files of a live table.

``publish_delivery`` adds a delivery to the current version.  It writes only the
plays that no earlier delivery brought; all earlier rows, and the catalog if it
didn't change, keep their folders and are shared between versions.  ``compact``
rewrites the partitions of a table that have more files than their size calls for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators import broadcast_if_small
from tunelake.plans import incremental, star
from tunelake.schemas import LAKE_TABLES, SONGPLAYS
from tunelake.session import written
from tunelake.sources import versions
from tunelake.sources.versions import Version

FILE_BYTES = 128 * 1024 * 1024
# The users table also keeps what orders plays, which its published schema leaves out.
USERS_STATE = "user_id int, first_name string, last_name string, gender string, level string, ts bigint, sessionId bigint, itemInSession bigint"
# Versions also keep the event keys of their plays, by which repeats in later deliveries are known.
PLAY_KEYS = "play_keys"
PLAY_KEYS_SCHEMA = "userId string, sessionId bigint, itemInSession bigint, ts bigint"


def publish_delivery(
    spark: SparkSession, root: str, name: str, events: DataFrame, delivery: DataFrame, catalog: DataFrame | None = None
) -> Version:
    """Publish the current version plus one delivery of events as version ``name``.

    The delivery's new plays are added to their months.  With ``catalog`` (song
    records) the songs and artists are replaced and every month is matched again; the
    first version needs it.  ``events`` are all events up to and with the delivery,
    read for a new catalog.  If the current version has no event keys of its plays,
    the months that the delivery reaches are rebuilt from them.
    """
    before = versions.find_version(spark, root)
    if before is None and catalog is None:
        raise ValueError("the first version needs a catalog")
    tables = dict(before.tables) if before else {}
    if catalog is not None:
        for table, df in {"songs": star.dim_songs(catalog), "artists": star.dim_artists(catalog)}.items():
            tables[table] = _write(df, root, table)
    now = Version(name, tables=tables)
    songs, artists = (_read(spark, root, now, t) for t in ("songs", "artists"))

    add = catalog is None and PLAY_KEYS in tables
    fields = star.STAR_FIELDS if add else ["firstName", "lastName", "gender", "level"]
    batch = written(star.clean_plays(delivery, fields), "delivery")
    stored = spark.createDataFrame([], USERS_STATE)
    if "users" in tables:
        stored = spark.read.schema(USERS_STATE).parquet(*(f"{root}/users/rev={r}" for r in tables["users"][""]))
    tables["users"] = _write(incremental.upsert_users(stored, batch), root, "users")

    if add:
        months = incremental.touched_months(batch)
        plays = _unseen_plays(spark, root, tables, batch, months)
        times = _unseen_times(spark, root, now, star.dim_time(plays), months)
    else:
        reached = events
        if catalog is None:
            reached = events.where(incremental.sent_in(incremental.touched_months(batch)))
        else:
            tables |= {"time": {}, "songplays": {}, PLAY_KEYS: {}}
        plays = written(star.clean_plays(reached, star.FACT_FIELDS), "plays")
        times = star.dim_time(plays)
    put = versions.with_more if add else versions.with_partitions
    tables = put(tables, "time", _write(times, root, "time"))
    fact = star.fact_songplays(plays, songs, artists, by_month=True)
    tables = put(tables, "songplays", versions.write_folders(fact, root, "songplays", LAKE_TABLES["songplays"][2]))
    if PLAY_KEYS in tables:
        tables = put(tables, PLAY_KEYS, versions.write_folders(plays.select(*star.EVENT_KEY), root, PLAY_KEYS, []))
    return versions.publish(spark, root, name, tables, before)


def _unseen_plays(spark: SparkSession, root: str, tables: versions.Tables, batch: DataFrame, months: list[tuple]) -> DataFrame:
    """Plays of ``batch`` that the version doesn't have.  Only event keys are shuffled to find them."""
    known = spark.read.schema(PLAY_KEYS_SCHEMA).parquet(*(f"{root}/{PLAY_KEYS}/rev={r}" for r in tables[PLAY_KEYS][""]))
    known = known.where(incremental.sent_in(months))
    new = batch.select(*(F.col(c).alias(f"_{c}") for c in star.EVENT_KEY))
    seen = written(known.join(new, _same_play(), "left_semi"), "seen-plays")
    seen = seen.select(*(F.col(c).alias(f"_{c}") for c in star.EVENT_KEY))
    return batch.join(broadcast_if_small(seen)[0], _same_play(), "left_anti")


def _same_play():
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in star.EVENT_KEY])


def _unseen_times(spark: SparkSession, root: str, version: Version, times: DataFrame, months: list[tuple]) -> DataFrame:
    """Rows of ``times`` whose instants the version doesn't have."""
    known = _read(spark, root, version, "time").where(incremental.month_filter(months))
    known = known.select(F.col("start_time").alias("known"))
    return times.join(known, F.col("start_time").eqNullSafe(F.col("known")), "left_anti")


def _write(df: DataFrame, root: str, table: str) -> dict[str, list[str]]:
    parts = LAKE_TABLES[table][2]
    return versions.write_folders(df.hint("rebalance", *parts), root, table, parts)


def _read(spark: SparkSession, root: str, version: Version, table: str) -> DataFrame:
    return versions.read_version(spark, root, version, table, LAKE_TABLES[table][0])


def read_lake(spark: SparkSession, root: str, name: str | None = None) -> dict[str, DataFrame]:
    """All five tables of one version: the current one, or the latest called ``name``."""
    version = versions.find_version(spark, root, name)
    if version is None:
        raise ValueError(f"{root} has no version {name or ''}".rstrip())
    return {table: _read(spark, root, version, table) for table in LAKE_TABLES}


def compact(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of songplays; returns rows and files of each partition.

    A partition of less than ``file_bytes`` gets one file, a larger one at most one
    more than its size holds of them.  Partitions that have no more files than that
    aren't touched.  Readers see the merged partitions all at once, or, if the job
    stops before its end, the earlier files.
    """
    before = versions.find_version(spark, root)
    if before is None:
        raise ValueError(f"{root} has no version")
    sizes = versions.data_files(spark, root, before, "songplays")
    wanted = {p: size // file_bytes + 1 for p, (_, size) in sizes.items()}
    many = [p for p, (files, _) in sizes.items() if files > wanted[p]]
    now = before
    if many:
        merged = {}
        for p in many:
            rows = versions.read_version(spark, root, before, "songplays", SONGPLAYS, [p]).drop("year", "month")
            # each new file takes whole pieces of old ones, so no row is shuffled
            merged |= versions.write_folders(rows.coalesce(wanted[p]), root, "songplays", [], p)
        now = versions.publish(
            spark, root, before.name, versions.with_partitions(before.tables, "songplays", merged), before
        )
    after = versions.data_files(spark, root, now, "songplays")
    counts = versions.read_version(spark, root, now, "songplays", SONGPLAYS)
    counts = counts.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
    files = spark.createDataFrame(
        [(*_month(p), sizes[p][0], after[p][0]) for p in after], "y int, m int, files_before bigint, files_after bigint"
    )
    month = F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m"))
    return counts.join(F.broadcast(files), month).select("year", "month", "rows", "files_before", "files_after")


def _month(partition: str) -> tuple[int | None, int | None]:
    """Year and month of a folder such as ``year=2026/month=11``, None for the default one."""
    year, month = (part.partition("=")[2] for part in partition.split("/"))
    return (int(year) if year.isdigit() else None, int(month) if month.isdigit() else None)
