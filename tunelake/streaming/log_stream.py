"""Continuous loads from arriving log deliveries.

Every function takes a *streaming* DataFrame (raw lines or typed log events,
delivered file by file) and sink and checkpoint locations, starts one or more
streaming queries and returns them.  Sinks are exactly-once across stops and
restarts: file sinks keep their own commit log, and ``foreachBatch`` writers
overwrite a folder named by the batch id, so a replayed batch replaces its
own earlier attempt.

No state is ever dropped by a watermark: repeats of a play can arrive weeks
later and late plays must still update their hour, so de-duplication keeps
every event key seen (use the RocksDB state store provider for large state;
``use_rocksdb_state`` sets it when the session has not chosen one).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions import epoch_ms_to_timestamp, user_id_from_text
from tunelake.operators import keep_one
from tunelake.plans import star
from tunelake.schemas import LOG_COLUMNS
from tunelake.session import COMPRESSION
from tunelake.sources import json_lines

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on disk (RocksDB) unless the session chose a provider."""
    current = spark.conf.get(STATE_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def start_ingest(
    lines: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse arriving raw log lines; parsed rows go to ``table`` and
    malformed line text to ``quarantine``.  Each micro-batch is classified
    once and both outputs are written under the batch's own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = json_lines.classify_log_lines(batch).persist()
        try:
            good = classified.where(F.col("kind") == "parsed").select(
                "source_file", "line_no", F.explode("events").alias("e")
            )
            good = good.select(*[F.col("e").getField(c).alias(c) for c in LOG_COLUMNS], "source_file", "line_no")
            good.write.mode("overwrite").parquet(batch_folder(table, batch_id))
            bad = classified.where(F.col("kind") == "malformed").select("line")
            bad.write.mode("overwrite").option("lineSep", "\n").text(batch_folder(quarantine, batch_id))
        finally:
            classified.unpersist()

    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(w, available_now, interval).start()


def start_quarantine(
    lines: DataFrame, quarantine: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append the text of malformed arriving lines to a text file sink."""
    kind = json_lines.log_line_parse(F.col("line"))["kind"]
    bad = lines.select("line", kind.alias("kind")).where(F.col("kind") == "malformed").select(
        F.col("line").alias("value")
    )
    w = bad.writeStream.format("text").option("path", quarantine).option("checkpointLocation", checkpoint)
    w = w.option("lineSep", "\n").outputMode("append")
    return trigger(w, available_now, interval).start()


def new_plays(events: DataFrame) -> DataFrame:
    """Identified plays, each event key emitted once however late its repeats
    arrive, with ``user_id`` and ``start_time``.  The first delivery wins."""
    plays = star.identified_plays(events.select(*LOG_COLUMNS)).dropDuplicates(star.EVENT_KEY)
    return plays.select(
        *LOG_COLUMNS,
        user_id_from_text("userId").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("start_time"),
    )


def start_clean_plays(
    events: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append de-duplicated plays to a Parquet file sink."""
    use_rocksdb_state(events.sparkSession)
    w = new_plays(events).writeStream.format("parquet").option("path", table)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    return trigger(w, available_now, interval).start()


def start_songplays(
    events: DataFrame,
    lookup: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each new play to the static catalog lookup and append it to the
    songplays table, partitioned by play year and month."""
    use_rocksdb_state(events.sparkSession)
    fact = star.songplay_columns(star.match_plays(new_plays(events), lookup))
    w = fact.writeStream.format("parquet").option("path", table).partitionBy("year", "month")
    w = w.option("compression", COMPRESSION)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    return trigger(w, available_now, interval).start()


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def start_plays_per_hour(
    events: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Running plays per UTC hour of play time.  Counts are kept for every
    hour with no horizon, so a play delivered weeks late still updates its
    hour.  Each batch writes the hours it changed; ``read_latest_rows``
    gives the current count of every hour."""
    use_rocksdb_state(events.sparkSession)
    hourly = (
        new_plays(events)
        .where(F.col("start_time").isNotNull())
        .groupBy(F.date_trunc("hour", "start_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    w = hourly.writeStream.outputMode("update").foreachBatch(_overwrite_each_batch(table))
    w = w.option("checkpointLocation", checkpoint)
    return trigger(w, available_now, interval).start()


def start_users_latest(
    events: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep each user's attributes as of their latest play seen so far.

    A streaming aggregation holds one row per user (the greatest play by
    ts, sessionId, itemInSession); each batch merges the users it changed
    into the users table, replacing their rows, so the table always holds
    one row per user.  A late play older than the stored one changes
    nothing, and repeats need no de-duplication: the maximum ignores them.
    """
    use_rocksdb_state(events.sparkSession)
    plays = star.identified_plays(events).select(
        user_id_from_text("userId").alias("user_id"),
        F.struct(
            F.col("ts").isNotNull().alias("has_ts"),
            "ts",
            "sessionId",
            "itemInSession",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        ).alias("p"),
    )
    latest = plays.groupBy("user_id").agg(F.max("p").alias("p")).select(
        "user_id", "p.first_name", "p.last_name", "p.gender", "p.level",
        F.col("p.has_ts").alias("__has_ts"), F.col("p.ts").alias("__ts"),
        F.col("p.sessionId").alias("__session"), F.col("p.itemInSession").alias("__item"),
    )
    w = latest.writeStream.outputMode("update").foreachBatch(_merge_into_versions(table, ["user_id"]))
    w = w.option("checkpointLocation", checkpoint)
    return trigger(w, available_now, interval).start()


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a versioned table (folders ``version=N``
    holding a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[len("version="):]))
    return sorted(out)


def _merge_into_versions(table: str, key: list[str]):
    """foreachBatch writer: replace the changed rows of the current version
    and write the whole table as version ``batch_id``.  The rows of the
    table are updated in place; a replayed batch rewrites its own version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in _versions(spark, table) if v < batch_id]
        merged = batch
        if earlier:
            current = spark.read.schema(batch.schema).parquet(f"{table}/version={earlier[-1]}")
            cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(batch[k]) for k in key])
            merged = current.join(batch, cond, "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    return write


def read_current_version(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The latest committed version of a table kept by ``_merge_into_versions``."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table}/version={versions[-1]}").select(*[c.split()[0] for c in schema.split(",")])


def start_daily_active_users(
    events: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> list[StreamingQuery]:
    """Running exact plays and distinct listeners per UTC day.

    Two stateful queries share the input: plays per day after event-key
    de-duplication, and listeners per day after (day, user_id)
    de-duplication.  Exact distinct state survives restarts in the
    checkpoints.  ``read_daily_active_users`` combines them.
    """
    use_rocksdb_state(events.sparkSession)
    plays = new_plays(events).where(F.col("start_time").isNotNull()).withColumn("day", F.to_date("start_time"))
    per_day = plays.groupBy("day").agg(F.count(F.lit(1)).alias("plays"))
    listeners = (
        plays.where(F.col("user_id").isNotNull())
        .select("day", "user_id")
        .dropDuplicates(["day", "user_id"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("listeners"))
    )
    out = []
    for name, df in (("plays", per_day), ("listeners", listeners)):
        w = df.writeStream.outputMode("update").foreachBatch(_overwrite_each_batch(f"{table}/{name}"))
        w = w.option("checkpointLocation", f"{checkpoint}/{name}")
        out.append(trigger(w, available_now, interval).start())
    return out


def read_latest_rows(spark: SparkSession, table: str, key: list[str], schema: str) -> DataFrame:
    """Current rows of an update-mode table: for each key, the row written by
    the latest batch."""
    df = spark.read.schema(f"{schema}, batch_id bigint").parquet(table)
    latest = keep_one(df, key, prefer=[F.col("batch_id")], descending=True)
    return latest.drop("batch_id")


def read_daily_active_users(spark: SparkSession, table: str) -> DataFrame:
    plays = read_latest_rows(spark, f"{table}/plays", ["day"], "day date, plays bigint")
    listeners = read_latest_rows(spark, f"{table}/listeners", ["day"], "day date, listeners bigint")
    j = plays.join(listeners, "day", "left")
    return j.select("day", F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"), "plays")


__all__ = [
    "start_ingest", "start_quarantine", "start_clean_plays", "start_songplays",
    "start_plays_per_hour", "start_users_latest", "start_daily_active_users",
    "read_latest_rows", "read_daily_active_users", "read_current_version", "new_plays",
    "use_rocksdb_state",
]
