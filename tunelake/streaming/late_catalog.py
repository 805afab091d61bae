"""Songplays that follow the catalog, also when its records come late.

Plays and catalog records arrive as two streams, but in one query: each batch
takes what both have brought, so a play never misses a correction that another
query is just writing.  A batch first brings the catalog's match keys up to date.
Then it writes its own plays, and once more every earlier play whose key now leads
to another song, or to none.  The last row written for a play is its current one.

All folders are named by batch, and a batch reads only those before it: one that
runs again after a stop replaces its own rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tunelake.operators import broadcast_if_small, keep_one
from tunelake.plans import star
from tunelake.schemas import SONG_COLUMNS
from tunelake.session import COMPRESSION, written
from tunelake.sources import lake
from tunelake.streaming.log_stream import batch_folder, new_plays, trigger, use_rocksdb_state

PLAY_COLUMNS = [*star.EVENT_KEY, *star.FACT_FIELDS, "user_id", "start_time"]
RECORD_COLUMNS = [*SONG_COLUMNS, "delivered_at", "update_id"]
#: Folders that stored plays are dealt into by match key, so that a correction reads few of them.
BUCKETS = 64
MATCH_KEYS = StructType([
    StructField(c, DoubleType() if c == "duration_key" else StringType()) for c in [*star.MATCH_KEY, "song_id", "artist_id"]
])
BATCH = StructField("batch_id", LongType())


def current_records(updates: DataFrame) -> DataFrame:
    """The latest record of each song, by delivery time and then ``update_id``."""
    latest = [F.col("delivered_at"), F.col("update_id")]
    return keep_one(updates.where(F.col("song_id").isNotNull()), ["song_id"], prefer=latest, descending=True)


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*star.MATCH_KEY), F.lit(BUCKETS)).cast("int")


def _before(spark: SparkSession, path: str, columns: StructType, batch_id: int) -> DataFrame | None:
    """Rows that earlier batches wrote below ``path``, with their ``batch_id``."""
    if not lake.path_exists(spark, path):
        return None
    return spark.read.schema(StructType([*columns, BATCH])).parquet(path).where(F.col("batch_id") < batch_id)


def changed_keys(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Match keys that lead to another song, or artist, than before."""
    if old is None:
        return new.select(*star.MATCH_KEY)
    # a key that is in both with the same song and artist is no change
    rows = old.withColumn("side", F.lit(1)).unionByName(new.withColumn("side", F.lit(2)))
    same = rows.groupBy(*star.MATCH_KEY, "song_id", "artist_id").agg(F.count("*").alias("sides"))
    return same.where("sides = 1").select(*star.MATCH_KEY).distinct()


def start_songplays_with_catalog(
    events: DataFrame,
    updates: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Load plays from the stream ``events``, matched to the catalog that the
    stream ``updates`` has brought so far, and match them again when it changes.

    ``updates`` has the song fields, ``delivered_at`` and ``update_id``.
    ``read_songplays`` gives the table as of the last batch.
    """
    spark = events.sparkSession
    use_rocksdb_state(spark)
    plays = new_plays(events).select(F.struct(*PLAY_COLUMNS).alias("play"))
    records = updates.select(F.struct(*RECORD_COLUMNS).alias("record"))
    both = plays.unionByName(records, allowMissingColumns=True)

    def match_keys(batch: DataFrame, batch_id: int) -> tuple[DataFrame | None, DataFrame | None]:
        """The catalog's match keys after this batch, and those that it changed."""
        store = f"{table}/match_keys"
        arrived = batch.where(F.col("record").isNotNull()).select("record.*")
        arrived.write.mode("overwrite").parquet(batch_folder(f"{table}/records", batch_id))
        old = _before(spark, store, MATCH_KEYS, batch_id)
        last = old.agg(F.max("batch_id")).first()[0] if old is not None else None
        old = old.where(F.col("batch_id") == last).drop("batch_id") if last is not None else None
        if not arrived.limit(1).count():
            return old, None
        known = _before(spark, f"{table}/records", arrived.schema, batch_id + 1).drop("batch_id")
        current = written(current_records(known).select(*SONG_COLUMNS), "catalog")
        keys = star.song_lookup_keys(star.dim_songs(current), star.dim_artists(current))
        keys = keys.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in star.MATCH_KEY]))
        keys.write.mode("overwrite").parquet(path := batch_folder(store, batch_id))
        new = spark.read.schema(keys.schema).parquet(path)
        return new, written(changed_keys(old, new), "changed-keys")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = written(batch, "arrived")
        keys, changed = match_keys(batch, batch_id)
        arrived = batch.where(F.col("play").isNotNull()).select("play.*")
        arrived = arrived.select("*", *star.play_match_keys(arrived)).withColumn("bucket", _bucket())
        todo = arrived.drop("bucket", *star.MATCH_KEY)
        earlier = _before(spark, f"{table}/plays", arrived.schema, batch_id)
        if changed is not None and earlier is not None:
            buckets = [r[0] for r in changed.select(_bucket()).distinct().collect()]  # at most BUCKETS
            side, _ = broadcast_if_small(changed)
            again = earlier.where(F.col("bucket").isin(buckets)).join(side, star.MATCH_KEY, "left_semi")
            todo = todo.unionByName(again.select(*todo.columns))
        if keys is None:
            none = {c: F.lit(None).cast("string") for c in ("song_id", "artist_id")}
            matched = todo.withColumns(none)
        else:
            matched = star.match_plays(todo, keys)
        matched.write.mode("overwrite").parquet(batch_folder(f"{table}/songplays", batch_id), compression=COMPRESSION)
        lake.write_partitioned(arrived, batch_folder(f"{table}/plays", batch_id), ["bucket"], replace_all=True)

    w = both.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(w, available_now, interval).start()


def read_songplays(spark: SparkSession, table: str) -> DataFrame:
    """One row for each play, matched to the catalog as of the last batch."""
    rows = spark.read.parquet(f"{table}/songplays")
    latest = keep_one(rows, star.EVENT_KEY, prefer=[F.col("batch_id")], descending=True)
    return star.songplay_columns(latest)
