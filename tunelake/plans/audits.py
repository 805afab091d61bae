"""Audits of the raw feeds and the catalog, before and around cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions import (
    blank_to_null,
    epoch_ms_to_timestamp,
    is_int32_text,
    match_text,
    round_match_key,
    trim_spaces,
)
from tunelake.operators.quality import key_report
from tunelake.plans.star import CLEAN_PLAY_KEYS_SQL, EVENT_KEY, MATCH_KEY, identified_plays, song_catalog


def raw_key_profile(song_records: DataFrame, listen_events: DataFrame) -> DataFrame:
    """Rows, surplus rows over distinct keys and rows with NULL key parts."""
    checks = [
        key_report(song_records, "song_records.song_id", ["song_id"], label="check"),
        key_report(song_records, "song_records.artist_id", ["artist_id"], label="check"),
        key_report(listen_events, "listen_events.event_key", EVENT_KEY, label="check"),
    ]
    return reduce(DataFrame.unionByName, checks).drop("status")


def duplicate_delivery_report(events: DataFrame) -> DataFrame:
    """Per file: rows, distinct event keys, and rows whose key already came in
    a file that sorts earlier.  Events are first reduced to one row per
    (key, file), so the window per key is bounded by the number of files."""
    per_file = events.groupBy(*EVENT_KEY, "source_file").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*EVENT_KEY)
    flagged = per_file.withColumn("first_file", F.min("source_file").over(w))
    return flagged.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("source_file") > F.col("first_file"), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("repeats_earlier"),
    )


def delivery_day(source_file) -> F.Column:
    """The YYYY-MM-DD date in a log file's name."""
    return F.to_date(F.regexp_extract(source_file, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_arrival_report(events: DataFrame) -> DataFrame:
    e = events.select(
        delivery_day(F.col("source_file")).alias("day"),
        F.to_date(epoch_ms_to_timestamp("ts")).alias("event_day"),
    )
    late = F.col("event_day") < F.col("day")
    return e.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("day", "event_day"))), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def catalog_conflicts(song_records: DataFrame) -> DataFrame:
    s = song_records.where(F.col("song_id").isNotNull())
    version = F.struct("title", "artist_id", "year", "duration")
    agg = s.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct(version).alias("versions")
    )
    return agg.where(F.col("versions") >= 2)


def artist_attribute_conflicts(song_records: DataFrame) -> DataFrame:
    a = song_records.where(F.col("artist_id").isNotNull())
    agg = a.groupBy("artist_id").agg(
        F.countDistinct(trim_spaces("artist_name")).alias("names"),
        F.countDistinct(blank_to_null("artist_location")).alias("locations"),
    )
    return agg.where((F.col("names") > 1) | (F.col("locations") > 1))


def match_key_collisions(songs: DataFrame, artists: DataFrame) -> DataFrame:
    keys = song_catalog(songs, artists).select(
        match_text("title").alias("title_key"),
        match_text("artist_name").alias("artist_key"),
        round_match_key("duration").alias("duration_key"),
        "song_id",
    )
    agg = keys.groupBy(*MATCH_KEY).agg(F.countDistinct("song_id").alias("songs"))
    return agg.where(F.col("songs") >= 2)


def session_integrity_report(events: DataFrame) -> DataFrame:
    uid = trim_spaces("userId")
    e = events.where(F.col("sessionId").isNotNull() & (F.coalesce(uid, F.lit("")) != ""))
    agg = e.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.countDistinct(uid).alias("user_ids"), F.count(F.lit(1)).alias("events")
    )
    return agg.where(F.col("user_ids") >= 2)


def feed_file_inventory(events: DataFrame) -> DataFrame:
    return events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("sessionId").alias("sessions"),
        F.min(epoch_ms_to_timestamp("ts")).alias("first_event"),
        F.max(epoch_ms_to_timestamp("ts")).alias("last_event"),
    )


def user_id_cast_audit(events: DataFrame) -> DataFrame:
    """Raw ids of identified plays that are not decimal 32-bit integers."""
    bad = identified_plays(events).where(~is_int32_text("userId"))
    return bad.groupBy("userId").agg(F.count(F.lit(1)).alias("events"))


def songplay_id_collisions(songplays: DataFrame) -> DataFrame:
    agg = songplays.groupBy("songplay_id").agg(F.count(F.lit(1)).alias("plays"))
    return agg.where(F.col("plays") >= 2)


# Check SQL (DuckDB dialect, feed tables as views).
RAW_KEY_PROFILE_SQL = """
SELECT 'song_records.song_id' AS "check", count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT song_id FROM song_records)) AS duplicate_keys,
  count(*) FILTER (WHERE song_id IS NULL) AS null_keys
FROM song_records
UNION ALL
SELECT 'song_records.artist_id', count(*),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT artist_id FROM song_records)),
  count(*) FILTER (WHERE artist_id IS NULL)
FROM song_records
UNION ALL
SELECT 'listen_events.event_key', count(*),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT userId, sessionId, itemInSession, ts FROM listen_events)),
  count(*) FILTER (WHERE userId IS NULL OR sessionId IS NULL OR itemInSession IS NULL OR ts IS NULL)
FROM listen_events"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH k AS (
  SELECT userId, sessionId, itemInSession, ts, source_file, count(*) AS n
  FROM listen_events GROUP BY ALL),
f AS (
  SELECT *, min(source_file) OVER (PARTITION BY userId, sessionId, itemInSession, ts) AS first_file FROM k)
SELECT source_file, sum(n)::BIGINT AS rows, count(*) AS distinct_keys,
  coalesce(sum(n) FILTER (WHERE source_file > first_file), 0)::BIGINT AS repeats_earlier
FROM f GROUP BY 1"""

LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (
  SELECT CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS day,
         CAST(make_timestamp(ts * 1000) AS DATE) AS event_day
  FROM listen_events)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE event_day < day) AS late_rows,
  CAST(coalesce(max(date_diff('day', event_day, day)) FILTER (WHERE event_day < day), 0) AS INTEGER)
    AS max_delay_days
FROM e GROUP BY 1"""

CATALOG_CONFLICTS_SQL = """
SELECT song_id, count(*) AS records,
  count(DISTINCT (title, artist_id, year, duration)) AS versions
FROM song_records WHERE song_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT (title, artist_id, year, duration)) >= 2"""

ARTIST_ATTRIBUTE_CONFLICTS_SQL = """
WITH a AS (
  SELECT artist_id, trim(artist_name, ' ') AS name,
    CASE WHEN trim(artist_location, ' ') <> '' THEN trim(artist_location, ' ') END AS location
  FROM song_records WHERE artist_id IS NOT NULL)
SELECT artist_id, count(DISTINCT name) AS names, count(DISTINCT location) AS locations
FROM a GROUP BY 1 HAVING count(DISTINCT name) > 1 OR count(DISTINCT location) > 1"""

SESSION_INTEGRITY_REPORT_SQL = """
SELECT sessionId AS session_id, count(DISTINCT trim(userId, ' ')) AS user_ids, count(*) AS events
FROM listen_events
WHERE sessionId IS NOT NULL AND trim(coalesce(userId, ''), ' ') <> ''
GROUP BY 1 HAVING count(DISTINCT trim(userId, ' ')) >= 2"""

FEED_FILE_INVENTORY_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT sessionId) AS sessions,
  make_timestamp(min(ts) * 1000) AS first_event, make_timestamp(max(ts) * 1000) AS last_event
FROM listen_events GROUP BY 1"""

USER_ID_CAST_AUDIT_SQL = """
SELECT userId, count(*) AS events
FROM listen_events
WHERE page = 'NextSong' AND trim(coalesce(userId, ''), ' ') <> ''
  AND NOT (regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
           AND TRY_CAST(trim(userId, ' ') AS INTEGER) IS NOT NULL)
GROUP BY 1"""

SONGPLAY_ID_COLLISIONS_SQL = "WITH " + CLEAN_PLAY_KEYS_SQL + """
SELECT sha256(concat_ws('|', user_id, sessionId, ts)) AS songplay_id, count(*) AS plays
FROM plays GROUP BY 1 HAVING count(*) >= 2"""
