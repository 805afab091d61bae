"""Declared schemas: raw feeds are never read with inference."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one song record in the catalog feed, in delivery order.
SONG_FIELDS = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# Fields of one event in the listening-log feed, in delivery order.
LOG_FIELDS = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

LOG_COLUMNS = [f.name for f in LOG_FIELDS.fields]
SONG_COLUMNS = [f.name for f in SONG_FIELDS.fields]

SOURCE_FILE = T.StructField("source_file", T.StringType())
LINE_NO = T.StructField("line_no", T.LongType())

# Typed feeds as delivered, with the file each record came in.
SONG_RECORDS = T.StructType(SONG_FIELDS.fields + [SOURCE_FILE])
CATALOG_UPDATES = T.StructType(
    [T.StructField("update_id", T.LongType()), T.StructField("delivered_at", T.LongType()), *SONG_FIELDS.fields]
)
LISTEN_EVENTS = T.StructType(LOG_FIELDS.fields + [SOURCE_FILE])

# Raw feeds as text: one row per line of a delivered JSON file.
RAW_LINES = T.StructType([SOURCE_FILE, LINE_NO, T.StructField("line", T.StringType())])

# Parsed log lines keep their origin.
PARSED_LOG = T.StructType(LOG_FIELDS.fields + [SOURCE_FILE, LINE_NO])
PARSED_SONGS = T.StructType(SONG_FIELDS.fields + [SOURCE_FILE])

# Star schema, column order as published.
SONGS = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
])
ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
USERS = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("level", T.StringType()),
])
TIME = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])
SONGPLAYS = T.StructType([
    T.StructField("songplay_id", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

# Each published table: schema, checked key and partition columns.
LAKE_TABLES = {
    "songs": (SONGS, ["song_id"], ["year"]),
    "artists": (ARTISTS, ["artist_id"], []),
    "users": (USERS, ["user_id"], []),
    "time": (TIME, ["start_time"], ["year", "month"]),
    "songplays": (SONGPLAYS, ["songplay_id"], ["year", "month"]),
}
