"""The star schema: songs, artists, users, time and the songplays fact.

Every builder is a DataFrame -> DataFrame function over the parsed feeds
(song records with the ten catalog fields, log events with the eighteen log
fields).  Extra columns such as ``source_file`` are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions import (
    blank_to_null,
    calendar_parts,
    epoch_ms_to_timestamp,
    match_text,
    round_match_key,
    surrogate_key,
    trim_spaces,
    user_id_from_text,
)
from tunelake.operators import broadcast_if_small, drop_repeats, filter_null_key, keep_one
from tunelake.operators.joins import DEFAULT_BROADCAST_LIMIT
from tunelake.schemas import LOG_COLUMNS
from tunelake.session import written

# Repeat deliveries of one event agree on these raw fields.
EVENT_KEY = ["userId", "sessionId", "itemInSession", "ts"]
MATCH_KEY = ["title_key", "artist_key", "duration_key"]
# What the catalog match and the fact read of a play, next to its event key.
NAME_FIELDS = ["song", "artist", "length"]
FACT_FIELDS = [*NAME_FIELDS, "level", "location", "userAgent"]
STAR_FIELDS = [*FACT_FIELDS, "firstName", "lastName", "gender"]


def dim_songs(songs_raw: DataFrame) -> DataFrame:
    """One row per non-NULL song_id: trimmed title, year > 0 else NULL.

    Records of one song that differ are resolved to a single whole record
    (the least by title, artist, year, duration), never a mix of fields.
    """
    s = filter_null_key(songs_raw, "song_id").select(
        "song_id",
        trim_spaces("title").alias("title"),
        "artist_id",
        F.when(F.col("year") > 0, F.col("year")).alias("year"),
        "duration",
    )
    return keep_one(s, ["song_id"])


def dim_artists(songs_raw: DataFrame) -> DataFrame:
    """One row per artist_id (NULL a group) from all song records.

    The kept record has a location if any record does; among those the
    smallest name in byte order, a NULL name first.  Name, location and
    coordinates all come from that one record.
    """
    a = songs_raw.select(
        "artist_id",
        trim_spaces("artist_name").alias("name"),
        blank_to_null("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return keep_one(
        a,
        ["artist_id"],
        prefer=[F.col("location").isNull(), F.col("name").isNotNull(), F.col("name")],
    )


def identified_plays(events: DataFrame) -> DataFrame:
    """NextSong events (case-sensitive) with a non-blank userId."""
    return events.where(
        (F.col("page") == F.lit("NextSong"))
        & (trim_spaces(F.coalesce(F.col("userId"), F.lit(""))) != F.lit(""))
    )


def clean_plays(events: DataFrame, fields: Sequence[str] = LOG_COLUMNS, first_by: Sequence[str] = ()) -> DataFrame:
    """Valid, identified, de-duplicated plays with ``user_id`` and ``start_time``.

    Repeat deliveries share (userId, sessionId, itemInSession, ts) with NULL
    equal to NULL; one whole delivery is kept.  Besides the event key only
    ``fields`` are read, compared and returned, so a report that needs few of
    them scans and shuffles few.  ``first_by`` names further columns, returned too, of
    which the kept delivery has the least.
    """
    fields = [c for c in LOG_COLUMNS if c in fields or c in EVENT_KEY]
    plays = drop_repeats(identified_plays(events).select(*first_by, *fields), EVENT_KEY)
    return plays.select(
        *first_by,
        *fields,
        user_id_from_text("userId").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("start_time"),
    )


def dim_users(plays: DataFrame) -> DataFrame:
    """Attributes of each user_id (NULL a group) as of their latest play.

    A NULL ts counts as the least.  Implemented as an aggregation so the
    busiest listener is reduced map-side before the shuffle.
    """
    u = plays.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
        "sessionId",
        "itemInSession",
    )
    latest = keep_one(
        u,
        ["user_id"],
        prefer=[F.col("ts").isNotNull(), F.col("ts"), F.col("sessionId"), F.col("itemInSession")],
        descending=True,
    )
    return latest.select("user_id", "first_name", "last_name", "gender", "level")


def dim_time(plays: DataFrame) -> DataFrame:
    """One row per distinct play instant (NULL included) with UTC calendar parts."""
    t = plays.select("start_time").distinct()
    parts = calendar_parts("start_time")
    return t.select("start_time", *[v.alias(k) for k, v in parts.items()])


def song_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist's dimension name; songs without an artists row drop out."""
    return songs.join(
        artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "inner"
    ).select("song_id", "title", "artist_id", "artist_name", "year", "duration")


def song_lookup_keys(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One song per normalised (title, artist name, rounded duration).

    NULL key parts are kept as values; the smallest song_id wins, so matching
    can never multiply plays.
    """
    cat = song_catalog(songs, artists).select(
        match_text("title").alias("title_key"),
        match_text("artist_name").alias("artist_key"),
        round_match_key("duration").alias("duration_key"),
        "song_id",
        "artist_id",
    )
    return keep_one(cat, MATCH_KEY)


def play_match_keys(plays: DataFrame) -> list:
    """Match keys of a play: lower-cased, untrimmed song and artist, rounded length."""
    return [
        match_text("song").alias("title_key"),
        match_text("artist").alias("artist_key"),
        round_match_key("length").alias("duration_key"),
    ]


def match_plays(plays: DataFrame, lookup: DataFrame, broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Left-join plays to the lookup on the match keys: one row per play,
    ``song_id`` and ``artist_id`` NULL when nothing matches.  NULL keys never
    match.  The lookup is broadcast only when measured below the limit."""
    keyed = plays.select("*", *play_match_keys(plays))
    side, _ = broadcast_if_small(lookup.select(*MATCH_KEY, "song_id", "artist_id"), broadcast_limit)
    return keyed.join(side, MATCH_KEY, "left").drop(*MATCH_KEY)


def songplay_columns(matched: DataFrame, *more: str) -> DataFrame:
    """Project matched plays to the published songplays columns, and ``more`` of their own."""
    return matched.select(
        surrogate_key("user_id", "sessionId", "ts").alias("songplay_id"),
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.year("start_time").alias("year"),
        F.month("start_time").alias("month"),
        *more,
    )


def deal_by_month(plays: DataFrame) -> DataFrame:
    """Plays of a month together, before they get their long ids, which so needn't be shuffled."""
    return plays.withColumns({"year": F.year("start_time"), "month": F.month("start_time")}).hint("rebalance", "year", "month")


def fact_songplays(
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT,
    by_month: bool = False,
) -> DataFrame:
    """One row per play with its stable id, matched song and artist, and level.

    With ``by_month`` the rows lie as the partitioned table takes them."""
    matched = match_plays(plays, song_lookup_keys(songs, artists), broadcast_limit)
    return songplay_columns(deal_by_month(matched) if by_month else matched)


@dataclass
class Star:
    """The five published tables plus the clean plays they come from."""

    songs: DataFrame
    artists: DataFrame
    plays: DataFrame
    users: DataFrame
    time: DataFrame
    songplays: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "songs": self.songs,
            "artists": self.artists,
            "users": self.users,
            "time": self.time,
            "songplays": self.songplays,
        }


def build_star(
    songs_raw: DataFrame,
    events: DataFrame,
    staged: bool = False,
    by_month: bool = False,
    broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT,
) -> Star:
    """Build every table.  With ``staged`` the shared inputs (songs, artists,
    plays), which are read several times, are written once to the shared scratch
    folder, so losing an executor costs none of them.  ``by_month`` is for a fact that is
    only published."""
    songs = dim_songs(songs_raw)
    artists = dim_artists(songs_raw)
    plays = clean_plays(events, STAR_FIELDS)
    if staged:
        songs, artists, plays = written(songs, "songs"), written(artists, "artists"), written(plays, "plays")
    users = dim_users(plays)
    time_df = dim_time(plays)
    songplays = fact_songplays(plays, songs, artists, broadcast_limit, by_month)
    return Star(songs, artists, plays, users, time_df, songplays)


# Check SQL (DuckDB dialect, feed tables as views) for the parts of the
# clean plays that do not depend on which repeat delivery is kept: the event
# key and the typed user and time.
CLEAN_PLAY_KEYS_SQL = """
plays AS (
  SELECT DISTINCT userId, sessionId, itemInSession, ts,
    CASE WHEN regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(userId, ' ') AS INTEGER) END AS user_id,
    make_timestamp(ts * 1000) AS start_time
  FROM listen_events
  WHERE page = 'NextSong' AND trim(coalesce(userId, ''), ' ') <> ''
)"""

DIM_TIME_SQL = "WITH " + CLEAN_PLAY_KEYS_SQL + """
SELECT DISTINCT start_time,
  CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM plays"""
