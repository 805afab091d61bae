"""Reports over the star schema and the clean plays.

All are grouped aggregations with map-side partial aggregation, so hot keys
(one listener with a tenth of all events, one song with a few percent of
plays) are combined before the shuffle.  Joins against the song dimension
aggregate the fact to one row per song first, so the join input is bounded by
the catalog, not by the number of plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions import epoch_ms_to_timestamp, trim_spaces
from tunelake.operators.dedupe import drop_repeats
from tunelake.operators.joins import broadcast_if_small
from tunelake.operators.sequence import sequence_neighbors
from tunelake.plans.star import CLEAN_PLAY_KEYS_SQL


def _in_month(year: int, month: int) -> Column:
    return (F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month))


def _rate(matched: str, total: str) -> Column:
    return F.when(F.col(total) > 0, F.col(matched).cast("double") / F.col(total).cast("double"))


def top_songs_month(songplays: DataFrame, songs: DataFrame, year: int, month: int, n: int = 10) -> DataFrame:
    """The ``n`` most played titles of one play month (ties broken by title)."""
    per_song = (
        songplays.where(_in_month(year, month) & F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    titled = per_song.join(songs.select("song_id", "title"), "song_id", "inner")
    by_title = titled.groupBy("title").agg(F.sum("plays").cast("long").alias("plays"))
    return by_title.orderBy(F.col("plays").desc(), F.col("title").asc_nulls_first()).limit(n)


def top_songs_each_month(songplays: DataFrame, songs: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` titles of every play month in one pass, with their rank.
    Plays without a time belong to no month."""
    per_song = (
        songplays.where(F.col("song_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month", "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    titled = per_song.join(songs.select("song_id", "title"), "song_id", "inner")
    by_title = titled.groupBy("year", "month", "title").agg(F.sum("plays").cast("long").alias("plays"))
    w = Window.partitionBy("year", "month").orderBy(F.col("plays").desc(), F.col("title").asc_nulls_first())
    ranked = by_title.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("year", "month", "title", "plays", F.col("rank").cast("int").alias("rank"))


def plays_by_level(songplays: DataFrame) -> DataFrame:
    return songplays.where(F.col("level").isNotNull()).groupBy("level").agg(F.count(F.lit(1)).alias("plays"))


def match_rate(songplays: DataFrame) -> DataFrame:
    agg = songplays.agg(F.count("song_id").alias("matched"), F.count(F.lit(1)).alias("total"))
    return agg.select("matched", "total", _rate("matched", "total").alias("rate"))


def match_rate_by_month(songplays: DataFrame) -> DataFrame:
    agg = songplays.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("total"), F.count("song_id").alias("matched")
    )
    return agg.select("year", "month", "total", "matched", _rate("matched", "total").alias("rate"))


def plays_by_level_month(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy("year", "month", "level").agg(F.count(F.lit(1)).alias("plays"))


def top_artists_month(songplays: DataFrame, artists: DataFrame, year: int, month: int, n: int = 10) -> DataFrame:
    per_artist = (
        songplays.where(_in_month(year, month) & F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    named = per_artist.join(artists.select("artist_id", "name"), "artist_id", "left")
    return named.select("artist_id", "name", "plays").orderBy(
        F.col("plays").desc(), F.col("artist_id").asc()
    ).limit(n)


def unmatched_plays_top(matched_plays: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent delivered (song, artist) among plays with no catalog match."""
    miss = matched_plays.where(F.col("song_id").isNull())
    agg = miss.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    return agg.orderBy(
        F.col("plays").desc(), F.col("song").asc_nulls_first(), F.col("artist").asc_nulls_first()
    ).limit(n)


def song_play_counts(songplays: DataFrame) -> DataFrame:
    return (
        songplays.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("user_id").alias("listeners"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
    )


def artist_listeners(songplays: DataFrame) -> DataFrame:
    return (
        songplays.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.countDistinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    )


def plays_by_hour_weekday(plays: DataFrame) -> DataFrame:
    t = plays.where(F.col("start_time").isNotNull())
    return t.groupBy(
        F.weekday("start_time").alias("weekday"), F.hour("start_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("plays"))


def daily_active_users(plays: DataFrame) -> DataFrame:
    t = plays.where(F.col("start_time").isNotNull())
    return t.groupBy(F.to_date("start_time").alias("day")).agg(
        F.countDistinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )


def monthly_active_users(plays: DataFrame) -> DataFrame:
    t = plays.where(F.col("start_time").isNotNull())
    return t.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month")).agg(
        F.countDistinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )


def plays_per_user_month(plays: DataFrame) -> DataFrame:
    return plays.groupBy(
        "user_id", F.year("start_time").alias("year"), F.month("start_time").alias("month")
    ).agg(F.count(F.lit(1)).alias("plays"))


def session_summary(plays: DataFrame) -> DataFrame:
    agg = (
        plays.where(F.col("sessionId").isNotNull())
        .groupBy(F.col("sessionId").alias("session_id"))
        .agg(
            F.min("user_id").alias("user_id"),
            F.count(F.lit(1)).alias("plays"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
    )
    length = (F.unix_micros("last_play") - F.unix_micros("first_play")).cast("double") / F.lit(1e6)
    return agg.select("session_id", "user_id", "plays", "first_play", "last_play", length.alias("length_s"))


def level_intervals(plays: DataFrame) -> DataFrame:
    """Validity intervals of each listener's level.

    Plays are ordered per user by start_time, sessionId, itemInSession; a play
    opens an interval when its level differs from the previous play's.  The
    ordering is computed per (user, hour) so the busiest listener is spread
    over many tasks.
    """
    p = plays.where(
        F.col("user_id").isNotNull() & F.col("start_time").isNotNull() & F.col("level").isNotNull()
    ).select("user_id", "start_time", "sessionId", "itemInSession", "level")
    order = ["start_time", "sessionId", "itemInSession"]
    hour = F.date_trunc("hour", F.col("start_time"))
    seq = sequence_neighbors(p, ["user_id"], order, hour, ["level"])
    starts = seq.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))).select(
        "user_id", "level", F.col("start_time").alias("valid_from"), F.col("position").alias("pos"),
        "sessionId", "itemInSession",
    )
    totals = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("__total"))
    # walking the starts backwards, the "previous" start is the next interval
    rev_order = ["pos"]
    nxt = sequence_neighbors(
        starts, ["user_id"], rev_order, F.date_trunc("month", F.col("valid_from")),
        ["valid_from", "pos", "level"], descending=True,
    )
    # one row per user: broadcast when measured small, so a listener with
    # many intervals is not gathered into one task by a shuffle join
    totals_side, _ = broadcast_if_small(totals)
    out = nxt.join(totals_side, "user_id", "inner")
    plays_in = F.coalesce(F.col("prev_pos"), F.col("__total") + 1) - F.col("pos")
    return out.select(
        "user_id",
        "level",
        "valid_from",
        F.col("prev_valid_from").alias("valid_to"),
        plays_in.cast("long").alias("plays"),
        F.col("prev_level").alias("next_level"),
    )


def user_level_history(plays: DataFrame) -> DataFrame:
    return level_intervals(plays).drop("next_level")


def paid_conversion_by_month(plays: DataFrame) -> DataFrame:
    """Upgrades (free then paid) and downgrades (paid then free) per month of
    the later interval's start."""
    iv = level_intervals(plays)
    # next_level belongs to the following interval, whose start is valid_to
    moves = iv.where(F.col("valid_to").isNotNull()).select(
        F.year("valid_to").alias("year"),
        F.month("valid_to").alias("month"),
        ((F.col("level") == "free") & (F.col("next_level") == "paid")).alias("up"),
        ((F.col("level") == "paid") & (F.col("next_level") == "free")).alias("down"),
    )
    agg = moves.groupBy("year", "month").agg(
        F.count_if("up").alias("upgrades"), F.count_if("down").alias("downgrades")
    )
    return agg.where((F.col("upgrades") > 0) | (F.col("downgrades") > 0))


def first_play_per_user(plays: DataFrame) -> DataFrame:
    return (
        plays.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("user_id")
        .agg(F.min("start_time").alias("first_play"))
    )


def new_listeners_by_month(plays: DataFrame) -> DataFrame:
    f = first_play_per_user(plays)
    return f.groupBy(F.year("first_play").alias("year"), F.month("first_play").alias("month")).agg(
        F.count(F.lit(1)).alias("new_listeners")
    )


def retention_cohorts(plays: DataFrame) -> DataFrame:
    """Distinct cohort members active in each month since their first.

    Plays are first reduced to distinct (user, month), so the join with the
    per-user cohort is bounded by users times months, not by plays.
    """
    p = plays.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
    active = p.select("user_id", F.year("start_time").alias("year"), F.month("start_time").alias("month")).distinct()
    cohort = first_play_per_user(plays).select(
        "user_id", F.year("first_play").alias("cohort_year"), F.month("first_play").alias("cohort_month")
    )
    j = active.join(cohort, "user_id", "inner")
    return j.groupBy("cohort_year", "cohort_month", "year", "month").agg(
        F.count(F.lit(1)).alias("listeners")
    )


def churned_users(events: DataFrame, plays: DataFrame) -> DataFrame:
    from tunelake.functions import is_int32_text, user_id_from_text

    cancels = (
        events.where(
            (F.col("page") == F.lit("Cancel Confirm")) & F.col("ts").isNotNull() & is_int32_text("userId")
        )
        .groupBy(user_id_from_text("userId").alias("user_id"))
        .agg(F.min("ts").alias("ts"))
        .select("user_id", epoch_ms_to_timestamp("ts").alias("cancelled_at"))
    )
    # cancellations are one row per user: broadcast when measured small, so
    # the plays of a very active listener are never shuffled to one task
    cancel_side, _ = broadcast_if_small(cancels)
    before = (
        plays.where(F.col("user_id").isNotNull())
        .select("user_id", "start_time")
        .join(cancel_side, "user_id", "inner")
        .where(F.col("start_time") < F.col("cancelled_at"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return cancels.join(before, "user_id", "left").select(
        "user_id", "cancelled_at", F.coalesce("plays_before", F.lit(0)).cast("long").alias("plays_before")
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with repeat deliveries removed: equal in every log field."""
    from tunelake.schemas import LOG_COLUMNS

    return drop_repeats(events.select(*LOG_COLUMNS), LOG_COLUMNS)


def page_views_by_day(events: DataFrame) -> DataFrame:
    e = distinct_events(events).where(epoch_ms_to_timestamp("ts").isNotNull())
    uid = trim_spaces("userId")
    return e.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("day"), "page").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.when(uid != "", uid)).alias("users"),
    )


def auth_traffic_by_day(events: DataFrame) -> DataFrame:
    e = distinct_events(events).where(epoch_ms_to_timestamp("ts").isNotNull())
    return e.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("day"), "auth").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == F.lit("NextSong")).alias("plays"),
    )


def plays_by_location(plays: DataFrame) -> DataFrame:
    return plays.groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def plays_by_user_agent(plays: DataFrame) -> DataFrame:
    return plays.groupBy(F.col("userAgent").alias("user_agent")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def listener_profile(plays: DataFrame) -> DataFrame:
    return (
        plays.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("sessionId").alias("sessions"),
            F.countDistinct("song").alias("songs"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
            F.countDistinct(F.to_date("start_time")).alias("active_days"),
        )
    )


def catalog_coverage_by_artist(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    played = songplays.where(F.col("song_id").isNotNull()).select("song_id").distinct()
    s = songs.where(F.col("artist_id").isNotNull()).select("artist_id", "song_id")
    flagged = s.join(played.withColumn("__played", F.lit(True)), "song_id", "left")
    return flagged.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("catalog_songs"), F.count("__played").alias("played_songs")
    )


def plays_with_song_details(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    s = songs.select("song_id", "title", "duration", F.col("year").alias("song_year"))
    return songplays.join(s, "song_id", "inner").select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "title", "artist_id", "duration", "song_year"
    )


def plays_by_release_decade(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    per_song = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    j = per_song.join(songs.select("song_id", "year"), "song_id", "inner")
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return j.groupBy(decade.alias("decade")).agg(F.sum("plays").cast("long").alias("plays"))


def songs_by_year(songs: DataFrame) -> DataFrame:
    return songs.groupBy("year").agg(F.count(F.lit(1)).alias("songs"))


# Check SQL (DuckDB dialect) for the reports whose result does not depend
# on which repeat delivery of a play is kept.
_WITH = "WITH " + CLEAN_PLAY_KEYS_SQL

DAILY_ACTIVE_USERS_SQL = _WITH + """
SELECT CAST(start_time AS DATE) AS day, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM plays WHERE start_time IS NOT NULL GROUP BY 1"""

MONTHLY_ACTIVE_USERS_SQL = _WITH + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
  count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM plays WHERE start_time IS NOT NULL GROUP BY 1, 2"""

PLAYS_BY_HOUR_WEEKDAY_SQL = _WITH + """
SELECT CAST(isodow(start_time) - 1 AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
  count(*) AS plays
FROM plays WHERE start_time IS NOT NULL GROUP BY 1, 2"""

PLAYS_PER_USER_MONTH_SQL = _WITH + """
SELECT user_id, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
  count(*) AS plays
FROM plays GROUP BY 1, 2, 3"""

SESSION_SUMMARY_SQL = _WITH + """
SELECT sessionId AS session_id, min(user_id) AS user_id, count(*) AS plays,
  min(start_time) AS first_play, max(start_time) AS last_play,
  (epoch_us(max(start_time)) - epoch_us(min(start_time))) / 1e6 AS length_s
FROM plays WHERE sessionId IS NOT NULL GROUP BY 1"""

NEW_LISTENERS_BY_MONTH_SQL = _WITH + """
, firsts AS (SELECT user_id, min(start_time) AS f FROM plays
             WHERE user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1)
SELECT CAST(year(f) AS INTEGER) AS year, CAST(month(f) AS INTEGER) AS month, count(*) AS new_listeners
FROM firsts GROUP BY 1, 2"""

RETENTION_COHORTS_SQL = _WITH + """
, p AS (SELECT user_id, start_time FROM plays WHERE user_id IS NOT NULL AND start_time IS NOT NULL)
, firsts AS (SELECT user_id, min(start_time) AS f FROM p GROUP BY 1)
SELECT CAST(year(f) AS INTEGER) AS cohort_year, CAST(month(f) AS INTEGER) AS cohort_month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
  count(DISTINCT p.user_id) AS listeners
FROM p JOIN firsts USING (user_id) GROUP BY 1, 2, 3, 4"""

CHURNED_USERS_SQL = _WITH + """
, c AS (
  SELECT CAST(trim(userId, ' ') AS INTEGER) AS user_id, make_timestamp(min(ts) * 1000) AS cancelled_at
  FROM listen_events
  WHERE page = 'Cancel Confirm' AND ts IS NOT NULL
    AND regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(userId, ' ') AS INTEGER) IS NOT NULL
  GROUP BY 1)
SELECT c.user_id, c.cancelled_at,
  (SELECT count(*) FROM plays p WHERE p.user_id = c.user_id AND p.start_time < c.cancelled_at) AS plays_before
FROM c"""

_EVENTS = """
events AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
    method, page, registration, sessionId, song, status, ts, userAgent, userId
  FROM listen_events)"""

PAGE_VIEWS_BY_DAY_SQL = "WITH " + _EVENTS + """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, page, count(*) AS events,
  count(DISTINCT CASE WHEN trim(userId, ' ') <> '' THEN trim(userId, ' ') END) AS users
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2"""

AUTH_TRAFFIC_BY_DAY_SQL = "WITH " + _EVENTS + """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, auth, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2"""
