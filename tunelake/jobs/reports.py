"""Analyst reports over the star schema, built from the typed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.jobs.common import feed, linked_plays, plays, songplays, songs_and_artists
from tunelake.plans import reports as R
from tunelake.plans import sessions, star, together


def top_songs_month(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 12) -> DataFrame:
    """Ten most played titles of one play month."""
    songs, artists = songs_and_artists(spark, data_dir)
    fact = linked_plays(spark, data_dir)
    return R.top_songs_month(fact, songs, year, month)


def top_songs_each_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most played titles of every month, ranked."""
    songs, artists = songs_and_artists(spark, data_dir)
    fact = linked_plays(spark, data_dir)
    return R.top_songs_each_month(fact, songs)


def top_artists_month(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 12) -> DataFrame:
    """Ten artists with the most matched plays in one month."""
    songs, artists = songs_and_artists(spark, data_dir)
    fact = linked_plays(spark, data_dir)
    return R.top_artists_month(fact, artists, year, month)


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.plays_by_level(plays(spark, data_dir, ["level"]))


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.match_rate(linked_plays(spark, data_dir))


def match_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.match_rate_by_month(linked_plays(spark, data_dir))


def plays_by_level_month(spark: SparkSession, data_dir: str) -> DataFrame:
    found = plays(spark, data_dir, ["level"])
    return R.plays_by_level_month(found.withColumns({"year": F.year("start_time"), "month": F.month("start_time")}))


def unmatched_plays_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent delivered song and artist names among unmatched plays."""
    songs, artists = songs_and_artists(spark, data_dir)
    matched = star.match_plays(plays(spark, data_dir, star.NAME_FIELDS), star.song_lookup_keys(songs, artists))
    return R.unmatched_plays_top(matched)


def song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.song_play_counts(linked_plays(spark, data_dir))


def artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.artist_listeners(linked_plays(spark, data_dir))


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.plays_by_hour_weekday(plays(spark, data_dir, []))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_active_users(plays(spark, data_dir, []))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_active_users(plays(spark, data_dir, []))


def plays_per_user_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.plays_per_user_month(plays(spark, data_dir, []))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.session_summary(plays(spark, data_dir, []))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_level_history(plays(spark, data_dir, ["level"]))


def paid_conversion_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.paid_conversion_by_month(plays(spark, data_dir, ["level"]))


def new_listeners_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.new_listeners_by_month(plays(spark, data_dir, []))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.retention_cohorts(plays(spark, data_dir, []))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    events = feed(spark, data_dir, "listen_events")
    return R.churned_users(events, star.clean_plays(events, []))


def page_views_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.page_views_by_day(feed(spark, data_dir, "listen_events"))


def auth_traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.auth_traffic_by_day(feed(spark, data_dir, "listen_events"))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.plays_by_location(plays(spark, data_dir, ["location"]))


def plays_by_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.plays_by_user_agent(plays(spark, data_dir, ["userAgent"]))


def listener_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.listener_profile(plays(spark, data_dir, ["song"]))


def catalog_coverage_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    songs, artists = songs_and_artists(spark, data_dir)
    fact = linked_plays(spark, data_dir)
    return R.catalog_coverage_by_artist(songs, fact)


def plays_with_song_details(spark: SparkSession, data_dir: str) -> DataFrame:
    songs, artists = songs_and_artists(spark, data_dir)
    return R.plays_with_song_details(songplays(spark, data_dir), songs)


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    songs, artists = songs_and_artists(spark, data_dir)
    fact = linked_plays(spark, data_dir)
    return R.plays_by_release_decade(fact, songs)


def songs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.songs_by_year(star.dim_songs(feed(spark, data_dir, "song_records")))


def session_gap_report(spark: SparkSession, data_dir: str, idle_seconds: int = 1800) -> DataFrame:
    """Sessions with long idle gaps, over the whole log: clients that keep a
    session open deliver their events in a feed of their own."""
    events = feed(spark, data_dir, "listen_events").unionByName(feed(spark, data_dir, "resumed_events"))
    return sessions.session_gaps(star.clean_plays(events, ["length"]), idle_seconds)


def simultaneous_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners whose account plays in several sessions at the same time."""
    return sessions.simultaneous_sessions(plays(spark, data_dir, ["length"]))


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten songs most often heard in the same sessions, for every song."""
    return together.songs_played_together(plays(spark, data_dir, ["song", "artist"]))
