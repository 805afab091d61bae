"""Approximate, sampled and graph-based analyses of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.jobs.common import feed, plays, songplays, songs_and_artists
from tunelake.plans import estimates as E
from tunelake.plans import graphs, star


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_listeners_per_song(songplays(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_daily_active_users(plays(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_session_length_quantiles(plays(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.top_songs_by_plays(songplays(spark, data_dir))


def sampled_match_rate(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Match rate of a 1% Bernoulli sample of plays; the sample is drawn
    before the catalog join, so the join sees only the sampled plays."""
    songs, artists = songs_and_artists(spark, data_dir)
    sampled = plays(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=17)
    matched = star.match_plays(sampled, star.song_lookup_keys(songs, artists))
    return E.sampled_match_rate(matched, fraction=1.0)


def user_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.user_id_resolution(feed(spark, data_dir, "listen_events"))


def song_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    songs, artists = songs_and_artists(spark, data_dir)
    matched = star.match_plays(plays(spark, data_dir, star.NAME_FIELDS), star.song_lookup_keys(songs, artists))
    return graphs.song_transition_rank(matched)
