"""Learned analyses: churn risk, listener segments, fuzzy catalog matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.jobs.common import feed, songs_and_artists
from tunelake.plans import models, star
from tunelake.session import written


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listener, written once: training reads it many times."""
    events = feed(spark, data_dir, "listen_events")
    return written(models.listener_features(events, star.clean_plays(events)), "features")


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every listener who has not cancelled."""
    return models.churn_risk(_features(spark, data_dir))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segment of every listener with plays."""
    return models.listener_segments(_features(spark, data_dir))


def fuzzy_song_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely catalog song for delivered names that miss the exact keys."""
    songs, artists = songs_and_artists(spark, data_dir)
    plays = star.clean_plays(feed(spark, data_dir, "listen_events"), star.NAME_FIELDS)
    matched = star.match_plays(plays, star.song_lookup_keys(songs, artists))
    return models.fuzzy_song_matches(matched, songs, artists)
