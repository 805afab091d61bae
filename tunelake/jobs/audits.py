"""Audits of the raw feeds and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.functions import surrogate_key
from tunelake.jobs.common import feed, plays, songs_and_artists
from tunelake.plans import audits as A


def raw_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.raw_key_profile(feed(spark, data_dir, "song_records"), feed(spark, data_dir, "listen_events"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_delivery_report(feed(spark, data_dir, "listen_events"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_arrival_report(feed(spark, data_dir, "listen_events"))


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.catalog_conflicts(feed(spark, data_dir, "song_records"))


def artist_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.artist_attribute_conflicts(feed(spark, data_dir, "song_records"))


def match_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    songs, artists = songs_and_artists(spark, data_dir)
    return A.match_key_collisions(songs, artists)


def session_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.session_integrity_report(feed(spark, data_dir, "listen_events"))


def feed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.feed_file_inventory(feed(spark, data_dir, "listen_events"))


def user_id_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_id_cast_audit(feed(spark, data_dir, "listen_events"))


def songplay_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = surrogate_key("user_id", "sessionId", "ts").alias("songplay_id")
    return A.songplay_id_collisions(plays(spark, data_dir, []).select(ids))
