"""Star-schema tables and the catalog lookup, built from the typed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.jobs.common import feed, plays, songplays, songs_and_artists
from tunelake.plans import star


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension: one cleaned row per song id."""
    return star.dim_songs(feed(spark, data_dir, "song_records"))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension: one whole record per artist id, located ones first."""
    return star.dim_artists(feed(spark, data_dir, "song_records"))


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified, de-duplicated NextSong events with user_id and start_time."""
    return plays(spark, data_dir)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension as of each listener's latest play."""
    return star.dim_users(plays(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension: distinct play instants with UTC calendar parts."""
    return star.dim_time(plays(spark, data_dir))


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays fact with stable ids and catalog matches."""
    return songplays(spark, data_dir)


def song_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lookup: one song per normalised match key."""
    songs, artists = songs_and_artists(spark, data_dir)
    return star.song_lookup_keys(songs, artists)


def song_catalog_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with their artist's dimension name."""
    songs, artists = songs_and_artists(spark, data_dir)
    return star.song_catalog(songs, artists)
