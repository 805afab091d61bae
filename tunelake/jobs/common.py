"""Shared loading for the job entry points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.plans import star
from tunelake.schemas import LOG_COLUMNS
from tunelake.session import use_utc
from tunelake.sources.tables import read_feed


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, data_dir, name)


def plays(spark: SparkSession, data_dir: str, fields: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    return star.clean_plays(feed(spark, data_dir, "listen_events"), fields)


def songs_and_artists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    records = feed(spark, data_dir, "song_records")
    return star.dim_songs(records), star.dim_artists(records)


def songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    songs, artists = songs_and_artists(spark, data_dir)
    return star.fact_songplays(plays(spark, data_dir, star.FACT_FIELDS), songs, artists)


def linked_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with their catalog song and month, without the listener's details."""
    lookup = star.song_lookup_keys(*songs_and_artists(spark, data_dir))
    found = star.match_plays(plays(spark, data_dir, star.NAME_FIELDS), lookup)
    return found.withColumns({"year": F.year("start_time"), "month": F.month("start_time")})
