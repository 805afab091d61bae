"""Read the delivered feeds, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake import schemas

FEED_SCHEMAS = {
    "song_records": schemas.SONG_RECORDS,
    "listen_events": schemas.LISTEN_EVENTS,
    "resumed_events": schemas.LISTEN_EVENTS,
    "catalog_updates": schemas.CATALOG_UPDATES,
    "song_lines": schemas.RAW_LINES,
    "log_lines": schemas.RAW_LINES,
}


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivered feed as a DataFrame; Parquet columns are pruned and
    filters pushed into the scan by the optimizer."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(data_dir, name))
