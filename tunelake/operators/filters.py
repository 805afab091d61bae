"""Row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_null_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL; an empty string passes."""
    return df.where(F.col(key).isNotNull())
