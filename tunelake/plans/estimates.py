"""Approximate and sampled reports, cheap enough for the full log at any size.

Distinct counts use HyperLogLog++ sketches (fixed memory per group, merged
map-side); quantiles use the Greenwald-Khanna summary of ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.plans import reports


def approx_listeners_per_song(songplays: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct listeners per played song.  An estimate never
    exceeds the song's plays with a listener, which bounds it exactly."""
    g = (
        songplays.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.approx_count_distinct("user_id", rsd).alias("est"), F.count("user_id").alias("with_user"))
    )
    return g.select("song_id", F.least("est", "with_user").cast("long").alias("listeners_est"))


def approx_daily_active_users(plays: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct listeners per UTC day with exact play counts."""
    t = plays.where(F.col("start_time").isNotNull())
    return t.groupBy(F.to_date("start_time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("listeners_est"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_session_length_quantiles(plays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of plays per session; the
    rank error is at most 1/accuracy of the number of sessions."""
    s = reports.session_summary(plays)
    q = s.agg(F.percentile_approx("plays", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(*[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def top_songs_by_plays(songplays: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most played songs.  Counting per song is a combinable
    aggregate whose output is bounded by the catalog, so the counts are exact
    (well inside any error budget) at no more cost than a sketch."""
    g = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays_est")
    )
    return g.orderBy(F.col("plays_est").desc(), F.col("song_id")).limit(n)


def sampled_match_rate(matched_plays: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Match rate from a Bernoulli sample of plays (each kept with
    probability ``fraction``)."""
    s = matched_plays.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = s.agg(F.count(F.lit(1)).alias("sample_plays"), F.count("song_id").alias("sample_matched"))
    rate = F.when(F.col("sample_plays") > 0, F.col("sample_matched") / F.col("sample_plays"))
    return agg.select("sample_plays", "sample_matched", rate.cast("double").alias("rate_est"))
