"""Estimates within their error bounds, and a restartable stream equal to the batch result."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from tests.builders import EVENING, event, events_df
from tunelake import schemas
from tunelake.jobs import estimates, reports
from tunelake.jobs import star as star_jobs
from tunelake.plans import star
from tunelake.streaming import log_stream


def test_approx_daily_active_users_within_three_percent(spark, sf001):
    est = {r.day: (r.listeners_est, r.plays) for r in estimates.approx_daily_active_users(spark, sf001).collect()}
    exact = {r.day: (r.listeners, r.plays) for r in reports.daily_active_users(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for d, (e, p) in est.items():
        assert p == exact[d][1] and abs(e - exact[d][0]) <= 0.03 * exact[d][0]


def test_approx_listeners_per_song_bounds(spark, sf001):
    est = {r.song_id: r.listeners_est for r in estimates.approx_listeners_per_song(spark, sf001).collect()}
    exact = {r.song_id: (r.listeners, r.plays) for r in reports.song_play_counts(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    bad = sum(1 for s, e in est.items() if abs(e - exact[s][0]) > 0.05 * exact[s][0] + 1)
    assert bad <= 0.01 * len(est)
    assert all(0 <= e <= 1.05 * exact[s][1] for s, e in est.items())


def test_session_quantiles_are_ranks_of_real_sessions(spark, sf001):
    q = estimates.approx_session_length_quantiles(spark, sf001).first()
    plays = sorted(r.plays for r in reports.session_summary(spark, sf001).collect())
    n = len(plays)
    for value, p in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        ranks = [i + 1 for i, v in enumerate(plays) if v == value]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_stream_of_late_repeats_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="tunelake-stream-")
    landing = f"{base}/landing"
    # two deliveries (made up for the test); the second repeats an event weeks later
    first = [dict(event(), source_file="a"), dict(event(itemInSession=1, ts=EVENING + 100_000), source_file="a")]
    second = [dict(event(level="paid"), source_file="b"), dict(event(itemInSession=2, ts=EVENING + 300_000), source_file="b")]
    cols = schemas.LISTEN_EVENTS.fieldNames()
    table = f"{base}/plays"
    for i, batch in enumerate((first, second)):
        spark.createDataFrame([tuple(r[c] for c in cols) for r in batch], schemas.LISTEN_EVENTS).coalesce(1).write.parquet(
            f"{landing}/part{i}"
        )
        for root, _, files in os.walk(f"{landing}/part{i}"):
            for f in files:
                t = time.time() - 1000 + i
                os.utime(os.path.join(root, f), (t, t))
        stream = spark.readStream.schema(schemas.LISTEN_EVENTS).option("recursiveFileLookup", "true").option(
            "pathGlobFilter", "*.parquet"
        ).parquet(landing)
        q = log_stream.start_clean_plays(stream, table, f"{base}/ckpt")
        q.awaitTermination()
    got = spark.read.parquet(table)
    assert got.count() == 3
    assert got.where(F.col("itemInSession") == 0).first().level == "free"
    batch = star.clean_plays(events_df(spark, first + second and [dict((k, v) for k, v in r.items() if k != "source_file") for r in first + second]))
    assert sorted(r.itemInSession for r in batch.collect()) == sorted(r.itemInSession for r in got.collect())


def test_users_table_is_updated_in_place(spark):
    base = tempfile.mkdtemp(prefix="tunelake-users-")
    landing, table = f"{base}/landing", f"{base}/users"
    cols = schemas.LISTEN_EVENTS.fieldNames()
    # deliveries made up for the test: a newer play, then a late older one
    waves = [
        [dict(event(ts=2_000, level="free"), source_file="a"), dict(event(userId="6", ts=1_000), source_file="a")],
        [dict(event(ts=3_000, level="paid"), source_file="b")],
        [dict(event(ts=500, level="free", itemInSession=9), source_file="c")],
    ]
    for i, batch in enumerate(waves):
        spark.createDataFrame([tuple(r[c] for c in cols) for r in batch], schemas.LISTEN_EVENTS).coalesce(1).write.parquet(
            f"{landing}/part{i}"
        )
        stream = spark.readStream.schema(schemas.LISTEN_EVENTS).option("recursiveFileLookup", "true").option(
            "pathGlobFilter", "*.parquet"
        ).parquet(landing)
        log_stream.start_users_latest(stream, table, f"{base}/ckpt").awaitTermination()
    users = log_stream.read_current_version(
        spark, table, "user_id int, first_name string, last_name string, gender string, level string"
    )
    got = sorted((r.user_id, r.level) for r in users.collect())
    assert got == [(6, "free"), (41, "paid")]
