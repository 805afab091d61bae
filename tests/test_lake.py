"""Publishing: layout, pruning, gate, partial overwrite, restart and incremental loads."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import sample_events, sample_songs
from tunelake import schemas
from tunelake.jobs import lake as lake_jobs
from tunelake.jobs import star as star_jobs
from tunelake.plans import incremental, lake_job, star
from tunelake.sources import lake


def fresh() -> str:
    return tempfile.mkdtemp(prefix="tunelake-test-")


def test_gate_passes_and_publishes_clean_feeds(spark):
    out = fresh()
    run = lake_job.publish_records(spark, sample_songs(spark), sample_events(spark), out)
    assert run.passed and run.written
    assert (run.plays, run.matched) == (3, 2)
    counts = {(r.table, r.year, r.month): r.rows for r in lake_job.read_back_counts(spark, out).collect()}
    assert counts[("songplays", 2026, 11)] == 3
    assert counts[("songs", None, None)] == 1 and counts[("songs", 2011, None)] == 1
    assert counts[("users", None, None)] == 1
    assert os.path.isdir(os.path.join(out, "songs", "year=__HIVE_DEFAULT_PARTITION__"))


def test_failed_gate_writes_nothing(spark, sf001):
    out = fresh()
    report = lake_jobs.lake_build_records(spark, sf001, out=out).collect()
    assert {r.table for r in report} == {"songs", "artists", "users", "time", "songplays"}
    assert any(r.status == "FAIL" for r in report)
    assert not any(os.path.exists(os.path.join(out, t)) for t in schemas.LAKE_TABLES)


def test_partition_read_is_pruned(spark, sf001):
    out = fresh()
    rows = lake_jobs.curated_write_partitioned(spark, sf001, out=out).collect()
    built = star_jobs.fact_songplays(spark, sf001).count()
    assert sum(r.rows for r in rows if r.table == "songplays") == built
    month = lake_jobs.read_month(spark, f"{out}/songplays", 2026, 12)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "(year" in plan
    assert month.where((F.col("year") != 2026) | (F.col("month") != 12)).count() == 0


def test_rewrite_of_one_month_leaves_others(spark, sf001):
    out = f"{fresh()}/songplays"
    fact = star_jobs.fact_songplays(spark, sf001)
    lake.write_partitioned(fact, out, ["year", "month"])
    before = {(r.year, r.month): r.rows for r in lake.read_table(spark, out, schemas.SONGPLAYS).groupBy("year", "month").count().withColumnRenamed("count", "rows").collect()}
    lake.write_partitioned(fact.where((F.col("year") == 2026) & (F.col("month") == 12)).limit(5), out, ["year", "month"])
    after = {(r.year, r.month): r.rows for r in lake.read_table(spark, out, schemas.SONGPLAYS).groupBy("year", "month").count().withColumnRenamed("count", "rows").collect()}
    assert after[(2026, 12)] == 5
    assert {k: v for k, v in after.items() if k != (2026, 12)} == {k: v for k, v in before.items() if k != (2026, 12)}


def test_rerun_after_failed_write_equals_clean_run(spark, sf001):
    out = fresh()
    s = star.build_star(star_jobs.feed(spark, sf001, "song_records"), star_jobs.feed(spark, sf001, "listen_events"))
    stop = F.when(F.col("month") == 12, F.raise_error(F.lit("stopped"))).otherwise(F.lit(True))
    with pytest.raises(Exception):
        lake.write_partitioned(s.songplays.where(stop), f"{out}/songplays", ["year", "month"])
    again = sorted(map(tuple, lake_jobs.curated_write_partitioned(spark, sf001, out=out).collect()), key=str)
    clean = sorted(map(tuple, lake_jobs.curated_write_partitioned(spark, sf001, out=fresh()).collect()), key=str)
    assert again == clean


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_users_upsert_equals_full_rebuild(spark, sf001):
    merged = lake_jobs.users_upsert(spark, sf001)
    full = star_jobs.dim_users(spark, sf001)
    assert merged.count() == full.count()
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_append_and_backfill_equal_full_fact(spark, sf001):
    full = star_jobs.fact_songplays(spark, sf001).groupBy("year", "month").count()
    want = _rows(full)
    assert _rows(lake_jobs.songplays_append_dedup(spark, sf001)) == want
    back = lake_jobs.late_data_backfill(spark, sf001)
    assert _rows(back.select("year", "month", "rows")) == want
    assert _rows(lake_jobs.month_partition_overwrite(spark, sf001).where("year = 2027")) == _rows(
        full.where("year = 2027")
    )


def test_append_stopped_between_its_writes_adds_each_play_once(spark, monkeypatch):
    table, keys = f"{fresh()}/songplays", f"{fresh()}/keys"
    songs, artists = star.dim_songs(sample_songs(spark)), star.dim_artists(sample_songs(spark))
    plays = star.clean_plays(sample_events(spark))

    def append(found, load):
        return incremental.append_new_plays(spark, table, keys, found, songs, artists, load)

    assert append(plays.where("itemInSession = 0"), "monday") == 1
    write = lake.write_partitioned

    def stops_at_keys(df, path, *args):
        if path == keys:
            raise RuntimeError("stopped")
        write(df, path, *args)

    with monkeypatch.context() as m:
        m.setattr(lake, "write_partitioned", stops_at_keys)
        with pytest.raises(RuntimeError):
            append(plays, "tuesday")
    for load, added in [("tuesday", 2), ("tuesday", 2), ("wednesday", 0)]:
        assert append(plays, load) == added
        assert lake.read_table(spark, table, schemas.SONGPLAYS).count() == 3


def test_catalog_registration_counts(spark, sf001):
    rows = {r.table: r for r in lake_jobs.catalog_register(spark, sf001, database="tunelake_test").collect()}
    assert rows["artists"].partitions == 0 and rows["users"].partitions == 0
    assert rows["songplays"].rows == star_jobs.fact_songplays(spark, sf001).count()
    assert rows["songs"].partitions > 10
