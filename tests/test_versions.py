"""Versions of the lake, merging of files and erasure of listeners, with stops at each step."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import EVENING, event, events_df, song, songs_df
from tunelake.plans import erasure, lake_job, star, versions
from tunelake.schemas import LAKE_TABLES
from tunelake.sources import lake
from tunelake.sources import versions as manifest

MONTH = 31 * 86_400_000

# deliveries made up for the test: the second repeats a play and brings one of last month late
FIRST = [event(), event(userId="8", itemInSession=1, ts=EVENING + 1000), event(itemInSession=2, ts=None), event(userId="x", itemInSession=3)]
SECOND = [event(), event(userId="8", itemInSession=5, ts=EVENING - MONTH, level="paid"), event(userId="9", ts=EVENING + MONTH)]


def rows(tables):
    return {t: sorted(map(str, df.select(*LAKE_TABLES[t][0].fieldNames()).collect())) for t, df in tables.items()}


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="tunelake-versions-")


@pytest.fixture(scope="module")
def catalog(spark):
    return songs_df(spark, [song(), song(song_id="SOOTHER", title="Other", year=0, artist_id="ARGONE")])


@pytest.fixture(scope="module")
def published(spark, catalog):
    """A lake with versions a and b, and the songplays of each."""
    out = tempfile.mkdtemp(prefix="tunelake-versions-")
    first, second = events_df(spark, FIRST), events_df(spark, SECOND)
    versions.publish_delivery(spark, out, "a", first, first, catalog)
    versions.publish_delivery(spark, out, "b", first.union(second), second)
    return out


@pytest.fixture()
def lake_copy(published, root):
    return shutil.copytree(published, f"{root}/lake")


def plays_of(spark, root, name=None):
    return rows({"songplays": versions.read_lake(spark, root, name)["songplays"]})


def test_every_version_equals_a_rebuild_and_can_be_made_current(spark, lake_copy, catalog):
    root, first = lake_copy, events_df(spark, FIRST)
    a = rows(star.build_star(catalog, first).tables())
    b = rows(star.build_star(catalog, first.union(events_df(spark, SECOND))).tables())
    assert a != b
    assert rows(versions.read_lake(spark, root, "a")) == a
    assert rows(versions.read_lake(spark, root)) == rows(versions.read_lake(spark, root, "b")) == b
    manifest.make_current(spark, root, "a")
    assert rows(versions.read_lake(spark, root)) == a
    manifest.make_current(spark, root, "b")
    assert rows(versions.read_lake(spark, root)) == b
    with pytest.raises(ValueError):
        manifest.make_current(spark, root, "c")


def test_a_delivery_leaves_earlier_rows_in_their_folders(spark, published):
    a, b = (manifest.find_version(spark, published, name).tables for name in "ab")
    for table in ("time", "songplays"):
        assert a[table] and all(b[table][p][:len(revs)] == revs for p, revs in a[table].items())


def test_merging_shuffles_no_rows(spark, lake_copy, monkeypatch):
    now = manifest.find_version(spark, lake_copy)
    twice = {p: revs * 2 for p, revs in now.tables["songplays"].items()}
    manifest.publish(spark, lake_copy, "b", now.tables | {"songplays": twice}, now)
    plans, write = [], manifest.write_folders
    monkeypatch.setattr(
        manifest, "write_folders", lambda df, *a: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, *a)
    )
    versions.compact(spark, lake_copy)
    assert plans and not any("Exchange" in plan for plan in plans)


@pytest.mark.parametrize("step", ["write_folders", "publish"])
def test_a_stopped_publish_or_merge_changes_nothing(spark, lake_copy, monkeypatch, step):
    root = lake_copy
    manifest.make_current(spark, root, "a")
    second = events_df(spark, SECOND)
    loads = manifest.find_version(spark, root)
    doubled = {p: revs * 2 for p, revs in loads.tables["songplays"].items()}
    manifest.publish(spark, root, "a", loads.tables | {"songplays": doubled}, loads)
    held = plays_of(spark, root)
    with monkeypatch.context() as m:
        m.setattr(manifest, step, lambda *_: 1 / 0)
        for job in (
            lambda: versions.compact(spark, root),
            lambda: versions.publish_delivery(spark, root, "b", events_df(spark, FIRST).union(second), second),
        ):
            with pytest.raises(ZeroDivisionError):
                job()
            assert plays_of(spark, root) == held


def test_a_version_file_cut_short_is_not_read(spark, lake_copy):
    root = lake_copy
    b = plays_of(spark, root, "b")
    with open(f"{root}/_versions/00000003.json", "w") as f:
        f.write('{"version": "c", "tab')
    assert plays_of(spark, root) == b
    manifest.make_current(spark, root, "a")
    assert manifest.find_version(spark, root).number == 4


def test_a_writer_that_started_from_an_older_version_stops(spark, lake_copy):
    root = lake_copy
    old = manifest.find_version(spark, root, "a")
    with pytest.raises(RuntimeError):
        manifest.publish(spark, root, "c", old.tables, old)


def test_merging_keeps_rows_and_follows_the_size(spark, root):
    # 3 writes of 400 rows each, a third of them without a time, and equal rows
    plays = spark.range(400).select(
        F.concat(F.lit("p"), F.col("id") % 300).alias("songplay_id"),
        F.when(F.col("id") % 3 > 0, F.timestamp_seconds(F.lit(EVENING // 1000) + F.col("id") % 300)).alias("start_time"),
    )
    schema = LAKE_TABLES["songplays"][0]
    full = plays.select(*(
        F.year("start_time").alias("year") if f.name == "year" else F.month("start_time").alias("month") if f.name == "month"
        else F.col(f.name) if f.name in plays.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ))
    held = {}
    for _ in range(3):
        for p, revs in manifest.write_folders(full.coalesce(1), root, "songplays", ["year", "month"]).items():
            held.setdefault(p, []).extend(revs)
    start = manifest.publish(spark, root, "daily", {"songplays": held}, None)
    before = rows({"songplays": manifest.read_version(spark, root, start, "songplays", schema)})
    size = max(s for _, s in manifest.data_files(spark, root, start, "songplays").values())

    for limit, most in ((size // 2 + 1, 2), (size * 2, 1)):
        got = {(r.year, r.month): r for r in versions.compact(spark, root, limit).collect()}
        assert set(got) == {(2026, 11), (None, None)}
        assert sum(r.rows for r in got.values()) == 1200 and all(1 <= r.files_after <= most for r in got.values())
        now = manifest.find_version(spark, root)
        assert rows({"songplays": manifest.read_version(spark, root, now, "songplays", schema)}) == before
    versions.compact(spark, root, size * 2)
    assert manifest.find_version(spark, root).number == now.number


def files(spark, path):
    return {r.f for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).distinct().collect()}


def test_erasing_equals_never_having_played(spark, root, catalog):
    # made up for the test: 8 shares an instant with 41, alone fills a month, and writes its id in three ways
    log = [
        event(), event(userId="8", itemInSession=1), event(userId=" 8 ", itemInSession=2, ts=EVENING + 5000),
        event(userId="08", itemInSession=3, ts=EVENING - MONTH), event(userId="x", itemInSession=4, ts=EVENING + 7000),
        event(userId="9", ts=EVENING + MONTH), event(userId="8", itemInSession=6, ts=None),
    ]
    lake_job.write_star(star.build_star(catalog, events_df(spark, log)), root)
    kept_files = files(spark, f"{root}/songplays/year=2026/month=12")
    asked = spark.createDataFrame([(8,), (8,), (None,), (77,)], "user_id int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in erasure.erase_listeners(spark, root, asked).collect()}
    assert got == {
        ("users", None, None): (4, 3),
        ("time", 2026, 10): (1, 0), ("time", 2026, 11): (3, 2), ("time", 2026, 12): (1, 1), ("time", None, None): (1, 0),
        ("songplays", 2026, 10): (1, 0), ("songplays", 2026, 11): (4, 2), ("songplays", 2026, 12): (1, 1), ("songplays", None, None): (1, 0),
    }
    read = lambda: rows({t: lake.read_table(spark, f"{root}/{t}", s) for t, (s, _, _) in LAKE_TABLES.items()})
    others = [e for e in log if e["userId"].strip() not in ("8", "08")]
    assert read() == rows(star.build_star(catalog, events_df(spark, others)).tables())
    assert files(spark, f"{root}/songplays/year=2026/month=12") == kept_files
    again = erasure.erase_listeners(spark, root, asked).where("rows_before <> rows_after")
    assert again.count() == 0 and read() == rows(star.build_star(catalog, events_df(spark, others)).tables())
