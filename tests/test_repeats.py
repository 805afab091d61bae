"""Removal of repeats: exact rows, and wide rows stay where they are."""

from pyspark.sql import functions as F

from tests.builders import event, events_df
from tunelake.operators import dedupe, drop_repeats, keep_one
from tunelake.plans import star


def test_one_whole_row_stays_of_every_key(spark):
    rows = [(i % 700 if i % 7 else None, str(i % 3), i) for i in range(1000)] + [(5000 + i, "x", i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, j string, v int")
    got = drop_repeats(df, ["k", "j"])
    assert got.columns == df.columns
    assert sorted(got.collect(), key=str) == sorted(keep_one(df, ["k", "j"]).collect(), key=str)


def test_equal_rows_become_one(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 0.0), (1, -0.0), (None, None)], "a int, b double")
    assert drop_repeats(df, ["a", "b"]).count() == 3


def test_plays_delivered_once_are_not_shuffled(spark, tmp_path):
    events_df(spark, [event(itemInSession=i) for i in range(2000)]).write.parquet(f"{tmp_path}/events")
    plays = star.clean_plays(spark.read.parquet(f"{tmp_path}/events"))
    plan = plays._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti, BuildRight" in plan and plays.count() == 2000


def test_keys_that_share_a_bit_are_no_repeats(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "MAP_BITS", 1 << 10)
    once = spark.range(5000).withColumn("v", F.lit("x"))
    assert dedupe.repeat_map(once, ["id"]).count() == 0
    assert dedupe.repeat_map(once.union(once.limit(1)), ["id"]).count() == 1
    assert drop_repeats(once.union(once.limit(9)), ["id"]).count() == 5000
