"""Unusual values that single rows can hold, and tables that move."""

from pyspark.sql import functions as F

from tunelake.functions.keys import is_int32_text, user_id_from_text
from tunelake.functions.timeparts import epoch_ms_to_timestamp
from tunelake.operators.graph import connected_components
from tunelake.schemas import RAW_LINES
from tunelake.session import scratch_dir
from tunelake.sources import lake


def _lines(spark, *texts):
    rows = [{"source_file": "made-up.json", "line_no": i, "line": t} for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, RAW_LINES)


def test_id_with_line_end_is_no_id(spark):
    df = spark.createDataFrame([("7\n",), (" 7 ",)], "u string")
    got = df.select(user_id_from_text("u").alias("id"), is_int32_text("u").alias("ok")).collect()
    assert [tuple(r) for r in got] == [(None, False), (7, True)]


def test_time_out_of_range_is_null(spark):
    df = spark.createDataFrame([(9223372036854775807,), (-(1 << 63),), (0,), (None,)], "ts long")
    got = df.select(epoch_ms_to_timestamp("ts").cast("string").alias("t")).collect()
    assert [r.t for r in got] == [None, None, "1970-01-01 00:00:00", None]


def test_registering_another_folder_replaces_the_table(spark):
    for n in (3, 5):
        df = spark.range(n)
        path = scratch_dir(spark, "moved")
        df.write.parquet(path)
        lake.register_tables(spark, "moved_lake", {"t": (path, df.schema, [])})
        assert spark.sql("SELECT count(*) FROM moved_lake.t").first()[0] == n


def test_long_chain_is_one_component(spark):
    """Each group links two neighbours, so the smallest label has 3,000 steps to go."""
    pairs = spark.range(3000).select(F.explode(F.array("id", F.col("id") + 1)).alias("node"), F.col("id").alias("group"))
    got = connected_components(pairs, "node", "group")
    assert got.count() == 3001 and got.where("label != 0").count() == 0
