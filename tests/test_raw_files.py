"""Raw JSON files on disk through the whole job, and catalog re-registration."""

import json
import os
import tempfile
from pyspark.sql import types as T

from tests.builders import BASE_EVENT, BASE_SONG
from tunelake import schemas
from tunelake.sources import lake


def write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_reregistration_picks_up_partitions_and_schema(spark):
    root = tempfile.mkdtemp(prefix="tunelake-cat-")
    path = f"{root}/songs"
    df = spark.createDataFrame([("S1", "t", "A", 2001, 1.0)], schemas.SONGS)
    lake.write_partitioned(df, path, ["year"])
    folders = {"songs": (path, schemas.SONGS, ["year"]), "users": (f"{root}/users", schemas.USERS, [])}
    status = lake.register_tables(spark, "tunelake_cat_test", folders)
    assert [s["state"] for s in status] == ["registered", "missing"]
    assert spark.sql("SHOW PARTITIONS tunelake_cat_test.songs").count() == 1
    lake.write_partitioned(spark.createDataFrame([("S2", "u", "A", 2002, 2.0)], schemas.SONGS), path, ["year"])
    lake.register_tables(spark, "tunelake_cat_test", folders)
    assert spark.sql("SELECT count(*) AS n FROM tunelake_cat_test.songs").first().n == 2
    wider = T.StructType(list(schemas.SONGS.fields) + [T.StructField("genre", T.StringType())])
    lake.register_tables(spark, "tunelake_cat_test", {"songs": (path, wider, ["year"])})
    assert "genre" in spark.table("tunelake_cat_test.songs").columns


def test_command_line_publishes(spark):
    from tunelake.__main__ import main

    root = tempfile.mkdtemp(prefix="tunelake-cli-")
    # feeds made up for the test
    song = BASE_SONG | {"year": 2001}
    write_lines(f"{root}/raw/song_data/A/TR1.json", [json.dumps(song)])
    write_lines(f"{root}/raw/log_data/2026/11/2026-11-15-events-00.json", [json.dumps(dict(BASE_EVENT))])
    assert main(["--input", f"{root}/raw", "--output", f"{root}/lake"]) == 0
    assert lake.read_table(spark, f"{root}/lake/songplays", schemas.SONGPLAYS).count() == 1
