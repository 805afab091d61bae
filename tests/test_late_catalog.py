"""Songplays that follow a catalog which arrives and changes after the plays."""

import os
import tempfile
import time

import pytest

from tests.builders import EVENING, event, events_df, song
from tunelake.plans import star
from tunelake.schemas import CATALOG_UPDATES, LISTEN_EVENTS
from tunelake.streaming import late_catalog

# deliveries made up for the test
PLAYS = [
    [event(), event(itemInSession=1, ts=EVENING + 1, song="Late Song"), event(itemInSession=2, ts=EVENING + 2, song="Gone")],
    [event(), event(itemInSession=3, ts=EVENING + 3, artist="The Silver Larks"), event(itemInSession=4, ts=None, song=None)],
    [event(itemInSession=5, ts=EVENING + 5, song="Late Song", artist="The Silver Larks")],
]
RECORDS = [
    # right at first, then renamed, and a record that never changes
    [song(update_id=1, delivered_at=10), song(update_id=2, delivered_at=10, song_id="SOGONE", title="Gone"), song(update_id=3, delivered_at=10, song_id=None)],
    # comes after its plays; the artist of all songs is renamed in the same hour as before
    [song(update_id=5, delivered_at=20, song_id="SOLATE", title="Late Song"), song(update_id=6, delivered_at=20, song_id="SOGONE", title="Moved")],
    [
        song(update_id=7 + i, delivered_at=30, song_id=s, title=t, artist_name="The Silver Larks")
        for i, (s, t) in enumerate([("SOCOPPER", "Copper Rain"), ("SOLATE", "Late Song"), ("SOGONE", "Moved")])
    ],
]


def land(spark, rows, schema, folder, i):
    names = schema.fieldNames()
    df = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)
    df.coalesce(1).write.parquet(f"{folder}/part{i}")
    for f in os.listdir(f"{folder}/part{i}"):
        os.utime(f"{folder}/part{i}/{f}", (time.time() - 1000 + i,) * 2)


@pytest.mark.parametrize("order", ["pc pc pc", "ppp ccc", "ccc ppp", "p ccp pc"])
def test_any_order_of_arrival_gives_the_same_table(spark, order):
    base = tempfile.mkdtemp(prefix="tunelake-late-")
    for folder in ("plays", "records"):
        os.makedirs(f"{base}/{folder}")
    source = lambda name, schema: (
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", 1).parquet(f"{base}/{name}")
    )
    done = {"p": 0, "c": 0}
    for wave in order.split():  # each wave is a new start from the checkpoint
        for kind in wave:
            i = done[kind]
            if kind == "p":
                land(spark, [dict(r, source_file=str(i)) for r in PLAYS[i]], LISTEN_EVENTS, f"{base}/plays", i)
            else:
                land(spark, RECORDS[i], CATALOG_UPDATES, f"{base}/records", i)
            done[kind] += 1
        late_catalog.start_songplays_with_catalog(
            source("plays", LISTEN_EVENTS), source("records", CATALOG_UPDATES), f"{base}/lake", f"{base}/ckpt"
        ).awaitTermination()
        heard = [r for b in PLAYS[: done["p"]] for r in b]
        known = [r for b in RECORDS[: done["c"]] for r in b]
        current = late_catalog.current_records(
            spark.createDataFrame([tuple(r[c] for c in CATALOG_UPDATES.fieldNames()) for r in known], CATALOG_UPDATES)
        )
        want = star.fact_songplays(star.clean_plays(events_df(spark, heard)), star.dim_songs(current), star.dim_artists(current))
        got = late_catalog.read_songplays(spark, f"{base}/lake")
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r.song_id for r in got.collect()} == {None, "SOCOPPER", "SOLATE"}
