"""Learned analyses: held-out quality and known answers."""

from pyspark.sql import functions as F

from tests.builders import EVENING, event, events_df, song, songs_df
from tunelake.jobs import models as jobs
from tunelake.jobs.common import feed
from tunelake.plans import models, star


def test_churn_model_beats_chance_on_held_out_listeners(spark, sf001):
    events = feed(spark, sf001, "listen_events")
    feats = models.listener_features(events, star.clean_plays(events))
    _, auc = models.churn_model(feats)
    assert auc > 0.55
    scored = models.churn_risk(feats)
    assert scored.where((F.col("churn_risk") < 0) | (F.col("churn_risk") > 1)).count() == 0
    assert scored.count() == feats.where(~F.col("cancelled")).count()


def test_segments_cover_every_listener_with_plays(spark, sf001):
    events = feed(spark, sf001, "listen_events")
    feats = models.listener_features(events, star.clean_plays(events))
    seg = models.listener_segments(feats, k=3)
    assert seg.count() == feats.where(F.col("plays") > 0).count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}


def test_fuzzy_matching_links_near_names(spark):
    # catalog and plays made up for the test
    titles = ["Blue Rain", "Red Sky", "Green Field", "Cold Moon", "Warm Sun", "Dark Road"]
    cat = songs_df(spark, [
        song(song_id=f"S{i}", title=t, artist_id="A1", artist_name="Band", duration=200.0 + 10 * i)
        for i, t in enumerate(titles)
    ])
    exact = [event(itemInSession=i, ts=EVENING + i, song=t, artist="Band", length=200.0 + 10 * i)
             for i, t in enumerate(titles)]
    near = [
        event(itemInSession=20, ts=EVENING + 100_000, song="Red Sky ", artist="band", length=210.4),
        event(itemInSession=21, ts=EVENING + 100_001, song="COLD MOON", artist="Band", length=230.7),
    ]
    plays = star.clean_plays(events_df(spark, exact + near))
    songs, artists = star.dim_songs(cat), star.dim_artists(cat)
    matched = star.match_plays(plays, star.song_lookup_keys(songs, artists))
    got = {r.song: r.song_id for r in models.fuzzy_song_matches(matched, songs, artists).collect()}
    assert got == {"Red Sky ": "S1", "COLD MOON": "S3"}


def test_each_candidate_is_found_once_and_not_shuffled_again(spark):
    # names made up for the test; they agree by title and length, by artist and length, by both texts, or by all
    names = spark.createDataFrame([("Red Sky", "Band", 210.4)], "song string, artist string, length double")
    catalog = spark.createDataFrame(
        [("S1", "A1", "red sky", "BAND", 211.0), ("S2", "A2", "Red  Sky", "Other", 209.9), ("S3", "A1", "Blue", "Band", 210.0),
         ("S4", "A1", "Red Sky", "Band", 300.0), ("S5", "A1", None, "Band", 210.0), ("S6", "A2", "Red Sky", "Other", 300.0)],
        "song_id string, artist_id string, title string, artist_name string, duration double",
    )
    pairs = models.candidate_pairs(names, catalog)
    assert sorted(r.song_id for r in pairs.collect()) == ["S1", "S2", "S3", "S4", "S5"]
    assert "Aggregate" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_training_reads_finished_features(spark, sf0001):
    plan = jobs._features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Exchange" not in plan
