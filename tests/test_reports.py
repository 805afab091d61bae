"""Report semantics on small built feeds (values made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import event, events_df, song, songs_df
from tunelake.plans import reports, star

DEC_2026 = int(dt.datetime(2026, 12, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)


def build(spark, songs, events):
    s = songs_df(spark, songs)
    sd, ad = star.dim_songs(s), star.dim_artists(s)
    plays = star.clean_plays(events_df(spark, events))
    return sd, ad, plays, star.fact_songplays(plays, sd, ad)


def test_top_songs_merge_titles_and_keep_fewer_than_ten(spark):
    songs = [
        song(song_id="S1", title="Same", duration=100.0, year=1987),
        song(song_id="S2", title="Same", duration=200.0, year=None),
        song(song_id="S3", title="Other", duration=300.0, year=2001),
    ]
    events = [
        event(itemInSession=0, ts=DEC_2026, song="Same", length=100.0),
        event(itemInSession=1, ts=DEC_2026 + 1, song="same", length=200.0),
        event(itemInSession=2, ts=DEC_2026 + 2, song="Other", length=300.0),
        event(itemInSession=3, ts=DEC_2026 + 3, song="Missing", length=1.0),
    ]
    sd, ad, plays, fact = build(spark, songs, events)
    top = [(r.title, r.plays) for r in reports.top_songs_month(fact, sd, 2026, 12).collect()]
    assert top == [("Same", 2), ("Other", 1)]
    each = reports.top_songs_each_month(fact, sd).collect()
    assert [(r.year, r.month, r.title, r.rank) for r in each] == [(2026, 12, "Same", 1), (2026, 12, "Other", 2)]
    decades = {r.decade: r.plays for r in reports.plays_by_release_decade(fact, sd).collect()}
    assert decades == {1980: 1, None: 1, 2000: 1}
    cover = reports.catalog_coverage_by_artist(sd, fact).first()
    assert (cover.catalog_songs, cover.played_songs) == (3, 3)
    miss = reports.unmatched_plays_top(star.match_plays(plays, star.song_lookup_keys(sd, ad))).collect()
    assert [(r.song, r.plays, r.listeners) for r in miss] == [("Missing", 1, 1)]
    rate = reports.match_rate(fact).first()
    assert (rate.matched, rate.total, rate.rate) == (3, 4, 0.75)


def test_match_rate_of_empty_fact_is_null(spark):
    sd, ad, plays, fact = build(spark, [song()], [event(page="Home")])
    r = reports.match_rate(fact).first()
    assert (r.matched, r.total, r.rate) == (0, 0, None)


def test_sessions_and_cohorts(spark):
    jan = int(dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)
    events = [
        event(ts=DEC_2026, sessionId=1), event(ts=DEC_2026 + 90_000, sessionId=1, itemInSession=1),
        event(ts=jan, sessionId=2, itemInSession=0), event(ts=jan, sessionId=3, userId="6"),
    ]
    _, _, plays, _ = build(spark, [song()], events)
    s = {r.session_id: (r.user_id, r.plays, r.length_s) for r in reports.session_summary(plays).collect()}
    assert s == {1: (41, 2, 90.0), 2: (41, 1, 0.0), 3: (6, 1, 0.0)}
    coh = sorted(tuple(r) for r in reports.retention_cohorts(plays).collect())
    assert coh == [(2026, 12, 2026, 12, 1), (2026, 12, 2027, 1, 1), (2027, 1, 2027, 1, 1)]
    assert plays.where(F.col("user_id") == 6).count() == 1


def test_plays_by_place_client_and_level(spark):
    events = [
        event(), event(), event(itemInSession=1, userId="6", location=None),
        event(itemInSession=2, userAgent="Other/1", level="paid", ts=DEC_2026),
    ]
    _, artists, plays, fact = build(spark, [song()], events)
    rows = lambda df: {tuple(r) for r in df.collect()}
    assert rows(reports.plays_by_location(plays)) == {("Harbour Town, QC", 2, 1), (None, 1, 1)}
    assert rows(reports.plays_by_user_agent(plays)) == {("PocketPlayer/3.2", 2, 2), ("Other/1", 1, 1)}
    assert rows(reports.plays_by_level(fact)) == {("free", 2), ("paid", 1)}
    assert rows(reports.plays_by_level_month(fact)) == {(2026, 11, "free", 2), (2026, 12, "paid", 1)}
    assert rows(reports.match_rate_by_month(fact)) == {(2026, 11, 2, 2, 1.0), (2026, 12, 1, 1, 1.0)}
    assert rows(reports.artist_listeners(fact)) == {("ARLARKS", 2, 3)}
    assert rows(reports.top_artists_month(fact, artists, 2026, 11)) == {("ARLARKS", "The Tin Larks", 2)}
