"""Small feeds for tests: a made-up catalog of three tracks and one listener's evening."""

from __future__ import annotations

from tunelake.schemas import LOG_FIELDS, SONG_FIELDS

#: Sunday 2026-11-15, 21:30 UTC.
EVENING = 1_794_778_200_000

BASE_EVENT = {
    "userId": "41",
    "firstName": "Ilse",
    "lastName": "Okafor",
    "gender": "F",
    "location": "Harbour Town, QC",
    "registration": 1.7e12,
    "userAgent": "PocketPlayer/3.2",
    "auth": "Logged In",
    "level": "free",
    "sessionId": 900,
    "itemInSession": 0,
    "ts": EVENING,
    "method": "PUT",
    "status": 200,
    "page": "NextSong",
    "song": "Copper Rain",
    "artist": "The Tin Larks",
    "length": 211.25,
}

BASE_SONG = {
    "num_songs": 1,
    "song_id": "SOCOPPER",
    "title": "Copper Rain",
    "duration": 211.25,
    "year": 1994,
    "artist_id": "ARLARKS",
    "artist_name": "The Tin Larks",
    "artist_location": None,
    "artist_latitude": None,
    "artist_longitude": None,
}


def event(**changes):
    return BASE_EVENT | changes


def song(**changes):
    return BASE_SONG | changes


def _frame(spark, rows, schema):
    return spark.createDataFrame([tuple(row[f] for f in schema.fieldNames()) for row in rows], schema)


def events_df(spark, rows):
    return _frame(spark, rows, LOG_FIELDS)


def songs_df(spark, rows):
    return _frame(spark, rows, SONG_FIELDS)


def sample_songs(spark):
    """Two tracks of one artist, whose home only the second record knows, and one of another."""
    return songs_df(spark, [
        song(),
        song(song_id="SOMOTH", title="  Moth Season ", duration=95.5, year=0,
             artist_location="Port Ellery", artist_latitude=44.25, artist_longitude=-63.5),
        song(song_id="SOQUAY", title="Quay", duration=300.0, year=2011, artist_id="ARVESPER", artist_name="Vesper Nine"),
    ])


def sample_events(spark):
    """Three plays, the last unknown to the catalog and after an upgrade; the
    second is delivered three times.  The rest are no plays of a listener."""
    second = event(itemInSession=1, ts=EVENING + 212_000, song="QUAY", artist="vesper nine", length=300.0)
    return events_df(spark, [
        second,
        event(),
        second,
        event(itemInSession=2, ts=EVENING + 520_000, page="Upgrade", song=None, artist=None, length=None),
        event(itemInSession=3, ts=EVENING + 560_000, level="paid", song="Demo Tape 4", artist="Unsigned"),
        event(itemInSession=4, ts=EVENING + 800_000, userId="   ", auth="Logged Out"),
        second,
    ])
