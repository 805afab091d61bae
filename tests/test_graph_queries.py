"""Identity resolution and song transitions on the real tables against plain Python."""

from pyspark.sql import functions as F

from tunelake.jobs import estimates
from tunelake.jobs.common import feed, plays, songs_and_artists
from tunelake.plans import graphs, star


def test_user_id_resolution_matches_union_find(spark, sf001):
    ev = feed(spark, sf001, "listen_events").select("sessionId", "userId").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first_in_session = {}
    for r in ev:
        uid = (r.userId or "").strip(" ")
        if r.sessionId is None or uid == "":
            continue
        find(uid)
        other = first_in_session.setdefault(r.sessionId, uid)
        a, b = find(other), find(uid)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comps = {}
    for n in list(parent):
        comps.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in comps.values() for n in ms}
    got = {r.user_key: r.identity for r in estimates.user_id_resolution(spark, sf001).collect()}
    assert got == want


def test_song_transitions_match_sorted_sessions(spark, sf001):
    songs, artists = songs_and_artists(spark, sf001)
    matched = star.match_plays(plays(spark, sf001), star.song_lookup_keys(songs, artists))
    rows = matched.where(F.col("sessionId").isNotNull() & F.col("song_id").isNotNull()).select(
        "sessionId", "start_time", "itemInSession", "song_id"
    ).collect()
    by_session = {}
    for r in rows:
        by_session.setdefault(r.sessionId, []).append(r)
    want = {}
    for rs in by_session.values():
        rs.sort(key=lambda r: (r.start_time is not None, r.start_time, r.itemInSession is not None, r.itemInSession))
        for a, b in zip(rs, rs[1:]):
            want[(a.song_id, b.song_id)] = want.get((a.song_id, b.song_id), 0) + 1
    got = {(r.src, r.dst): int(r.weight) for r in graphs.song_transitions(matched).collect()}
    assert sum(got.values()) == sum(want.values())
    assert got == want
