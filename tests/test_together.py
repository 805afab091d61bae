"""Songs heard in the same sessions, against all pairs compared one by one."""

import random
from collections import defaultdict

from tunelake.plans.together import songs_played_together


def expected(plays):
    sessions = defaultdict(set)
    for session, song, artist in plays:
        if None not in (session, song, artist):
            sessions[song.strip(" ").lower(), artist.strip(" ").lower()].add(session)
    likeness = {
        a: {b: len(x & y) / len(x | y) for b, y in sessions.items() if b != a and x & y} for a, x in sessions.items()
    }
    return likeness


def check(spark, plays, n, **limits):
    got = defaultdict(dict)
    rows = songs_played_together(spark.createDataFrame(plays, "sessionId bigint, song string, artist string"), n, **limits).collect()
    for r in rows:
        got[r.song, r.artist][r.rank] = ((r.other_song, r.other_artist), r.similarity)
    want = {a: others for a, others in expected(plays).items() if others}
    assert set(got) == set(want)
    for song, others in want.items():
        ranks = got[song]
        assert [ranks[i + 1][1] for i in range(len(ranks))] == sorted(others.values(), reverse=True)[:n]
        assert len({o for o, _ in ranks.values()}) == len(ranks) and all(others[o] == s for o, s in ranks.values())


def test_equals_all_pairs_compared(spark):
    # made up for the test: a song in every session, two long sessions, odd spelling, missing values
    rng = random.Random(5)
    plays = [(s, f"t{int(rng.paretovariate(0.6)) % 90}", f"a{rng.randrange(2)}") for s in range(60) for _ in range(rng.randrange(1, 12))]
    plays += [(s, "Hit", "A") for s in range(60)] + [(100, f"t{i}", "a0") for i in range(150)] + [(101, f"t{i}", "a0") for i in range(60, 140)]
    plays += [(1, " hit ", "a"), (1, "É", "a"), (2, "é ", "A"), (None, "x", "y"), (3, None, "y"), (3, "x", None), (500, "alone", "z")]
    for limits in ({}, {"long_session": 100}, {"many_sessions": 20}, {"long_session": 0}):
        check(spark, plays, 10, **limits)


def test_no_plays(spark):
    check(spark, [(None, None, None)], 10)
