"""Session reports against a plain second-by-second count over made-up plays."""

import random
from collections import defaultdict

from tests.builders import EVENING, event, events_df
from tunelake.plans import sessions, star


def made_up_plays(seed: int) -> list[dict]:
    """Plays of three listeners in a few sessions, over about six hours."""
    rnd = random.Random(seed)
    lengths = [0.0, 0.9, 1.0, 200.7, 1500.0, 5000.0, 90_000.0, -3.0, float("nan"), None]
    rows = [
        event(
            userId=rnd.choice(["1", " 1", "2", "x"]), sessionId=rnd.choice([1, 2, 3, None]), itemInSession=i,
            ts=EVENING + 1000 * rnd.randrange(0, 20_000, 50), length=rnd.choice(lengths),
        )
        for i in range(60)
    ]
    return rows + [event(sessionId=9, itemInSession=99, ts=None)] + rows[:5]


def play_list(spark, rows):
    plays = star.clean_plays(events_df(spark, rows))
    return plays, [r for r in plays.collect() if r.ts is not None and r.sessionId is not None]


def test_gaps_of_sessions(spark):
    for seed in range(3):
        plays, rows = play_list(spark, made_up_plays(seed))
        want = {}
        for s in {r.sessionId for r in rows}:
            end, gaps = None, []
            own = sorted((r for r in rows if r.sessionId == s), key=lambda r: r.ts)
            for r in own:
                if end is not None and r.ts - end > 600_000:
                    gaps.append(((r.ts - end) / 1000, -end))
                length = int(r.length) if r.length is not None and 0 <= r.length <= 86_400 else 0
                end = max(end or 0, r.ts + 1000 * length)
            if gaps:
                want[s] = (len(own), len(gaps), max(gaps)[0], -max(gaps)[1])
        got = sessions.session_gaps(plays, 600).selectExpr("*", "unix_millis(gap_start) AS ms").collect()
        assert {r.session_id: (r.plays, r.long_gaps, r.longest_gap_s, r.ms) for r in got} == want


def test_sessions_that_only_touch_do_not_overlap(spark):
    rows = [event(sessionId=1, length=60.0), event(sessionId=2, length=60.0, ts=EVENING + 60_000)]
    plays, _ = play_list(spark, rows)
    assert sessions.simultaneous_sessions(plays).count() == 0


def test_sessions_at_the_same_time(spark):
    for seed in range(3):
        plays, rows = play_list(spark, made_up_plays(seed))
        playing = defaultdict(set)
        for r in rows:
            if r.user_id is not None and r.length is not None and 1 <= r.length <= 86_400:
                for second in range(int(r.length)):
                    playing[r.user_id, r.ts // 1000 + second].add(r.sessionId)
        want = {}
        for (user, _), found in playing.items():
            most, shared = want.get(user, (0, 0))
            want[user] = (max(most, len(found)), shared + (len(found) > 1))
        want = {u: x for u, x in want.items() if x[0] > 1}
        got = sessions.simultaneous_sessions(plays).collect()
        assert {r.user_id: (r.most_sessions, r.shared_s) for r in got} == want and want
