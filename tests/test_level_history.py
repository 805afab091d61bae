"""Level intervals and conversions against a sorted pandas walk."""

from tunelake.jobs import reports
from tunelake.jobs.common import plays


def brute_intervals(pdf):
    pdf = pdf.dropna(subset=["user_id", "start_time", "level"]).sort_values(
        ["user_id", "start_time", "sessionId", "itemInSession"], na_position="first"
    )
    out = []
    for uid, g in pdf.groupby("user_id", sort=False):
        cur = None
        for row in g.itertuples():
            if cur is None or row.level != cur[1]:
                if cur:
                    out.append(cur)
                cur = [int(uid), row.level, row.start_time, 0]
            cur[3] += 1
        out.append(cur)
    result = []
    for i, (uid, level, start, n) in enumerate(out):
        nxt = out[i + 1] if i + 1 < len(out) and out[i + 1][0] == uid else None
        result.append((uid, level, start, nxt[2] if nxt else None, n, nxt[1] if nxt else None))
    return result


def test_level_history_matches_pandas(spark, sf001):
    pdf = plays(spark, sf001).select("user_id", "start_time", "sessionId", "itemInSession", "level").toPandas()
    want = brute_intervals(pdf)
    got = reports.user_level_history(spark, sf001).collect()

    def norm(t):
        return (t[0], t[1], str(t[2]), str(t[3]) if t[3] is not None else None, t[4])

    assert sorted(norm(tuple(r)) for r in got) == sorted(norm(w[:5]) for w in want)
    ups = {}
    for uid, level, start, nxt_start, n, nxt_level in want:
        if nxt_start is not None and (level, nxt_level) in (("free", "paid"), ("paid", "free")):
            key = (nxt_start.year, nxt_start.month)
            u, d = ups.get(key, (0, 0))
            ups[key] = (u + (nxt_level == "paid"), d + (nxt_level == "free"))
    conv = {(r.year, r.month): (r.upgrades, r.downgrades) for r in reports.paid_conversion_by_month(spark, sf001).collect()}
    assert conv == ups
