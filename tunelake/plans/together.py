"""Songs that are heard in the same sessions, most similar first.

Two songs are as similar as their sets of sessions: those with both, divided by
those with at least one.  The ranking is exact.

Most songs get the songs of each of their sessions as one packed row, and their
pairs are formed, counted and ranked where these rows arrive, so no pair is ever
shuffled.  A song with very many sessions, or with a very long one, would be too much
for one task.  Its pairs are spread over all tasks, but not formed within its
longest session:

* Songs that share two sessions or more also share one that isn't the longest of
  the first song, and are found there.
* Of those that share only the longest one, the songs with the fewest sessions are
  the most similar, so the lightest few of that session are all that can rank.

A very long session is the longest one of nearly all its songs and so costs a few
rows for each.  Only songs that two very long sessions have in common still meet
all others of the shorter one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions import trim_spaces
from tunelake.session import written


# Pairs that one task forms and counts, on average: a few hundred MB.
TASK_PAIRS = 2_000_000


def songs_played_together(
    plays: DataFrame, n: int = 10, long_session: int = 1_000, many_sessions: int = 200_000
) -> DataFrame:
    """The ``n`` songs most often heard in the same sessions, for every song.

    A song is its title and artist as played, without outer spaces and in lower
    case; plays without a session, title or artist don't count.  Songs that share no
    session are not ranked.  The pairs of songs with a session of more than
    ``long_session`` songs, or with more than ``many_sessions``, are spread over all
    tasks; the result is the same.
    """
    heard = plays.select(
        F.col("sessionId").alias("session"),
        F.lower(trim_spaces("song")).alias("song"),
        F.lower(trim_spaces("artist")).alias("artist"),
    )
    heard = written(heard.dropna().distinct(), "heard")
    lengths = heard.groupBy("session").agg(F.count(F.lit(1)).alias("length"))
    songs = heard.join(lengths, "session").groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("sessions"), F.max(F.struct("length", "session")).alias("longest")
    )
    spread = (F.col("longest.length") > long_session) | (F.col("sessions") > many_sessions)
    songs = songs.select("song", "artist", "sessions", "longest.session", spread.alias("spread")).withColumnRenamed("session", "longest")
    songs = written(songs.withColumn("id", F.monotonically_increasing_id()), "songs-heard")
    members = written(heard.join(songs, ["song", "artist"]).select("session", "id", "sessions", "longest", "spread"), "members")
    short = lengths.where(F.col("length") <= long_session)
    ranked = _rank(_packed_pairs(members, short), n).unionByName(_rank(_spread_pairs(members, n), n))
    others = songs.select(F.col("id").alias("other"), F.col("song").alias("other_song"), F.col("artist").alias("other_artist"))
    return ranked.join(songs.select("id", "song", "artist"), "id").join(others, "other").select(
        "song", "artist", F.col("rank").cast("int").alias("rank"), "other_song", "other_artist", "similarity"
    )


def _similarity(both: Column) -> Column:
    return (both / (F.col("sessions") + F.col("other_sessions") - both)).alias("similarity")


def _rank(scored: DataFrame, n: int) -> DataFrame:
    best = Window.partitionBy("id").orderBy(F.col("similarity").desc(), "other")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def _packed_pairs(members: DataFrame, short: DataFrame) -> DataFrame:
    """Similarities of the songs that aren't spread, each song's in one task."""
    heard = members.join(short, "session").groupBy("session").agg(F.collect_list(F.struct("id", "sessions")).alias("heard"))
    sent = members.where(~F.col("spread")).join(heard, "session").select(
        "id", F.col("sessions").cast("int").alias("sessions"),
        F.col("heard.id").alias("others"), F.col("heard.sessions").cast("array<int>").alias("other_sessions"),
    )
    n_pairs = short.agg(F.sum(F.col("length") * F.col("length"))).first()[0] or 0
    pairs = sent.repartition(n_pairs // TASK_PAIRS + 1, "id").select("id", "sessions", F.explode(F.arrays_zip("others", "other_sessions")).alias("o"))
    met = pairs.select("id", "sessions", F.col("o.others").alias("other"), F.col("o.other_sessions").alias("other_sessions"))
    met = met.where(F.col("id") != F.col("other")).groupBy("id", "other").agg(
        F.first("sessions").alias("sessions"), F.first("other_sessions").alias("other_sessions"), F.count(F.lit(1)).alias("both")
    )
    return met.select("id", "other", _similarity(F.col("both")))


def _spread_pairs(members: DataFrame, n: int) -> DataFrame:
    """Similarities of the spread songs, each pair counted by itself."""
    todo = members.where("spread")
    other = members.select("session", F.col("id").alias("other"), F.col("sessions").alias("other_sessions"))
    lightest = Window.partitionBy("session").orderBy("other_sessions", "other")
    light = other.withColumn("place", F.row_number().over(lightest)).where(F.col("place") <= n + 1).drop("place")
    pair = ["id", "sessions", "longest", "other", "other_sessions"]
    shorter = todo.where(F.col("session") != F.col("longest")).join(other, "session").select(*pair, F.lit(1).alias("both"))
    longest = todo.where(F.col("session") == F.col("longest")).join(light, "session").select(*pair, F.lit(0).alias("both"))
    met = shorter.union(longest).where(F.col("id") != F.col("other")).groupBy(*pair).agg(F.sum("both").alias("both"))

    in_longest = members.select(F.col("session").alias("longest"), F.col("id").alias("other"), F.lit(1).alias("there"))
    both = F.col("both") + F.coalesce("there", F.lit(0))
    return met.join(in_longest, ["longest", "other"], "left").select("id", "other", _similarity(both))
