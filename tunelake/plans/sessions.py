"""How listening sessions lie in time: idle gaps within one, and several at once.

Both reports look at one hour at a time and join the hours through small
summaries or sums, so the plays of a very active listener or of a session that
never ends are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_S = 86_400
BEFORE = (Window.unboundedPreceding, -1)


def _hour(ms: Column) -> Column:
    return F.floor(ms / HOUR_MS)


def session_gaps(plays: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Sessions that lay idle for longer than ``idle_seconds`` between two plays.

    A gap runs from the latest end of any earlier play to the next start.  A
    length that is missing, negative or above a day counts as 0.
    """
    start = F.unix_millis("start_time")
    seconds = F.when(F.col("length").between(0, DAY_S), F.floor("length")).otherwise(0)
    p = plays.where(F.col("sessionId").isNotNull() & F.col("start_time").isNotNull()).select(
        F.col("sessionId").alias("session_id"),
        start.alias("start"),
        (start + seconds * 1000).alias("end"),
        _hour(start).alias("hour"),
    )
    hours = p.groupBy("session_id", "hour").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("session_id").orderBy("hour").rowsBetween(*BEFORE)
    hours = hours.select("session_id", "hour", F.max("end").over(earlier).alias("hours_before"))
    same_hour = Window.partitionBy("session_id", "hour").orderBy("start", "end").rowsBetween(*BEFORE)
    placed = p.withColumn("same_hour", F.max("end").over(same_hour)).join(hours, ["session_id", "hour"])
    placed = placed.withColumn("idle_from", F.greatest("same_hour", "hours_before"))
    idle = F.col("start") - F.col("idle_from")
    is_long = idle > idle_seconds * 1000
    found = placed.groupBy("session_id").agg(
        F.count("*").alias("plays"),
        F.count_if(is_long).alias("long_gaps"),
        # the longest, and of equal ones the earliest
        F.max(F.when(is_long, F.struct(idle.alias("ms"), (-F.col("idle_from")).alias("from")))).alias("longest"),
    )
    return found.where("long_gaps > 0").select(
        "session_id",
        "plays",
        "long_gaps",
        (F.col("longest.ms") / 1000).alias("longest_gap_s"),
        F.timestamp_millis(-F.col("longest.from")).alias("gap_start"),
    )


def simultaneous_sessions(plays: DataFrame) -> DataFrame:
    """Listeners with two or more sessions playing at the same moment.

    ``most_sessions`` is the greatest number at once, ``shared_s`` how long two
    or more played.  Plays without a length of 1 second to a day are left out.
    """
    start = F.unix_millis("start_time")
    p = plays.where(
        F.col("user_id").isNotNull()
        & F.col("sessionId").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("length").between(1, DAY_S)
    ).select("user_id", "sessionId", start.alias("start"), (start + F.floor("length") * 1000).alias("end"))
    hours = F.sequence(_hour(F.col("start")), _hour(F.col("end") - 1))
    pieces = p.select("*", F.explode(hours).alias("hour")).select(
        "user_id",
        "sessionId",
        "hour",
        F.greatest("start", F.col("hour") * HOUR_MS).alias("start"),
        F.least("end", (F.col("hour") + 1) * HOUR_MS).alias("end"),
    )
    # of overlapping plays of one session, only what each adds
    own = Window.partitionBy("user_id", "hour", "sessionId").orderBy("start", "end").rowsBetween(*BEFORE)
    added = pieces.withColumn("start", F.greatest("start", F.max("end").over(own))).where("start < end")
    edges = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")),
    )
    steps = added.select("user_id", "hour", F.inline(edges)).groupBy("user_id", "hour", "at").agg(F.sum("step").alias("step"))
    in_time = Window.partitionBy("user_id", "hour").orderBy("at")
    playing = steps.select(
        "user_id", F.sum("step").over(in_time).alias("sessions"), (F.lead("at").over(in_time) - F.col("at")).alias("ms")
    )
    found = playing.groupBy("user_id").agg(
        F.max("sessions").alias("most_sessions"), (F.sum(F.when(F.col("sessions") > 1, F.col("ms"))) / 1000).alias("shared_s")
    )
    return found.where("most_sessions > 1")
