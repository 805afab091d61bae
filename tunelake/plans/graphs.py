"""Graph analyses of the log: listener identity resolution and song transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions import trim_spaces
from tunelake.operators.graph import connected_components, pagerank
from tunelake.operators.sequence import sequence_neighbors


def user_id_resolution(events: DataFrame) -> DataFrame:
    """Link trimmed listener ids that occur in the same session, transitively;
    each id's identity is the smallest id (byte order) of its component."""
    uid = trim_spaces("userId")
    pairs = events.where(
        F.col("sessionId").isNotNull() & (F.coalesce(uid, F.lit("")) != "")
    ).select(F.col("sessionId").alias("session"), uid.alias("user_key"))
    labels = connected_components(pairs, "user_key", "session")
    return labels.select("user_key", F.col("label").alias("identity"))


def song_transitions(matched_plays: DataFrame) -> DataFrame:
    """Weighted edges between consecutive matched songs within a session,
    ordered by start_time then itemInSession."""
    p = matched_plays.where(F.col("sessionId").isNotNull() & F.col("song_id").isNotNull()).select(
        "sessionId", "start_time", "itemInSession", "song_id"
    )
    order = ["start_time", "itemInSession"]
    seq = sequence_neighbors(p, ["sessionId"], order, F.date_trunc("hour", "start_time"), ["song_id"])
    return (
        seq.where(F.col("prev_song_id").isNotNull())
        .groupBy(F.col("prev_song_id").alias("src"), F.col("song_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def song_transition_rank(matched_plays: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of songs over the session transition graph."""
    nodes = (
        matched_plays.where(F.col("sessionId").isNotNull() & F.col("song_id").isNotNull())
        .select(F.col("song_id").alias("node"))
        .distinct()
    )
    ranks = pagerank(song_transitions(matched_plays), nodes, damping=damping)
    return ranks.select(F.col("node").alias("song_id"), "rank")
