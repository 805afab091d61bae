"""Learned analyses of the log with Spark ML (distributed, JVM-side).

* ``listener_features`` - one usage profile per listener from all log events.
* ``churn_risk`` - logistic regression of confirmed cancellation on the
  profile, trained and evaluated on disjoint listener splits; every listener
  who has not cancelled is scored.
* ``listener_segments`` - k-means over standardised usage profiles.
* ``fuzzy_song_matches`` - plays that miss the exact catalog keys are linked
  to their most likely song.  Candidates come from several exact blocking
  keys (trimmed text, title with a length bucket, artist with a length
  bucket), never from all pairs; a logistic model learned on the plays that
  do match exactly scores them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions import is_int32_text, user_id_from_text
from tunelake.operators.sequence import sequence_neighbors
from tunelake.plans.star import song_catalog
from tunelake.session import written

PAGE_COUNTS = {
    "thumbs_up": "Like",
    "thumbs_down": "Dislike",
    "ads": "Ad Break",
    "errors": "Error",
    "help": "Help",
    "upgrades": "Submit Upgrade",
    "downgrades": "Submit Downgrade",
    "playlist_adds": "Playlist Add",
    "friends": "Follow",
}
CANCEL_PAGES = ["Cancel", "Cancel Confirm"]


def _share(cond: Column, total: Column) -> Column:
    return F.when(total > 0, F.count_if(cond) / total).otherwise(F.lit(0.0))


def listener_features(events: DataFrame, plays: DataFrame) -> DataFrame:
    """Per identified listener: volume, activity, page mix, paid share,
    time of day and skips.  Cancellation pages are excluded from the
    features and reported as ``cancelled``."""
    e = events.where(is_int32_text("userId")).withColumn("user_id", user_id_from_text("userId"))
    page_aggs = [F.count_if(F.col("page") == p).cast("double").alias(name) for name, p in PAGE_COUNTS.items()]
    ev = e.groupBy("user_id").agg(
        F.count_if(~F.col("page").isin(CANCEL_PAGES) | F.col("page").isNull()).cast("double").alias("events"),
        F.coalesce(F.max(F.col("page") == F.lit("Cancel Confirm")), F.lit(False)).alias("cancelled"),
        ((F.max("ts") - F.min("registration")) / F.lit(86_400_000.0)).alias("tenure_days"),
        *page_aggs,
    )
    p = plays.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "user_id", "sessionId", "start_time", "itemInSession", "level"
    )
    skips = play_skips(p)
    hour = F.hour("start_time")
    n = F.count(F.lit(1))
    pl = skips.groupBy("user_id").agg(
        n.cast("double").alias("plays"),
        F.countDistinct("sessionId").cast("double").alias("sessions"),
        F.countDistinct(F.to_date("start_time")).cast("double").alias("active_days"),
        _share(F.col("level") == "paid", n).alias("paid_share"),
        _share(hour < 6, n).alias("night_share"),
        _share((hour >= 6) & (hour < 12), n).alias("morning_share"),
        _share((hour >= 12) & (hour < 18), n).alias("afternoon_share"),
        _share(F.col("skipped"), n).alias("skip_share"),
    )
    out = ev.join(pl, "user_id", "left").na.fill(0.0)
    return out.withColumn("tenure_days", F.coalesce("tenure_days", F.lit(0.0)))


def play_skips(plays: DataFrame, seconds: int = 30) -> DataFrame:
    """Flag plays followed by another play of the same session within
    ``seconds``: the listener moved on almost at once."""
    order = ["start_time", "itemInSession"]
    with_next = sequence_neighbors(
        plays.where(F.col("sessionId").isNotNull()),
        ["sessionId"],
        order,
        F.date_trunc("hour", "start_time"),
        ["start_time"],
        descending=True,
    )
    gap = F.unix_micros("prev_start_time") - F.unix_micros("start_time")
    flagged = with_next.withColumn("skipped", F.coalesce(gap < F.lit(seconds * 1_000_000), F.lit(False)))
    no_session = plays.where(F.col("sessionId").isNull()).withColumn("skipped", F.lit(False))
    cols = plays.columns + ["skipped"]
    return flagged.select(*cols).unionByName(no_session.select(*cols))


FEATURES = [
    "events", "plays", "sessions", "active_days", "tenure_days", "paid_share", "night_share",
    "morning_share", "afternoon_share", "skip_share", *PAGE_COUNTS,
]


def _split(df: DataFrame, test_share: float = 0.3) -> tuple[DataFrame, DataFrame]:
    bucket = F.abs(F.xxhash64("user_id")) % 1000
    return df.where(bucket >= int(test_share * 1000)), df.where(bucket < int(test_share * 1000))


def churn_model(features: DataFrame):
    """Fit on one split of listeners; return (model, held-out AUC)."""
    data = features.withColumn("label", F.col("cancelled").cast("double"))
    train, test = _split(data)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return model, auc


def churn_risk(features: DataFrame) -> DataFrame:
    """Score every listener who has not confirmed cancellation."""
    model, _ = churn_model(features)
    active = features.where(~F.col("cancelled"))
    scored = model.transform(active)
    return scored.select(
        "user_id",
        vector_to_array("probability")[1].alias("churn_risk"),
        "plays",
        "tenure_days",
    )


def listener_segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster listeners on standardised (log) volume, time-of-day, paid
    share and skip share."""
    prof = features.where(F.col("plays") > 0).select(
        "user_id",
        F.log1p("plays").alias("volume"),
        "night_share",
        "morning_share",
        "afternoon_share",
        "paid_share",
        "skip_share",
        "plays",
    )
    cols = ["volume", "night_share", "morning_share", "afternoon_share", "paid_share", "skip_share"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    out = pipe.fit(prof).transform(prof)
    return out.select(
        "user_id", F.col("segment").cast("int").alias("segment"), F.col("plays").cast("long").alias("plays"),
        "paid_share", "skip_share", "night_share",
    )


def _norm(c: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def _pair_features(df: DataFrame) -> DataFrame:
    title_len = F.greatest(F.length("p_title"), F.length("c_title"), F.lit(1))
    artist_len = F.greatest(F.length("p_artist"), F.length("c_artist"), F.lit(1))
    # a missing catalog title, artist or duration counts as no similarity
    return df.select(
        "*",
        F.coalesce(F.lit(1.0) - F.levenshtein("p_title", "c_title") / title_len, F.lit(0.0)).alias("title_sim"),
        F.coalesce(F.lit(1.0) - F.levenshtein("p_artist", "c_artist") / artist_len, F.lit(0.0)).alias("artist_sim"),
        F.coalesce(F.abs(F.col("p_length") - F.col("c_duration")), F.lit(1e4)).alias("length_gap"),
        F.coalesce((F.col("p_title") == F.col("c_title")).cast("double"), F.lit(0.0)).alias("title_eq"),
        F.coalesce((F.col("p_artist") == F.col("c_artist")).cast("double"), F.lit(0.0)).alias("artist_eq"),
    )


MATCH_FEATURES = ["title_sim", "artist_sim", "length_gap", "title_eq", "artist_eq"]


def candidate_pairs(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidate songs for delivered names (song, artist, length), through three
    exact blocking keys: title and length, artist and length, title and artist.

    Lengths agree when their whole seconds are at most one apart.  Each key only
    gives the pairs that no earlier key has given, so pairs needn't be compared
    with each other.  Further columns of ``names`` are kept.
    """
    p = names.withColumns({
        "p_title": _norm(F.col("song")), "p_artist": _norm(F.col("artist")),
        "p_length": F.col("length"), "p_bucket": F.floor("length"),
    }).drop("song", "artist", "length")
    c = catalog.select(
        "song_id", "artist_id",
        _norm(F.col("title")).alias("c_title"), _norm(F.col("artist_name")).alias("c_artist"),
        F.col("duration").alias("c_duration"), F.floor("duration").alias("c_bucket"),
    )
    near = c.withColumn("near", F.explode(F.array(*[F.col("c_bucket") + shift for shift in (-1, 0, 1)])))
    same_title = F.coalesce(F.col("p_title") == F.col("c_title"), F.lit(False))
    same_length = F.coalesce(F.abs(F.col("p_bucket") - F.col("c_bucket")) <= 1, F.lit(False))
    by_title = p.join(near, (F.col("p_title") == F.col("c_title")) & (F.col("p_bucket") == F.col("near"))).drop("near")
    by_artist = p.join(
        near, (F.col("p_artist") == F.col("c_artist")) & (F.col("p_bucket") == F.col("near")) & ~same_title
    ).drop("near")
    by_text = p.join(c, (F.col("p_title") == F.col("c_title")) & (F.col("p_artist") == F.col("c_artist")) & ~same_length)
    return by_title.unionByName(by_artist).unionByName(by_text).drop("p_bucket", "c_bucket")


def fuzzy_song_matches(matched_plays: DataFrame, songs: DataFrame, artists: DataFrame, threshold: float = 0.5) -> DataFrame:
    """For every delivered (song, artist, length) without an exact match, the
    most likely catalog song when its learned score reaches ``threshold``.

    Training pairs come from names that did match exactly: their matched
    song is a positive, their other candidates are negatives.  Candidates are
    scored where they are joined and never stored.
    """
    catalog = written(song_catalog(songs, artists), "catalog")
    names = matched_plays.where(
        F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull()
    ).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"), F.max("song_id").alias("exact_song_id"))
    names = written(names.withColumn("name", F.monotonically_increasing_id()), "names")
    exact = F.col("exact_song_id").isNotNull()
    label = (F.col("song_id") == F.col("exact_song_id")).cast("double").alias("label")
    known = names.where(exact).select("song", "artist", "length", "exact_song_id")
    train = _pair_features(candidate_pairs(known, catalog)).select(*MATCH_FEATURES, label)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=MATCH_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
    ])
    model = pipe.fit(train)
    todo = names.where(~exact).select("song", "artist", "length", "name")
    scored = model.transform(_pair_features(candidate_pairs(todo, catalog)))
    best = scored.select("name", vector_to_array("probability")[1].alias("score"), "song_id", "artist_id").where(
        F.col("score") >= threshold
    ).groupBy("name").agg(F.max(F.struct("score", "song_id", "artist_id")).alias("b"))
    return names.join(best, "name").select(
        "song", "artist", "length", F.col("b.song_id").alias("song_id"), F.col("b.artist_id").alias("artist_id"),
        F.col("b.score").alias("score"), "plays",
    )


__all__ = ["listener_features", "churn_model", "churn_risk", "listener_segments", "fuzzy_song_matches"]
