"""Publishing jobs: the whole lake build, writes, catalog and incremental loads.

Each job writes below a fresh folder inside the session's shared checkpoint
directory (``spark.checkpoint.dir``) and returns what it reads back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake import schemas
from tunelake.jobs.common import feed
from tunelake.plans import daily_load, incremental, lake_job, star, versions
from tunelake.session import scratch_dir, use_utc
from tunelake.sources import json_lines, lake

DEFAULT_CUT = "log_data/2026/12/"


def lake_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Raw song and log lines to a checked, published star schema; returns the gate report."""
    use_utc(spark)
    out = out or scratch_dir(spark, "lake")
    run = lake_job.publish_lake(spark, feed(spark, data_dir, "song_lines"), feed(spark, data_dir, "log_lines"), out)
    return lake_job.report_frame(spark, run)


def lake_build_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The same job over the typed feeds; returns the gate report."""
    use_utc(spark)
    out = out or scratch_dir(spark, "lake")
    run = lake_job.publish_records(
        spark, feed(spark, data_dir, "song_records"), feed(spark, data_dir, "listen_events"), out
    )
    return lake_job.report_frame(spark, run)


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-quality report of the five tables; nothing is written.

    One action: the five checks are a single plan whose scans are
    column-pruned per branch, which is cheaper than caching the shared
    inputs (the full build, with six actions, writes them first).
    """
    s = star.build_star(feed(spark, data_dir, "song_records"), feed(spark, data_dir, "listen_events"))
    return lake_job.check_star(s)


def _publish_unchecked(spark: SparkSession, data_dir: str, out: str) -> None:
    s = star.build_star(feed(spark, data_dir, "song_records"), feed(spark, data_dir, "listen_events"), staged=True, by_month=True)
    lake_job.write_star(s, out, by_month=True)


def curated_write_partitioned(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the five tables in the lake layout, read them back, count rows per partition."""
    use_utc(spark)
    out = out or scratch_dir(spark, "lake")
    _publish_unchecked(spark, data_dir, out)
    return lake_job.read_back_counts(spark, out)


def catalog_register(spark: SparkSession, data_dir: str, database: str = "tunelake") -> DataFrame:
    """Publish the tables, register them as SQL tables, count partitions and rows by SQL."""
    use_utc(spark)
    out = scratch_dir(spark, "lake")
    _publish_unchecked(spark, data_dir, out)
    folders = {
        name: (f"{out}/{name}", schema, parts) for name, (schema, _, parts) in schemas.LAKE_TABLES.items()
    }
    lake.register_tables(spark, database, folders)
    rows = []
    for name, (_, _, parts) in schemas.LAKE_TABLES.items():
        fq = f"`{database}`.`{name}`"
        n_parts = spark.sql(f"SHOW PARTITIONS {fq}").count() if parts else 0
        n_rows = spark.sql(f"SELECT count(*) AS n FROM {fq}").first()["n"]
        rows.append((name, n_parts, n_rows))
    return spark.createDataFrame(rows, "table string, partitions bigint, rows bigint")


def read_songplays_month(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 12) -> DataFrame:
    """One month of the published songplays, reading only that partition."""
    use_utc(spark)
    out = scratch_dir(spark, "lake")
    _write_fact(f"{out}/songplays", *_plays_songs_artists(spark, data_dir))
    return read_month(spark, f"{out}/songplays", year, month)


def read_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    df = lake.read_partition(spark, path, schemas.SONGPLAYS, year=year, month=month)
    return df.select(*schemas.SONGPLAYS.fieldNames())


def _plays_songs_artists(spark: SparkSession, data_dir: str, events: DataFrame | None = None):
    records = feed(spark, data_dir, "song_records")
    events = events if events is not None else feed(spark, data_dir, "listen_events")
    return star.clean_plays(events, star.FACT_FIELDS), star.dim_songs(records), star.dim_artists(records)


def _write_fact(path: str, plays: DataFrame, songs: DataFrame, artists: DataFrame) -> None:
    """Write songplays, replacing the months that ``plays`` has."""
    fact = star.fact_songplays(plays, songs, artists, by_month=True)
    lake.write_partitioned(fact, path, ["year", "month"], dealt=True)


def _partition_rows(spark: SparkSession, path: str) -> DataFrame:
    df = lake.read_table(spark, path, schemas.SONGPLAYS)
    return df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def month_partition_overwrite(spark: SparkSession, data_dir: str, file_month: str = "2026/12") -> DataFrame:
    """Write the full fact, then re-run one month of log files over it,
    replacing only the partitions the re-run produces."""
    use_utc(spark)
    path = scratch_dir(spark, "songplays")
    events = feed(spark, data_dir, "listen_events")
    _write_fact(path, *_plays_songs_artists(spark, data_dir, events))
    month_events = events.where(F.col("source_file").startswith(f"log_data/{file_month}/"))
    _write_fact(path, *_plays_songs_artists(spark, data_dir, month_events))
    return _partition_rows(spark, path)


def users_upsert(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Build users from files before ``cut``, then merge the later files into it."""
    use_utc(spark)
    base = scratch_dir(spark, "users")
    events = feed(spark, data_dir, "listen_events")
    first = star.clean_plays(events.where(F.col("source_file") < F.lit(cut)))
    lake.write_compact(incremental.users_state(first), f"{base}/v1")
    stored = spark.read.parquet(f"{base}/v1")
    batch = star.clean_plays(events.where(F.col("source_file") >= F.lit(cut)))
    lake.write_compact(incremental.upsert_users(stored, batch), f"{base}/v2")
    return spark.read.parquet(f"{base}/v2").select(*incremental.USER_COLUMNS)


def songplays_append_dedup(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Load the fact from files before ``cut``, then append only unseen plays of the rest."""
    use_utc(spark)
    base = scratch_dir(spark, "songplays")
    table, keys = f"{base}/songplays", f"{base}/_loaded_keys"
    events = feed(spark, data_dir, "listen_events")
    _, songs, artists = _plays_songs_artists(spark, data_dir)
    file = F.col("source_file")
    for load, files in {"first": file < F.lit(cut), "second": file >= F.lit(cut)}.items():
        batch = star.clean_plays(events.where(files), star.FACT_FIELDS)
        incremental.append_new_plays(spark, table, keys, batch, songs, artists, load)
    return _partition_rows(spark, table)


def late_data_backfill(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Load the fact from files before ``cut``; rebuild only the months the rest touches."""
    use_utc(spark)
    table = scratch_dir(spark, "songplays")
    events = feed(spark, data_dir, "listen_events")
    _, songs, artists = _plays_songs_artists(spark, data_dir, events)
    first = star.clean_plays(events.where(F.col("source_file") < F.lit(cut)), star.FACT_FIELDS)
    _write_fact(table, first, songs, artists)
    batch = star.clean_plays(events.where(F.col("source_file") >= F.lit(cut)), [])
    months = incremental.touched_months(batch)
    all_plays = star.clean_plays(events.where(incremental.sent_in(months)), star.FACT_FIELDS)
    incremental.backfill_touched_months(table, all_plays, songs, artists, months)
    counts = _partition_rows(spark, table)
    touched = spark.createDataFrame(months, "year int, month int").withColumn("rewritten", F.lit(True))
    cond = counts["year"].eqNullSafe(touched["year"]) & counts["month"].eqNullSafe(touched["month"])
    return counts.join(F.broadcast(touched), cond, "left").select(
        counts["year"], counts["month"], "rows", F.coalesce("rewritten", F.lit(False)).alias("rewritten")
    )


def lake_daily_load(spark: SparkSession, data_dir: str, day: str = "2026-12-15", out: str | None = None) -> DataFrame:
    """Publish everything delivered before ``day``, then load that day's files;
    returns the rows of each table before and after."""
    use_utc(spark)
    out = out or scratch_dir(spark, "lake")
    songs, logs = feed(spark, data_dir, "song_lines"), feed(spark, data_dir, "log_lines")
    first = f"log_data/{day[:4]}/{day[5:7]}/{day}"
    daily_load.load_day(spark, songs, logs.where(F.col("source_file") < first), out, "history")
    before = daily_load.table_rows(spark, out)
    run = daily_load.load_day(spark, songs, logs.where(F.col("source_file").startswith(first)), out, day)
    after = daily_load.table_rows(spark, out)
    rows = [(name, before[name], after[name], run.matched if name == "songplays" else None) for name in after]
    return spark.createDataFrame(rows, "table string, rows_before bigint, rows_after bigint, matched bigint")


def lake_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every log line and event, file by file."""
    use_utc(spark)
    return daily_load.file_log(feed(spark, data_dir, "song_lines"), feed(spark, data_dir, "log_lines"))


def lake_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the lake once for every month of deliveries, each a version of its
    own, then read all versions back and count the rows of their tables."""
    use_utc(spark)
    out = out or scratch_dir(spark, "lake")
    events = feed(spark, data_dir, "listen_events")
    delivered = F.substring("source_file", 1, len("log_data/2026/10"))
    months = sorted(r["month"] for r in events.select(delivered.alias("month")).distinct().collect())
    catalog = feed(spark, data_dir, "song_records")
    for month in months:
        versions.publish_delivery(
            spark, out, month, events.where(delivered <= month), events.where(delivered == month), catalog
        )
        catalog = None
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(month).alias("version"), F.lit(table).alias("table"), "rows")
        for month in months
        for table, df in versions.read_lake(spark, out, month).items()
    ]
    return reduce(DataFrame.unionByName, counts)


def quarantine_log_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write malformed raw log lines to the quarantine and read them back."""
    use_utc(spark)
    out = out or scratch_dir(spark, "lake")
    bad = json_lines.malformed_log_lines(feed(spark, data_dir, "log_lines"))
    n = lake_job.quarantine_lines(bad, out)
    if not n:
        return bad
    back = spark.read.option("lineSep", "\n").text(f"{out}/{lake_job.QUARANTINE}")
    return back.select(F.col("value").alias("line"))


def compact_dimensions(spark: SparkSession, data_dir: str, files: int = 1) -> DataFrame:
    """Replace the unpartitioned dimensions (artists, users) with at most
    ``files`` files each; returns files written and rows read back."""
    use_utc(spark)
    out = scratch_dir(spark, "dims")
    records = feed(spark, data_dir, "song_records")
    plays = star.clean_plays(feed(spark, data_dir, "listen_events"))
    tables = {"artists": (star.dim_artists(records), schemas.ARTISTS), "users": (star.dim_users(plays), schemas.USERS)}
    rows = []
    for name, (df, schema) in tables.items():
        lake.write_compact(df, f"{out}/{name}", files=files)
        back = lake.read_table(spark, f"{out}/{name}", schema)
        n_files = back.select(F.input_file_name().alias("f")).distinct().count()
        rows.append((name, n_files, back.count()))
    return spark.createDataFrame(rows, "table string, files bigint, rows bigint")
