"""The whole lake job: parse, quarantine, build, check, publish.

``publish_lake`` is the batch job a scheduler runs over the full raw history:

1. raw log lines are classified once; malformed lines are written (text
   unchanged) to ``<out>/_quarantine/log_data``, replacing earlier content;
2. the five star-schema tables are built from the parsed feeds;
3. every table is key-checked in one grouped pass each;
4. only if all five pass are they written - songs by year, time and
   songplays by year and month, artists and users unpartitioned - with
   dynamic overwrite, so a re-run replaces exactly the partitions it produces.

The gate report is returned either way.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.quality import REPORT_COLUMNS, gate_report
from tunelake.plans.star import Star, build_star
from tunelake.schemas import LAKE_TABLES
from tunelake.session import written
from tunelake.sources import json_lines, lake

log = logging.getLogger(__name__)

QUARANTINE = "_quarantine/log_data"


@dataclass
class LakeRun:
    report: list = field(default_factory=list)
    malformed: int = 0
    plays: int = 0
    matched: int = 0
    written: bool = False

    @property
    def passed(self) -> bool:
        return bool(self.report) and all(r["status"] == "PASS" for r in self.report)


def quarantine_lines(malformed: DataFrame, out: str) -> int:
    """Write malformed line text under ``out``/_quarantine/log_data when
    there is any, replacing what was there; return how many there were."""
    n = malformed.count()
    if n:
        malformed.select("line").write.mode("overwrite").option("lineSep", "\n").text(
            f"{out.rstrip('/')}/{QUARANTINE}"
        )
    return n


def check_star(star: Star) -> DataFrame:
    """The five-row key report of a built star schema."""
    return gate_report({name: (df, LAKE_TABLES[name][1]) for name, df in star.tables().items()})


def write_star(star: Star, out: str, by_month: bool = False) -> None:
    """Publish the five tables in the lake layout; ``by_month`` as in ``build_star``."""
    for name, df in star.tables().items():
        _, _, parts = LAKE_TABLES[name]
        path = f"{out.rstrip('/')}/{name}"
        if parts:
            lake.write_partitioned(df, path, parts, dealt=by_month and name == "songplays")
        else:
            lake.write_compact(df, path)


def publish_star(star: Star, out: str, gate: bool = True) -> LakeRun:
    """Check, then write all five tables only if every check passes."""
    run = LakeRun()
    run.report = [r.asDict() for r in check_star(star).collect()]
    for r in run.report:
        log.info("  %-10s %9d rows  dup=%d null=%d  [%s]", r["table"], r["rows"], r["duplicate_keys"], r["null_keys"], r["status"])
    counts = star.songplays.agg(F.count("*").alias("plays"), F.count("song_id").alias("matched")).first()
    run.plays, run.matched = counts["plays"], counts["matched"]
    if run.passed or not gate:
        write_star(star, out)
        run.written = True
    return run


def publish_lake(
    spark: SparkSession, song_lines: DataFrame, log_lines: DataFrame, out: str
) -> LakeRun:
    """The job from raw line tables (source_file, line_no, line)."""
    text = F.when(F.col("kind") == "malformed", F.col("line")).alias("line")
    classified = json_lines.classify_log_lines(log_lines).select("kind", "events", text)
    classified = written(classified, "log-lines")
    n_bad = quarantine_lines(classified.where(F.col("kind") == "malformed").select("line"), out)
    events = classified.where(F.col("kind") == "parsed").select(F.explode("events").alias("e")).select("e.*")
    run = publish_records(spark, json_lines.parse_song_lines(song_lines), events, out)
    run.malformed = n_bad
    return run


def publish_records(spark: SparkSession, songs_raw: DataFrame, events: DataFrame, out: str) -> LakeRun:
    """The job from already parsed feeds."""
    star = build_star(songs_raw, events, staged=True)
    # the checks, the counts and the publishing all read the fact
    return publish_star(replace(star, songplays=written(star.songplays, "songplays")), out)


def report_frame(spark: SparkSession, run: LakeRun) -> DataFrame:
    """The gate report as a DataFrame (five metric rows)."""
    schema = "table string, rows bigint, duplicate_keys bigint, null_keys bigint, status string"
    return spark.createDataFrame([tuple(r[c] for c in REPORT_COLUMNS) for r in run.report], schema)


def read_back_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows per table and partition of a published lake, read from disk."""
    from functools import reduce

    frames = []
    for name, (schema, _, parts) in LAKE_TABLES.items():
        df = lake.read_table(spark, f"{out.rstrip('/')}/{name}", schema)
        frames.append(lake.partition_counts(df, name, parts))
    return reduce(DataFrame.unionByName, frames)
