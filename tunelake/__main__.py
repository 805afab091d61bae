"""Run the lake job as one command.

    spark-submit --py-files tunelake.zip tunelake/__main__.py --input <raw root> --output <lake root>
    python -m tunelake --input <raw root> --output <lake root>

The raw root holds ``song_data/`` and ``log_data/`` with JSON files at any
depth.  Prints the gate report; exits with status 1 when a check fails (and
nothing is published).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tunelake.plans import lake_job
from tunelake.session import use_utc
from tunelake.sources import json_lines


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tunelake", description="Build and publish the music lake.")
    p.add_argument("--input", required=True, help="folder or URI holding song_data/ and log_data/")
    p.add_argument("--output", required=True, help="folder or URI of the curated lake")
    args = p.parse_args(argv)
    spark = use_utc(SparkSession.builder.appName("tunelake").getOrCreate())
    root = args.input.rstrip("/")
    run = lake_job.publish_lake(
        spark,
        json_lines.read_raw_lines(spark, f"{root}/song_data"),
        json_lines.read_raw_lines(spark, f"{root}/log_data"),
        args.output,
    )
    print(f"malformed log lines quarantined: {run.malformed}")
    print(f"plays linked to a catalog song: {run.matched} of {run.plays}")
    for r in run.report:
        print(f"  {r['table']:<10} {r['rows']:>10} rows  dup={r['duplicate_keys']} null={r['null_keys']}  [{r['status']}]")
    print("published" if run.written else "not published: a key check failed")
    return 0 if run.written else 1


if __name__ == "__main__":
    sys.exit(main())
