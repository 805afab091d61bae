"""tunelake: a Spark-native lake builder for a music-streaming service.

Raw JSON song and listening-log feeds go in; a cleaned, key-checked star schema
(songs, artists, users, time, songplays) comes out as partitioned Parquet, with
malformed log lines kept aside in a quarantine.  Every step is a plain
DataFrame -> DataFrame function so it can be tested alone and composed freely.

Sub-packages:

* ``functions`` - column expressions (normalisation, ids, calendar parts).
* ``operators`` - schema-independent building blocks (dedup, joins, checks, graphs).
* ``sources``   - reading raw feeds and line tables, writing and reading the lake.
* ``plans``     - the star schema, reports, audits and incremental loads.
* ``streaming`` - Structured Streaming versions of the ingest and fact loads.
* ``jobs``      - one ``(spark, data_dir)`` entry point per published query.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
