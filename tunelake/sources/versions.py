"""Versions of a lake: which folders hold each table, switched for all tables at once.

Data folders are never changed once written.  ``<root>/<table>/rev=<id>`` holds
the partitions that one write brought, and a small file in ``<root>/_versions``
lists, for every table and partition, the writes that make it up.  Adding the
next numbered file publishes a version; until then readers see nothing of it, so
a stop at any moment leaves the lake as it was.  Folders that no version names,
such as those of a stopped write, are never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tunelake.session import COMPRESSION

# For each table, the writes that hold each partition ("" where a table has none).
Tables = dict[str, dict[str, list[str]]]


@dataclass
class Version:
    name: str
    number: int = 0
    tables: Tables = field(default_factory=dict)


def _storage(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as that system's object."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _numbers(spark: SparkSession, root: str) -> list[int]:
    fs, folder = _storage(spark, f"{root}/_versions")
    if not fs.exists(folder):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def _load(spark: SparkSession, root: str, number: int) -> Version | None:
    """One published version, or None where its file was cut short by a stop."""
    text = spark.read.option("wholetext", True).text(f"{root}/_versions/{number:08d}.json").first()
    try:
        entry = json.loads(text["value"]) if text else None
    except json.JSONDecodeError:
        return None
    return Version(entry["version"], number, entry["tables"]) if entry else None


def find_version(spark: SparkSession, root: str, name: str | None = None) -> Version | None:
    """The current version, or the latest one published as ``name``."""
    for number in reversed(_numbers(spark, root)):
        version = _load(spark, root, number)
        if version and name in (None, version.name):
            return version
    return None


def publish(spark: SparkSession, root: str, name: str, tables: Tables, after: Version | None) -> Version:
    """Make ``tables`` the current version.

    ``after`` is the version that the caller started from.  If another writer has
    published since, this one stops instead of undoing that work.
    """
    current = find_version(spark, root)
    if (current.number if current else 0) != (after.number if after else 0):
        raise RuntimeError(f"{root} has a newer version ({current.name}); start again from it")
    number = max(_numbers(spark, root), default=0) + 1
    fs, path = _storage(spark, f"{root}/_versions/{number:08d}.json")
    out = fs.create(path, False)
    try:
        out.write(bytearray(json.dumps({"version": name, "tables": tables}), "utf-8"))
    finally:
        out.close()
    return Version(name, number, tables)


def make_current(spark: SparkSession, root: str, name: str) -> Version:
    """Go back (or forward) to the version published as ``name``, for all tables at once."""
    wanted = find_version(spark, root, name)
    if wanted is None:
        raise ValueError(f"{root} has no version {name}")
    return publish(spark, root, name, wanted.tables, find_version(spark, root))


def write_folders(
    df: DataFrame, root: str, table: str, partition_by: Sequence[str], partition: str = ""
) -> dict[str, list[str]]:
    """Write rows to a folder of their own; returns the partitions it holds.

    Rows that are all of one ``partition``, without its columns, need no ``partition_by``."""
    rev = uuid.uuid4().hex[:12]
    folder = f"{root}/{table}/rev={rev}"
    if not partition_by:
        df.write.parquet(f"{folder}/{partition}".rstrip("/"), compression=COMPRESSION)
        return {partition: [rev]}
    df.write.partitionBy(*partition_by).parquet(folder, compression=COMPRESSION)
    return {p: [rev] for p in partitions_of(df.sparkSession, folder, len(partition_by))}


def partitions_of(spark: SparkSession, folder: str, levels: int) -> list[str]:
    """Partition folders below ``folder``, as ``year=2026/month=11``."""
    if not levels:
        return [""]
    fs, pattern = _storage(spark, folder + "/*=*" * levels)
    return sorted("/".join(f.getPath().toString().split("/")[-levels:]) for f in fs.globStatus(pattern) or [])


def read_version(
    spark: SparkSession, root: str, version: Version, table: str, schema: T.StructType, partitions: Sequence[str] | None = None
) -> DataFrame:
    """A table as ``version`` has it, or some of its partitions."""
    held = version.tables.get(table, {})
    folders = [
        f"{root}/{table}/rev={rev}/{p}".rstrip("/")
        for p, revs in held.items() if partitions is None or p in partitions
        for rev in revs
    ]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*folders).select(*schema.fieldNames())


def data_files(spark: SparkSession, root: str, version: Version, table: str) -> dict[str, tuple[int, int]]:
    """Number and bytes of the data files of each partition."""
    found = {}
    for partition, revs in version.tables.get(table, {}).items():
        sizes = []
        for rev in revs:
            fs, folder = _storage(spark, f"{root}/{table}/rev={rev}/{partition}".rstrip("/"))
            sizes += [f.getLen() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")]
        found[partition] = (len(sizes), sum(sizes))
    return found


def with_more(tables: Tables, table: str, brought: Mapping[str, list[str]]) -> Tables:
    """``tables`` with the rows of further folders added to partitions of one table."""
    held = tables.get(table, {})
    return tables | {table: held | {p: held.get(p, []) + revs for p, revs in brought.items()}}


def with_partitions(tables: Tables, table: str, changed: Mapping[str, list[str]]) -> Tables:
    """``tables`` with some partitions of one table held by other folders."""
    return tables | {table: tables.get(table, {}) | dict(changed)}
