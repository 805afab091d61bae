"""The curated lake: partitioned Parquet folders, pruned reads, SQL catalog.

Writes go through Spark's file committer, so a job that dies part-way leaves
only hidden staging folders, which readers skip; running it again over the
same input replaces exactly the partitions it produces.  Overwrites are
dynamic: only the partitions present in the new output are replaced.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.session import COMPRESSION

log = logging.getLogger(__name__)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "overwrite",
    max_records_per_file: int | None = 5_000_000,
    replace_all: bool = False,
    dealt: bool = False,
) -> None:
    """Write Hive-style partitions with few files per partition.

    The ``rebalance`` hint clusters rows by the partition columns, and
    adaptive execution splits large partition values over several tasks, so
    a hot month neither becomes one giant task nor hundreds of tiny files.
    A NULL value goes to the default partition and reads back as NULL.
    An overwrite replaces the partitions that ``df`` has, or with
    ``replace_all`` the whole table.  With ``dealt`` the rows already lie by
    partition and are written where they are.
    """
    cols = list(partition_by)
    out = df if dealt else df.hint("rebalance", *cols)
    w = out.write.mode(mode).option("partitionOverwriteMode", "static" if replace_all else "dynamic")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    if cols:
        w = w.partitionBy(*cols)
    w.parquet(path, compression=COMPRESSION)


def write_compact(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace an unpartitioned table with at most ``files`` files.

    ``repartition`` (not ``coalesce``) keeps the upstream stage parallel;
    without a cap adaptive execution picks the file count from the data size.
    """
    out = df.repartition(files) if files else df.hint("rebalance")
    out.write.mode("overwrite").parquet(path, compression=COMPRESSION)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a curated folder with its declared schema (no inference).

    Partition columns are discovered from folder names and typed by the
    schema, so filters on them prune folders before any file is opened.
    """
    return spark.read.schema(schema).parquet(path)


def read_partition(spark: SparkSession, path: str, schema: T.StructType, **values) -> DataFrame:
    """Rows of the partition with the given column values only."""
    df = read_table(spark, path, schema)
    for k, v in values.items():
        df = df.where(F.col(k) == F.lit(v))
    return df


def partition_counts(
    df: DataFrame, table: str, partition_by: Sequence[str], dims: Sequence[str] = ("year", "month")
) -> DataFrame:
    """Rows per partition as ``(table, <dims...>, rows)``; dims a table lacks are NULL."""
    cols = [F.col(d).cast("int").alias(d) if d in partition_by else F.lit(None).cast("int").alias(d) for d in dims]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table"), *dims, "rows"
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toString()


def _location(spark: SparkSession, table: str) -> str:
    found = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'")
    return found.first()["data_type"]


def register_tables(
    spark: SparkSession,
    database: str,
    folders: dict[str, tuple[str, T.StructType, Sequence[str]]],
) -> list[dict]:
    """Expose each folder as an external SQL table ``database.name``.

    Partitions already on disk are discovered from folder names.  A table
    whose schema or folder differs from the declared one is re-created; dropping an
    external table leaves its files alone.  A folder that no longer exists is
    reported and its table kept.  Returns one status dict per table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    status = []
    for name, (path, schema, partition_by) in folders.items():
        fq = f"`{database}`.`{name}`"
        if not path_exists(spark, path):
            log.warning("folder of %s is missing: %s; table left as it is", fq, path)
            status.append({"table": name, "state": "missing"})
            continue
        exists = spark.catalog.tableExists(f"{database}.{name}")
        if exists and (
            spark.table(fq).schema.simpleString() != _ordered(schema, partition_by).simpleString()
            or _full_path(spark, _location(spark, fq)) != _full_path(spark, path)
        ):
            spark.sql(f"DROP TABLE {fq}")
            exists = False
        if not exists:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _ordered(schema, partition_by).fields)
            part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
            spark.sql(f"CREATE TABLE {fq} ({cols}) USING parquet{part} LOCATION '{path}'")
        if partition_by:
            spark.sql(f"ALTER TABLE {fq} RECOVER PARTITIONS")
        spark.catalog.refreshTable(f"{database}.{name}")
        status.append({"table": name, "state": "registered"})
    return status


def _ordered(schema: T.StructType, partition_by: Sequence[str]) -> T.StructType:
    """Schema as a partitioned table reports it: partition columns last."""
    rest = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[c] for c in partition_by]
    return T.StructType(rest + parts)
