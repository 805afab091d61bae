"""Session-level helpers: time zone, shared scratch space and lineage cuts.

The caller owns the SparkSession.  Nothing here depends on builder settings; the
helpers only adjust per-session SQL options that the lake's semantics need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Play ids are long hexadecimal texts, which zstd stores in half the space that snappy needs.
COMPRESSION = "zstd"


def use_utc(spark: SparkSession) -> SparkSession:
    """All calendar parts of the lake are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store), so
    that written intermediates and checkpoints survive the loss of executors.
    Only a local-mode session without the setting gets a private folder,
    which is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder so "
            "intermediate tables survive executor loss"
        )
    path = tempfile.mkdtemp(prefix="tunelake-ckpt-")
    sc.setCheckpointDir(path)
    spark.conf.set(CHECKPOINT_CONF, path)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared directory."""
    base = shared_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read again, so
    later steps neither recompute it nor depend on one executor."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Reliable checkpoints are written to the cluster file system, unlike
    local checkpoints, so iterative plans stay short and recoverable.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
