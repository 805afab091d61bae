"""Helpers shared by the corpus operators, among them rows that keep the
caller's columns apart from an operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def packed(df: DataFrame) -> Column:
    """The whole input row as one struct: its column names can't clash with an
    operator's working columns."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]) if df.columns else F.struct(F.lit(None).alias("_"))


def unpacked(df: DataFrame, row: str, columns: list[str], own: dict[str, Column]) -> DataFrame:
    """The packed columns again, followed by the operator's own; a caller's
    column with the name of an own column is replaced in its place."""
    names = {k.lower(): k for k in own}
    kept = [
        own[names.pop(c.lower())].alias(c) if c.lower() in names else F.col(row).getField(c).alias(c)
        for c in columns
    ]
    return df.select(*kept, *[own[k].alias(k) for k in names.values()])


def arrow_schema(ddl: str):
    """The Arrow form of a DDL schema, for functions that yield record batches."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(rows: list[tuple], schema):
    """Row tuples as one Arrow record batch."""
    import pyarrow as pa

    columns = zip(*rows) if rows else [[] for _ in schema.types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
