"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.decontamination import contaminated_documents
from tunelake.llm.encoding import tokenizer_file
from tunelake.llm.language_fit import FitRules, judge_documents
from tunelake.llm.line_dedup import drop_repeated_lines
from tunelake.llm.packing import pack_documents
from tunelake.llm.similarity_join import similar_documents
from tunelake.llm.tables import read_table
from tunelake.operators.joins import broadcast_if_small
from tunelake.session import scratch_dir, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like ordinary text of their language, however short."""
    return judge_documents(docs, rules=FitRules(least_words=1)).where("kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; ``n_chars`` follows the text."""
    cut = drop_repeated_lines(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-identical texts."""
    found = similar_documents(docs).where(F.col("group_key").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id")))
    # rows that repeat an id leave one; texts without words belong to no group
    alone = F.when(F.col("group_key").isNull(), F.monotonically_increasing_id())
    return found.withColumn("alone", alone).dropDuplicates(["group_key", "alone"]).select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    leaks = contaminated_documents(hashed, read_table(spark, sf_dir, "benchmark"), id_col="text_hash")
    leaks = written(leaks.select(F.col("doc_id").alias("text_hash")).distinct(), "leaked-texts")
    leaks, _ = broadcast_if_small(leaks)
    return hashed.join(leaks, "text_hash", "left_anti").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of 1,024-token sequences of similar cost."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=0)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written to the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
