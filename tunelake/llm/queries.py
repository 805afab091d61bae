"""The corpus operators over whole tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.decontamination import contaminated_documents
from tunelake.llm.encoding import tokenizer_file
from tunelake.llm.hard_negatives import mine_hard_negatives
from tunelake.llm.language_fit import judge_documents
from tunelake.llm.license_scan import find_licenses
from tunelake.llm.line_dedup import drop_repeated_lines
from tunelake.llm.packing import pack_documents
from tunelake.llm.phrases import find_phrases
from tunelake.llm.sharding import shard_documents
from tunelake.llm.similarity_join import similar_documents
from tunelake.llm.tables import read_table
from tunelake.llm.token_records import with_global_start, write_token_records
from tunelake.llm.url_filter import judge_urls
from tunelake.llm.vector_search import nearest_vectors
from tunelake.llm.warc import read_archives, write_archives
from tunelake.session import scratch_dir

#: Verdict, host and path of the production url rules.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when lines of ten or more documents are dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_docs=10, min_chars=1).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 1,024-token sequences of similar cost."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=0)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's token ids as binary records and reads them back."""
    path = scratch_dir(spark, "token-records")
    docs = read_table(spark, data_dir, "documents")
    index = write_token_records(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return with_global_start(index).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "size")


def language_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document against its language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled urls the production rules allow."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, up to a fifth of its words edited."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return contaminated_documents(docs, benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical texts that each document belongs to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return similar_documents(docs).select("doc_id", "n_shingles", "component_id")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in documents, with how much of each is there and where."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all crawled pages as WARC archives and reads their records back."""
    path = scratch_dir(spark, "page-archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of each language."""
    return find_phrases(read_table(spark, data_dir, "documents"), support=30, most_words=4, covered=80, top=2000)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh label counts as its successor."""
    vectors = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def vector_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    found = nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
