"""Removal of lines that many documents repeat (navigation, notices, footers).

Every line is reduced to a key (outer white space stripped, A-Z in lower case)
and hashed; the hashes are counted over documents, and the lines of a frequent
key go from every document.  Only hashes and line positions are shuffled for
the counting; the texts move once, when the verdicts meet their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.tables import SPACES, lower_ascii, packed, unpacked
from tunelake.operators.joins import broadcast_if_small
from tunelake.session import written

LINE_DEDUP_SQL = r"""
WITH line AS (
  SELECT rowid AS r, doc_id, i, l[i] AS line,
         translate(trim(l[i], E' \t\n\x0b\x0c\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT row_number() OVER () AS rowid, doc_id, string_split(coalesce(text, ''), E'\n') AS l FROM documents),
       unnest(range(1, len(l) + 1)) AS u(i)
), frequent AS (
  SELECT key FROM line WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT r) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(frequent.key) AS n_dropped,
       sha256(coalesce(string_agg(line, E'\n' ORDER BY i) FILTER (WHERE frequent.key IS NULL), '')) AS kept_sha256
FROM line LEFT JOIN frequent USING (key)
GROUP BY r, doc_id
"""


def line_keys(text: Column) -> Column:
    """One key for each line of ``text``."""
    return F.transform(F.split(lower_ascii(text), "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """``docs`` without the lines whose key has at least ``min_chars``
    characters and occurs in at least ``min_docs`` documents.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; columns of these
    names are replaced.  Every row counts as a document, also a repeated one.
    A NULL or empty text is one empty line and becomes an empty text.  A text
    that loses all its lines is empty.  Ids may be NULL or repeat.
    """
    columns = docs.columns
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(packed(docs).alias("row"), F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    # equal ids with equal texts get equal verdicts, so this pair identifies a row well enough
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    lines = rows.select("id", "text_hash", F.posexplode(line_keys(F.col("text"))).alias("pos", "key")).select(
        "id", "text_hash", "pos", F.when(F.char_length("key") >= min_chars, F.xxhash64("key")).alias("key_hash")
    )
    keys = rows.select(F.explode(F.array_distinct(line_keys(F.col("text")))).alias("key"))
    frequent = (
        keys.where(F.char_length("key") >= min_chars)
        .groupBy(F.xxhash64("key").alias("key_hash"))
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_docs)
        .select("key_hash")
    )
    # a line of a third of all documents would otherwise meet its key in one task
    frequent, _ = broadcast_if_small(written(frequent, "frequent-lines"))
    dropped = (
        lines.where(F.col("key_hash").isNotNull())
        .join(frequent, "key_hash")
        .groupBy("id", "text_hash")
        .agg(F.array_sort(F.collect_set("pos")).alias("dropped"))
    )
    met = rows.alias("a").join(
        dropped.alias("b"),
        F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.text_hash") == F.col("b.text_hash")),
        "left",
    )
    # between two dropped lines lies a run of kept ones, so a text is cut once for each dropped line
    kept = F.expr(
        r"""CASE WHEN dropped IS NULL THEN text ELSE
        element_at(transform(array(split(text, '\n', -1)), l -> array_join(flatten(
            zip_with(array_insert(dropped, 1, -1), array_append(dropped, size(l)),
                     (a, b) -> slice(l, a + 2, b - a - 1))), '\n')), 1) END"""
    )
    n_lines = F.char_length("text") - F.char_length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1
    return unpacked(
        met.select("row", "text", "dropped"),
        "row",
        columns,
        {
            text_col: kept,
            "n_lines": n_lines.cast("long"),
            "n_dropped": F.greatest(F.size("dropped"), F.lit(0)).cast("long"),
        },
    )
