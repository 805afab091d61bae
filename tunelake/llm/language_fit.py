"""Quality rules: does a document look like ordinary text of its language?

References are learnt from the corpus: for each language, how often the
character classes and the most common words occur.  A document whose own shares
lie too far from its language's (Jensen-Shannon distance) is rejected, and so
is one that is too short or repeats itself.  Everything runs as built-in column
expressions over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.tables import SPACES, packed, unpacked
from tunelake.operators.joins import DEFAULT_BROADCAST_LIMIT, broadcast_if_small
from tunelake.session import written

#: What separates words: everything else belongs to a word.
GAP = r"[ \t-\r]+"
#: Character classes whose shares are compared: small letters, capitals, gaps and
#: marks, then other letters and digits; all other characters form one more.
LISTED = ["[a-z]+", "[A-Z]+", GAP, "[.,;:!?'\"()-]+"]
PATTERNS = [r"[\p{L}\p{M}]", r"\p{N}"]
SYMBOLS = "[#*$%&|<>]"
#: Parts in which a language's documents meet its reference where references are too many to broadcast.
PARTS = 32

TEXT_MEASURES_SQL = r"""
WITH word AS (
  SELECT row_number() OVER () AS r, doc_id, coalesce(text, '') AS text,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[ \t-\r]+'), lambda x: x <> '') AS w
  FROM documents
), triple AS (
  SELECT r, i, count(*) OVER (PARTITION BY r, w[i], w[i + 1], w[i + 2]) AS n
  FROM word, unnest(range(1, greatest(len(w) - 1, 1))) AS u(i)
), repeated AS (
  SELECT r, count(DISTINCT i + k) AS n FROM triple, unnest([0, 1, 2]) AS v(k) WHERE n > 1 GROUP BY r
), line AS (
  SELECT r, l, count(*) - 1 AS n
  FROM word, unnest(string_split(text, chr(10))) AS u(l)
  WHERE regexp_matches(l, '[^ \t-\r]') GROUP BY r, l
), same AS (SELECT r, sum(n) AS n FROM line GROUP BY r)
SELECT doc_id, len(w) AS n_words, length(array_to_string(w, '')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(same.n, 0)::BIGINT AS n_dup_lines, coalesce(repeated.n, 0) AS n_repeat_words,
       len(w) < 50 OR 100 * coalesce(repeated.n, 0) > 50 * len(w) AS base_failed
FROM word LEFT JOIN repeated USING (r) LEFT JOIN same USING (r)
"""


@dataclass(frozen=True)
class FitRules:
    """Limits of the verdict.

    Distances lie between 0 and 1.  Character shares count from ``min_chars``
    characters, word shares from ``min_words`` words; below that, chance alone
    moves them too far, and the text is not held against its language.
    """

    least_words: int = 50
    most_repeated: float = 0.5
    common_words: int = 16
    min_chars: int = 200
    min_words: int = 100
    most_char_distance: float = 0.25
    most_word_distance: float = 0.3
    #: Characters, and words, that a language's other documents must have to be its reference.
    least_reference: int = 20_000


def with_value(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of ``text``, without the empty strings that splitting leaves at its ends."""
    return F.filter(F.split(text, GAP, -1), lambda w: w != "")


def repeated_words(w: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more.

    Equal windows meet by sorting numbers of 40 bits of a window's hash and 24
    bits of its place, and are then compared word by word.  Each repeated
    window adds the words that the one before it did not cover.
    """
    place = 1 << 24

    def window(i: Column) -> Column:
        hashed = F.xxhash64(F.element_at(w, i), F.element_at(w, i + 1), F.element_at(w, i + 2))
        return F.shiftleft(hashed, 24) + i

    def equal(a: Column, b: Column) -> Column:
        i, j = (F.pmod(x, F.lit(place)).cast("int") for x in (a, b))
        same = F.shiftright(a, 24) == F.shiftright(b, 24)
        for k in range(3):
            same = same & (F.element_at(w, i + k) == F.element_at(w, j + k))
        return F.when(same, F.array(i, j))

    def starts(s: Column) -> Column:
        n = F.size(s) - 1
        pairs = F.filter(F.zip_with(F.slice(s, 1, n), F.slice(s, 2, n), equal), lambda p: p.isNotNull())
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    def covered(p: Column) -> Column:
        n = F.size(p) - 1
        steps = F.zip_with(F.slice(p, 1, n), F.slice(p, 2, n), lambda a, b: F.least(b - a, F.lit(3)))
        return F.when(n < 0, 0).otherwise(F.aggregate(steps, F.lit(3), lambda total, x: total + x))

    windows = F.sort_array(F.transform(F.sequence(F.lit(1), F.size(w) - 2), window))
    return F.when(F.size(w) < 4, 0).otherwise(with_value(with_value(windows, starts), covered))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def class_counts(text: Column) -> Column:
    """Characters of each class, then of no class, and ``SYMBOLS`` at the end.

    Listed characters are taken out one class after another, so each step reads
    only what the ones before it left.
    """

    def count(rest: Column, listed: list[str], found: list[Column]) -> Column:
        if listed:
            return with_value(
                F.regexp_replace(rest, listed[0], ""),
                lambda t: count(t, listed[1:], [*found, F.char_length(rest) - F.char_length(t)]),
            )
        others = F.array(*[F.regexp_count(rest, F.lit(p)) for p in PATTERNS])
        return with_value(
            others,
            lambda o: F.array(*found, o[0], o[1], F.char_length(rest) - o[0] - o[1], F.regexp_count(rest, F.lit(SYMBOLS))),
        )

    return count(text, LISTED, [])


N_CLASSES = len(LISTED) + len(PATTERNS) + 1
GAPS = LISTED.index(GAP)


def total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda t, x: t + x)


def distance(counts: Column, expected: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1, between the shares of two lists of
    counts; NULL if one of them is empty."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def js(n: Column) -> Column:
        parts = F.zip_with(counts, expected, lambda x, y: part(x / n[0], y / n[1]) + part(y / n[1], x / n[0]))
        return F.when((n[0] > 0) & (n[1] > 0), F.sqrt(F.greatest(total(parts) / 2, F.lit(0.0))))

    return with_value(F.array(total(counts), total(expected)), js)


def any_letters(counts: Column) -> Column:
    """Class counts with all letters as one class, to compare texts of different scripts."""
    return F.array(counts[0] + counts[1] + counts[4], counts[2], counts[3], counts[5], counts[6])


def language_references(docs: DataFrame, common_words: int = 16) -> DataFrame:
    """For each language its ``chars`` (characters of each class), ``common``
    words and ``word_counts`` (of the common words, then of all others), and
    ``all_chars``, the characters of each class in all languages.

    ``docs`` holds ``lang`` and ``text``; a NULL language is one of its own.
    Every language has a row, however few its documents are.
    """
    counts = docs.select("lang", class_counts(F.col("text")).alias("c"))
    totals = counts.groupBy("lang").agg(
        F.array(*[F.sum(F.col("c")[i]).cast("double") for i in range(N_CLASSES)]).alias("chars"),
    )
    totals = written(totals, "language-totals")
    every = totals.agg(*[F.sum(F.col("chars")[i]) for i in range(N_CLASSES)]).first()
    frequent = (
        docs.select("lang", F.explode(words(F.col("text"))).alias("word"))
        .groupBy("lang")
        .agg(
            F.call_function("approx_top_k", "word", F.lit(common_words), F.lit(10_000)).alias("top"),
            F.count("*").cast("double").alias("words"),
        )
    )
    found = totals.alias("t").join(frequent.alias("f"), F.col("t.lang").eqNullSafe(F.col("f.lang")), "left")
    top = F.coalesce("top", F.expr("CAST(array() AS ARRAY<STRUCT<item: STRING, count: BIGINT>>)"))
    found = found.select(
        F.col("t.lang").alias("lang"),
        "chars",
        F.transform(top, lambda x: x["item"]).alias("common"),
        F.transform(top, lambda x: x["count"].cast("double")).alias("counts"),
        F.coalesce("words", F.lit(0.0)).alias("words"),
    )
    rest = F.greatest(F.col("words") - total(F.col("counts")), F.lit(0.0))
    return found.select(
        "lang", "chars", "common", F.array_append("counts", rest).alias("word_counts"),
        F.array(*[F.lit(float(n or 0)) for n in every]).alias("all_chars"),
    )


def judge_documents(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: FitRules = FitRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """``docs`` with measures and a verdict for every row.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``char_distance``, ``word_distance``
    and ``kept``; columns of these names are replaced.  ``references`` come
    from ``docs`` unless given; then each document is compared with the others
    of its language, without itself.  Where these are too few, its characters
    are held against all languages, with letters of all scripts as one class.

    A NULL text counts as empty and, having no words, is not kept.  A distance
    is NULL, and not held against the text, where the text is too short for it
    or its language has no reference.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(packed(docs).alias("row"), F.col(f"`{lang_col}`").alias("lang"), text.alias("text"))
    learnt = references is None
    if learnt:
        references = language_references(rows.select("lang", "text"), rules.common_words)
    references, small = broadcast_if_small(written(references, "language-references"), broadcast_limit)
    same = F.col("a.lang").eqNullSafe(F.col("b.lang"))
    if not small:
        # most documents may be in one language: deal them out over copies of its reference
        rows = rows.withColumn("part", F.pmod(F.xxhash64("text", F.spark_partition_id()), F.lit(PARTS)).cast("int"))
        references = references.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        same = same & (F.col("a.part") == F.col("b.part"))
    met = rows.alias("a").join(references.alias("b"), same, "left")
    text, common = F.col("text"), F.col("common")

    def counted(w: Column) -> Column:
        return with_value(
            F.filter(w, lambda x: F.array_contains(common, x)),
            lambda c: F.array_append(
                F.transform(common, lambda x: F.size(c) - F.size(F.array_remove(c, x))), F.size(w) - F.size(c)
            ),
        )

    def others(all_: Column, own: Column) -> Column:
        """What is left of a reference without this document."""
        return F.zip_with(all_, own, lambda x, y: F.greatest(x - y, F.lit(0.0))) if learnt else all_

    def measures(w: Column) -> Column:
        def from_chars(c: Column) -> Column:
            own = F.slice(c, 1, N_CLASSES)
            rest = others(F.col("chars"), own)
            known = total(rest) >= (rules.least_reference if learnt else 1)
            apart = F.when(known, distance(own, rest)).otherwise(
                distance(any_letters(own), any_letters(others(F.col("all_chars"), own)))
            )
            return F.struct(c[N_CLASSES].alias("symbols"), c[GAPS].alias("gaps"), apart.alias("apart"))

        def all_of(c: Column) -> Column:
            def from_words(n: Column) -> Column:
                return with_value(
                    others(F.col("word_counts"), n),
                    lambda rest: F.when(total(rest) >= (rules.least_reference if learnt else 1), distance(n, rest)),
                )

            return F.struct(
                F.size(w).cast("long").alias("n_words"),
                (F.char_length(text) - c["gaps"]).cast("long").alias("word_chars"),
                c["symbols"].cast("long").alias("n_symbols"),
                repeated_lines(text).cast("long").alias("n_dup_lines"),
                repeated_words(w).cast("long").alias("n_repeat_words"),
                F.when(F.char_length(text) >= rules.min_chars, c["apart"]).alias("char_distance"),
                F.when(F.size(w) >= rules.min_words, with_value(counted(w), from_words)).alias("word_distance"),
            )

        return with_value(with_value(class_counts(text), from_chars), all_of)

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < rules.least_words) | (
            100 * m["n_repeat_words"] > round(100 * rules.most_repeated) * m["n_words"]
        )
        fits = (F.coalesce(m["char_distance"], F.lit(0.0)) <= rules.most_char_distance) & (
            F.coalesce(m["word_distance"], F.lit(0.0)) <= rules.most_word_distance
        )
        return F.struct(m.alias("m"), failed.alias("base_failed"), (~failed & fits).alias("kept"))

    # one expression holds it all, so a filter on the verdict computes each measure once
    found = met.select("row", with_value(with_value(words(text), measures), judged).alias("found"))
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_distance", "word_distance"]
    verdict = {c: F.col("found")[c] for c in ("base_failed", "kept")}
    return unpacked(found, "row", docs.columns, {c: F.col("found")["m"][c] for c in own} | verdict)
