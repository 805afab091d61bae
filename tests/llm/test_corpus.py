"""Corpus operators against reference SQL, brute force and exact round trips.

All texts are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rowcompare import normalize
from tunelake.llm import language_fit, line_dedup, similarity_join, url_filter
from tunelake.llm.decontamination import ItemIndex, contaminated_documents
from tunelake.llm.encoding import TextEncoder, tokenizer_file
from tunelake.llm.license_scan import NOTICES, NoticeIndex, find_licenses
from tunelake.llm.packing import deal_out, pack_documents
from tunelake.llm.sharding import shard_documents
from tunelake.llm.token_records import frame, read_records, records, with_global_start, write_token_records
from tunelake.llm.warc import read_archives, write_archives
from tunelake.session import scratch_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber basil cedar delta ember fable grove haven inlet jetty knoll larch".split()


def words(seed, n):
    r = random.Random(seed)
    return [r.choice(WORDS) + str(r.randrange(50)) for _ in range(n)]


def odd_rows():
    """Nulls, empty and long texts, repeated rows and ids."""
    long = " ".join(words(1, 9000))
    base = words(2, 120)
    near = base[:60] + ["changed"] + base[61:]
    rows = [
        (1, "Menu\nOne two three four five six\nMENU ", "en", "a", 5),
        (2, None, None, None, None),
        (3, "", "en", "b", 0),
        (None, "Menu\nsomething else here", "en", "a", 3),
        (4, long, "en", "a", None),
        (5, " ".join(base), "fr", "b", 9),
        (6, " ".join(near), "fr", "b", 9),
        (6, " ".join(near), "fr", "b", 9),
        (7, " ".join(base).upper(), "fr", "c", 9),
        (8, " \t\n ", "en", "a", 4),
        (9, "it's 12 o'clock  now\u00a0\u00e9t\u00e9 \n\n end ", "en", "a", 4),
    ]
    return rows + [(100 + i, f"menu\nline {i}\n\nmenu", "en", "a", 7) for i in range(12)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def sql(docs):
    con = duckdb.connect()
    con.register("documents", docs.toPandas().astype({"doc_id": "Int64", "n_chars": "Int64"}))
    return con


def test_line_dedup_matches_sql(docs, sql):
    got = line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
    assert normalize(got.collect()) == normalize(sql.execute(line_dedup.LINE_DEDUP_SQL).fetchall())


def test_language_fit_measures_match_sql(docs, sql):
    got = language_fit.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    assert normalize(got.collect()) == normalize(sql.execute(language_fit.TEXT_MEASURES_SQL).fetchall())


def test_language_fit_rejects_another_language(spark):
    rows = [(i, " ".join(["the of and", *words(i, 150), "the of and"] * 2), "en", "a", 1) for i in range(40)]
    rows.append((99, " ".join(f"{i} | 77 ### " for i in range(200)), "en", "a", 1))
    got = language_fit.judge_documents(spark.createDataFrame(rows, DOCS), rules=language_fit.FitRules(most_repeated=1))
    assert [r.doc_id for r in got.where("NOT kept").collect()] == [99]


@pytest.mark.parametrize("limit", [1 << 26, 0])
def test_verdicts_of_a_rare_language_ignore_other_documents(spark, limit):
    rows = [(i, " ".join(["the of and", *words(i, 150), "the of and"] * 2), "rare", "a", 1) for i in range(12)]
    rows.append((99, " ".join(f"{i} | 77 ### " for i in range(200)), "rare", "a", 1))
    others = spark.range(1000, 21000).selectExpr("id AS doc_id", "'short' AS text", "'en' AS lang", "'b' AS source", "5L AS n_chars")
    docs = spark.createDataFrame(rows, DOCS).unionByName(others)
    got = language_fit.judge_documents(docs, rules=language_fit.FitRules(most_repeated=1), broadcast_limit=limit)
    assert {r.doc_id for r in got.where("kept").collect()} == set(range(12))
    assert got.count() == 20013


def test_references_count_characters_and_words(spark):
    rows = [("en", "Ab cd, cd\t\n12 é#"), ("en", "cd"), ("xx", " \n"), (None, "")]
    got = language_fit.language_references(spark.createDataFrame(rows, "lang string, text string"), common_words=1)
    found = {r.lang: (r.chars, r.common, r.word_counts) for r in got.collect()}
    assert found == {
        "en": ([7.0, 1.0, 5.0, 1.0, 1.0, 2.0, 1.0], ["cd"], [2.0, 4.0]),
        "xx": ([0.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0], [], [0.0]),
        None: ([0.0] * 7, [], [0.0]),
    }


def test_a_document_is_not_its_own_reference(spark):
    rows = [(i, " ".join(words(i, 300)), "en", "a", 1) for i in range(40)]
    rows.append((98, " ".join(f"αβγδ{i} εζηθ{i} ικλ12 μνξο7" for i in range(10, 50)), "el", "a", 1))
    rows.append((99, " ".join(f"{i} | 77 ### " for i in range(200)), "xx", "a", 1))
    got = language_fit.judge_documents(spark.createDataFrame(rows, DOCS), rules=language_fit.FitRules(most_repeated=1))
    assert [r.doc_id for r in got.where("NOT kept").collect()] == [99]


def linked(rows, percent=80):
    """Every pair compared, for the expected components."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = label[i], label[j]
                label = [y if v == x else v for v in label]
    smallest = {}
    for (doc, _), v in zip(rows, label):
        smallest[v] = min((x for x in (smallest.get(v), doc) if x is not None), default=None)
    return [(doc, len(s), smallest[v]) for (doc, _), s, v in zip(rows, sets, label)]


def test_similar_documents_match_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = similarity_join.similar_documents(docs).select("doc_id", "n_shingles", "component_id")
    assert normalize(got.collect()) == normalize(linked(rows))


def test_large_pools_are_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 40)
    rows = []
    for family in range(2):
        base = words(family, 200)
        for i in range(90):
            r = random.Random(1000 * family + i)
            text = list(base)
            for at in r.sample(range(200), r.choice([1, 3, 6])):
                text[at] = f"edit{r.randrange(4)}"
            rows.append((1000 * family + i, " ".join(text)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = similarity_join.similar_documents(df).select("doc_id", "n_shingles", "component_id")
    assert normalize(got.collect()) == normalize(linked(rows))


def test_leaks_with_edits_are_found_and_others_left(spark):
    items = [(i, " ".join(words(50 + i, 15 + 3 * i))) for i in range(12)]
    rows = [(900, " ".join(words(7, 400))), (901, None), (902, "")]
    for i, text in items:
        w = text.split()
        for edits in (0, int(len(w) * 0.1), int(len(w) * 0.2)):
            r, changed = random.Random(i * 10 + edits), list(w)
            for at in r.sample(range(len(w)), edits):
                changed[at] = "other"
            rows.append((10 * i + min(edits, 9), " ".join([*words(r.random(), 80), *changed, *words(r.random(), 40)])))
    found = contaminated_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {r.doc_id // 10 == r.item_id for r in found} == {True}
    expected = {doc for doc, _ in rows if doc < 900}
    assert len({r.doc_id for r in found}) >= 0.9 * len(expected)
    assert {doc for doc in expected if doc % 10 == 0} <= {r.doc_id for r in found}


@pytest.mark.parametrize("length", [8, 10, 59, 60, 100, 200])
def test_every_leak_with_a_fifth_replaced_is_found(length):
    items = [words(1000 * length + i, length) for i in range(40)]
    texts = []
    for i, item in enumerate(items):
        changed = list(item)
        for at in random.Random(i).sample(range(length), length // 5):
            changed[at] = "other"
        texts.append(" ".join([*words(i + 1, 30), *changed, *words(i + 2, 30)]))
    found = ItemIndex([" ".join(w) for w in items], similarity=0.8, least_words=8).matches(texts)
    assert {(t, i) for t, i, *_ in found} >= {(i, i) for i in range(40)}


@pytest.mark.parametrize("length", [10, 40, 100])
def test_inserted_and_deleted_words_count_once(length):
    items = [words(2000 * length + i, length) for i in range(30)]
    texts = []
    for i, item in enumerate(items):
        changed, r = list(item), random.Random(i)
        for at in sorted(r.sample(range(1, length - 1), length // 5), reverse=True):
            if i % 3 == 0 or i % 3 == 2 and at % 2:
                changed.insert(at, "more")
            else:
                del changed[at]
        texts.append(" ".join([*words(i + 1, 30), *changed, *words(i + 2, 30)]))
    found = {(t, i): rest for t, i, *rest in ItemIndex([" ".join(w) for w in items], 0.8, 8).matches(texts)}
    assert set(found) >= {(i, i) for i in range(30)}
    for (t, i), (edits, start, n) in found.items():
        # the plain table of edits, over the reported words
        row, place = list(range(n + 1)), texts[t].split()[start : start + n]
        for k, a in enumerate(items[i], 1):
            new = [k]
            for j, b in enumerate(place, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        assert row[-1] == edits <= length // 5


def test_short_items_match_word_for_word_and_characters_count_as_words():
    items = ["Name the largest moon", "\u6c34\u661f\u662f\u79bb\u592a\u9633\u6700\u8fd1\u7684\u884c\u661f\u3002", "..."]
    texts = ["So: name the largest moon!", "name the small moon", "\u6211\u8bf4" + items[1].replace("\u6700", "\u5f88") + "\u5bf9", "\u6c34"]
    assert sorted(ItemIndex(items, 0.8, 8).matches(texts)) == [(0, 0, 0, 1, 4), (2, 1, 1, 2, 11)]


def test_items_that_share_an_id_or_have_none_are_all_searched(spark):
    items = [(i, " ".join(words(200 + n, 20))) for n, i in enumerate([1, 1, 1, None, None, 2])]
    rows = [(n, " ".join([*words(300 + n, 30), text])) for n, (_, text) in enumerate(items)]
    found = contaminated_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, i) for n, (i, _) in enumerate(items)}


def test_archives_keep_payloads_that_hold_records(spark):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [
        (5, "http://a/", "same"), (3, "http://b/", "same"), (9, "http://c/", None), (8, None, ""),
        (10, "http://d/", f"x{fake}y"), (11, "http://e/", fake + fake), (12, "http://f/", "WARC/1.1\r\n"),
        (13, "http://g/", "\u00e9" * 3000), (3, "http://b/", "same"), (None, "u", "alone"), (14, "v", "\r\n\r\n"),
    ] + [(100 + i, "w", f"page {i} " * 50) for i in range(60)]
    path = scratch_dir(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first = {}
    for page, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        first.setdefault(html or "", [page, 0])
    expected = []
    for page, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        data, seen = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page, len(data), digest, "revisit" if seen[1] else "response", seen[0] if seen[1] else None))
        seen[1] += 1
    try:
        for size in (before, "1500"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert normalize(read_archives(spark, path).collect()) == normalize(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_url_rules_match_sql(spark):
    urls = [None, "", "nothing", "http://NET/", "http://example.net", "http://example.net/en/a?x=/de/", "https://a.example.net/de/",
            "http://example.com/de/x", "http://myexample.com/de/x", "http://b.org/fr/#f", "http://b.org/french", "x://y://z.net/"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls * 2)], "page_id long, url string, host int")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    con = duckdb.connect()
    con.register("pages", pages.toPandas())
    for limit in (url_filter.CASCADE_RULES, 2):
        url_filter.CASCADE_RULES, before = limit, url_filter.CASCADE_RULES
        got = url_filter.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
        url_filter.CASCADE_RULES = before if limit == 2 else limit
        assert normalize(got.select("page_id", "host", "path", "rule", "verdict").collect()) == normalize(
            con.execute(url_filter.URL_RULES_SQL).fetchall()
        )


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    levels = url_filter.build_cascade(keys)
    assert len(levels) > 1
    assert keys.where(url_filter.in_cascade(levels, F.col("key")) != F.col("listed")).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, "x" * (i * 37 % 900), "en", "hot" if i % 3 else f"s{i % 11}", i % 5) for i in range(4000)]
    got = shard_documents(spark.createDataFrame(rows, DOCS), shards=10).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 10 and sizes.max() - sizes.min() < 0.02 * sizes.mean() + 2 * 916
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert sorted(got["doc_id"]) == list(range(4000))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    from tokenizers import Tokenizer

    path = tokenizer_file(name)
    plain, encode = Tokenizer.from_file(path), TextEncoder(path)
    texts = [t or "" for _, t, *_ in odd_rows()] + [" a b", "a  b", "a \nb", "tail ", "x<|endoftext|>y z", "can't  won't\tdo\u2003it"]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_places_every_id_once(docs):
    got = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=64, with_ids=True).collect()
    encode = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    want = sorted(encode(r.text or "") + b"\0\0\0\0" for r in docs.select("text").collect())
    assert sum(len(r.ids) for r in got) == sum(map(len, want))
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in got)
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    pieces = {}
    for r in got:
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    assert b"".join(r.ids for r in sorted(pieces[4, max(k[1] for k in pieces if k[0] == 4)], key=lambda r: r.start)) in want


def test_dealing_out_fills_sequences_evenly():
    lengths = [random.Random(i).randrange(1, 1024) for i in range(3000)]
    parts, cost = deal_out(lengths, 1024, 1.0, 1 / 1024)
    assert len(parts) == -(-sum(lengths) // 1024)
    assert sorted((i, s + k) for p in parts for i, s, n in p for k in range(n)) == [(i, k) for i, n in enumerate(lengths) for k in range(n)]
    assert np.std(cost) < 0.3 * np.mean(cost)


def test_remainders_go_to_the_cheapest_sequence_with_room():
    lengths = [random.Random(i).randrange(1, 1024) for i in range(2000)]
    n = -(-sum(lengths) // 1024)
    room, cost, want = [1024] * n, [0.0] * n, [[] for _ in range(n)]
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fits = [s for s in range(n) if room[s] >= lengths[i]]
        if fits:
            s = min(fits, key=lambda s: (cost[s], s))
            want[s].append(i)
            room[s] -= lengths[i]
            cost[s] += lengths[i] + lengths[i] ** 2 / 1024
    parts, _ = deal_out(lengths, 1024, 1.0, 1 / 1024)
    assert [[i for i, _, size in p if size == lengths[i]] for p in parts] == want


def test_token_records_round_trip(spark, docs):
    path = scratch_dir(spark, "records")
    name = tokenizer_file("word_bpe_49k.json")
    index = write_token_records(docs, path, name)
    encode = TextEncoder(name)
    want = [(r.doc_id, encode(r.text or "") + b"\2\0\0\0") for r in docs.collect()]
    got = [(r.doc_id, bytes(r.ids)) for r in read_records(spark, path, index).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    rows = sorted(with_global_start(index).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((d for d, _ in want), key=lambda d: (d is not None, d))
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]


def test_starts_follow_file_numbers(spark):
    rows = [("part-100000-x.bin", 0, 5), ("part-99999-x.bin", 0, 7), ("part-99999-x.bin", 7, 2)]
    index = spark.createDataFrame(rows, "file string, tokens_before long, n_tokens long")
    assert {(r.file[5:8], r.tokens_before): r.start for r in with_global_start(index).collect()} == {
        ("999", 0): 0, ("999", 7): 7, ("100", 0): 9
    }


def test_hosts_with_very_many_labels(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 20_000 + "net/en/x"), (2, "http://net")], "page_id long, url string")
    rules = spark.createDataFrame([("block", "net", "/"), ("allow", "a.net", "/en/")], "verdict string, host string, path string")
    got = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [("a.net/en/", "allow"), (None, "allow")]


def test_damaged_records_are_noticed():
    data = bytearray(frame(1, b"\1\0\0\0") + b"\n")
    assert list(records(bytes(data))) == [(0, len(data), 1, b"\1\0\0\0")]
    data[-7] ^= 1
    with pytest.raises(ValueError):
        list(records(bytes(data)))


def test_licenses_are_found_whole_and_reworded(spark):
    rows = [
        (1, "Some text. Released under the MIT license!"), (2, "no such notice, all rights are free"), (3, None), (4, ""),
        (5, "x This work is licensed under the terms of the GNU General Public License, version 3. y"),
        (6, "ALL RIGHTS RESERVED"),
    ]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.start) for r in got} == {(1, "MIT", 2), (5, "GPL-3.0", 1), (6, "All-Rights-Reserved", 0)}


def test_common_licenses_are_told_apart():
    index = NoticeIndex(NOTICES, 2)
    for name, text in NOTICES:
        found = {x[0] for x in index.matches(f"Made up words before. {text} And some after.", 0.8, 4)}
        assert name in found and found <= {name, "All-Rights-Reserved"}, (name, text[:80], found)
    assert {n for n, _ in NOTICES} >= {"BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "LGPL-3.0", "AGPL-3.0", "CC-BY-4.0"}
    assert not index.matches("Released under the usual license.", 0.8, 4)


def test_a_long_notice_with_words_inserted_is_found():
    notice = next(text for name, text in NOTICES if name == "MPL-2.0" and "Source Code Form" in text).split()
    text = " ".join([*notice[:20], *words(5, 12), *notice[20:]])
    assert [x[:2] for x in NoticeIndex(NOTICES, 2).matches(text, 0.8, 4)] == [("MPL-2.0", 1.0)]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert language_fit.judge_documents(none).count() == 0
    assert similarity_join.similar_documents(none).count() == 0
    assert contaminated_documents(none, items).count() == 0
    assert contaminated_documents(docs, items).count() == 0
    assert shard_documents(none, shards=4).count() == 0
    assert url_filter.judge_urls(pages, rules).count() == 0
    assert pack_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert find_licenses(none).count() == 0


def test_clashing_columns_are_replaced_or_kept(spark, docs):
    clash = docs.withColumns({"n_lines": F.lit("x"), "row": F.lit("kept"), "kept": F.lit(0), "key": F.lit(1), "id": F.lit(2)})
    got = line_dedup.drop_repeated_lines(clash)
    assert got.columns == [*clash.columns, "n_dropped"] and dict(got.dtypes)["n_lines"] == "bigint"
    assert {r["row"] for r in got.collect()} == {"kept"}
    assert dict(language_fit.judge_documents(clash).dtypes)["kept"] == "boolean"
    assert similarity_join.similar_documents(clash.withColumn("label", F.lit(1))).select("label").distinct().count() == 1


def test_all_queries_keep_every_document(spark):
    from tunelake.llm import queries

    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = spark.read.parquet(f"{data}/documents.parquet").count()
    for query in (queries.repeated_lines, queries.near_duplicates, queries.token_records):
        assert query(spark, data).count() == n
