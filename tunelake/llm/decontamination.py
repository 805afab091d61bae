"""Benchmark items that occur in documents, word for word or slightly edited.

An item is cut into one piece more than edits are allowed, so each place that is
near enough holds at least one piece unchanged.  Documents are searched for the
pieces, and the text around each hit is compared with the whole item.  Nothing
is sampled: every place within the allowed edits is found.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.tables import arrow_schema, record_batch
from tunelake.llm.wordhash import PLAIN, shingles, word_hashes

#: Items whose pieces one pass over the documents carries (about 100 MB).
ITEMS_PER_PASS = 50_000
#: Closes each text; no item holds it.
END = np.uint64(0)
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: written without spaces.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
#: Punctuation of these scripts.
WIDE_MARKS = re.compile("[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def hashed_words(text: str) -> np.ndarray:
    """One hash for each word, and for each character of scripts without spaces."""
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", WIDE_MARKS.sub(" ", text))
    return word_hashes(text, PLAIN)


def word_places(words: list[int]) -> dict[int, int]:
    """For each word a number whose bits are the word's places."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(words):
        places[word] |= 1 << i
    return dict(places)


def edits_by_end(places: dict[int, int], length: int, text: list[int], anchored: bool) -> list[int]:
    """For each word of ``text`` the fewest words to insert, delete or replace
    between the item and a run of words that ends there.

    The run starts anywhere, or with the text if ``anchored``.  The numbers hold
    a column of the edit table as bits: where it rises and where it falls.
    """
    full, last = (1 << length) - 1, 1 << (length - 1)
    rises, falls, edits, out = full, 0, length, []
    for word in text:
        same = places.get(word, 0)
        down = same | falls
        across = (((same & rises) + rises) ^ rises) | same
        more, fewer = falls | (full & ~(across | rises)), rises & across
        edits += bool(more & last) - bool(fewer & last)
        out.append(edits)
        more, fewer = more << 1 | anchored, fewer << 1
        rises, falls = full & (fewer | ~(down | more)), full & more & down
    return out


class ItemIndex:
    """Where each piece of the items lies.

    An item is known by its position in ``texts``.
    """

    def __init__(self, texts: list[str], similarity: float, least_words: int):
        self.words: dict[int, np.ndarray] = {}
        self.similarity, self.least_words = similarity, least_words
        by_size = defaultdict(list)
        for i, text in enumerate(texts):
            words = hashed_words(text)
            if not len(words):
                continue
            self.words[i] = words
            pieces = self.edits(len(words)) + 1
            size = max(len(words) // pieces, 1)
            places = np.arange(min(pieces, len(words))) * size
            by_size[size].append((shingles(words, size)[places], np.full(len(places), i), places))
        #: by words of a piece: hashes in order, and the item and place of each
        self.pieces = {}
        for size, found in by_size.items():
            hashes, items, places = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(hashes, kind="stable")
            self.pieces[size] = hashes[order], items[order], places[order]

    def edits(self, length: int) -> int:
        """Edits allowed in an item of ``length`` words."""
        return int(length * (1 - self.similarity) + 1e-9) if length >= self.least_words else 0

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, place of one of its pieces in ``words``, where the item would start)."""
        for size, (hashes, items, places) in self.pieces.items():
            if len(words) < size:
                continue
            found = shingles(words, size)
            low = np.searchsorted(hashes, found)
            at = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == found)
            low, n = low[at], np.searchsorted(hashes, found[at], "right") - low[at]
            entry = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            at = np.repeat(at, n)
            yield from zip(items[entry].tolist(), at.tolist(), (at - places[entry]).tolist())

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, edits, first word, words), the nearest place of each
        item in each text."""
        if not texts:
            return
        each = [np.append(hashed_words(t), END) for t in texts]
        ends = np.cumsum([len(w) for w in each])
        around = defaultdict(list)
        for i, at, start in self.hits(np.concatenate(each)):
            t = int(np.searchsorted(ends, at, "right"))
            around[t, i].append(start - int(ends[t]) + len(each[t]))
        for (t, i), starts in around.items():
            length = len(self.words[i])
            most = self.edits(length)
            # places that overlap are compared as one
            parts: list[list[int]] = []
            for start in sorted(starts):
                first, end = max(start - most, 0), min(start + length + most, len(each[t]) - 1)
                if parts and first <= parts[-1][1]:
                    parts[-1][1] = end
                else:
                    parts.append([first, end])
            near = [(edits, first + at, n) for first, end in parts for edits, at, n in self.nearest(i, each[t][first:end])]
            if near:
                yield t, i, *min(near)

    def nearest(self, i: int, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(edits, first word, words) of the first of the nearest places in
        ``text``, as long as the item if there is a choice."""
        own, text = self.words[i].tolist(), text.tolist()
        length, places = len(own), word_places(own)
        if sum(map(places.__contains__, text)) < length - self.edits(length):
            return
        by_end = edits_by_end(places, length, text, False)
        edits = min(by_end)
        if edits > self.edits(length):
            return
        first, places, found = by_end.index(edits) + 1, word_places(own[::-1]), []
        for end in range(first, min(first + 2 * edits, len(text)) + 1):
            if by_end[end - 1] == edits:
                before = text[max(end - length - edits, 0) : end][::-1]
                sizes = edits_by_end(places, length, before, True)
                found += [(abs(n - length), end - n, n) for n, e in enumerate(sizes, 1) if e == edits]
        yield edits, *min(found)[1:]


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    least_words: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """One row for each document and benchmark row found in it.

    ``distance`` is the smallest number of words to insert, delete or replace
    between the item and any run of words, here the ``words`` words from word
    ``start`` on; at most the part of an item's words that ``similarity`` leaves
    is edited.  Words are compared
    without case (A-Z) and punctuation.  Items of fewer than ``least_words``
    words match word for word only.  Each character of a script without spaces
    is a word.  NULL items match nothing, and nothing matches a NULL text.  Rows with
    a repeated or NULL id are searched like others.
    """
    items = benchmark.select(F.col(f"`{item_col}`").cast("long").alias("item"), F.col("text")).where("text IS NOT NULL")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    schema = "doc_id long, item_id long, distance long, start long, words long"
    arrow = arrow_schema(schema)
    texts = docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`"))
    found = None
    for part in range(passes):
        # bounded by ITEMS_PER_PASS
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        item_ids = [r["item"] for r in own]
        index = docs.sparkSession.sparkContext.broadcast(
            (item_ids, ItemIndex([r["text"] for r in own], similarity, least_words))
        )

        def run(batches: Iterator, index=index) -> Iterator:
            item_ids, items = index.value
            for batch in batches:
                ids, texts = (c.to_pylist() for c in batch.columns)
                for at in range(0, len(texts), 1000):
                    own = [t or "" for t in texts[at : at + 1000]]
                    yield record_batch([(ids[at + t], item_ids[i], *found) for t, i, *found in items.matches(own)], arrow)

        now = texts.mapInArrow(run, schema)
        found = now if found is None else found.unionByName(now)
    return found
