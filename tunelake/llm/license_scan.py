"""License notices in documents, whole or reworded.

Each notice is known by winnowed fingerprints: of every few neighbouring word
triples the one with the smallest hash.  A document's triples are looked up in
an index of them; each hit proposes a notice and a place, and an alignment in a
band around that place says how much of the notice is there, and where.  Where
notices of several licenses fit the same words, the one that explains most stays.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.tables import arrow_schema, record_batch
from tunelake.llm.wordhash import PLAIN, shingles, word_hashes

#: License and text of the notices that documents carry: headers and full texts,
#: by SPDX name where there is one.
NOTICES = [tuple(x) for x in json.loads(files("tunelake.llm").joinpath("notices.json").read_text("utf-8"))]
#: Words between asterisks tell a notice from others of the same wording.
MARKED = re.compile(r"\*(\w+)\*")
TRIPLE = 3


def fingerprints(words: np.ndarray, window: int) -> list[tuple[int, int]]:
    """(hash, place) of the smallest triple in every ``window`` neighbouring ones."""
    found = shingles(words, TRIPLE)
    if len(words) < TRIPLE:
        return []
    picked = {i + int(np.argmin(found[i : i + window])) for i in range(max(1, len(found) - window + 1))}
    return [(int(found[i]), i) for i in sorted(picked)]


def word_places(words: list[int]) -> dict[int, int]:
    """For each word a number whose bits are the word's places."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(words):
        places[word] |= 1 << i
    return dict(places)


def in_order(places: dict[int, int], length: int, text: list[int], shift: int, band: int) -> tuple[int, int]:
    """Most words of a notice found in order in ``text``, and how much of
    ``text`` that takes.  Word ``k`` of the text may be one of the notice's
    words from ``k + shift - band`` to ``k + shift + band``.

    A column of the table of common subsequences is held as bits, which are 0
    where the count rises.
    """
    full, near = (1 << length) - 1, (1 << (2 * band + 1)) - 1
    column, n, end = full, 0, 0
    for k, word in enumerate(text):
        same = places.get(word)
        if same:
            low = k + shift - band
            same &= column & (near << low if low >= 0 else near >> -low)
            column = (column + same) | (column - same)
            if column > full:
                n, end = n + 1, k + 1
                column &= full
    return n, end


class NoticeIndex:
    def __init__(self, notices: list[tuple[str, str]], window: int):
        self.names = [name for name, _ in notices]
        self.words = [word_hashes(text, PLAIN) for _, text in notices]
        self.marked = [set(word_hashes(" ".join(MARKED.findall(text)), PLAIN).tolist()) for _, text in notices]
        self.counts = [Counter(w.tolist()) for w in self.words]
        self.bits = [(word_places(w.tolist()), word_places(w.tolist()[::-1])) for w in self.words]
        self.places = defaultdict(list)
        for i, words in enumerate(self.words):
            for h, place in fingerprints(words, window):
                self.places[h].append((i, place))
        self.hashes = np.sort(np.fromiter(self.places, dtype=np.uint64))

    def reach(self, i: int, band: int) -> int:
        """Words that may be inserted in notice ``i``: half its own, ``band`` at least."""
        return max(band, len(self.words[i]) // 2)

    def align(self, i: int, words: list[int], start: int, least: float, band: int) -> tuple[int, int, int] | None:
        """Words of notice ``i`` found in order near ``start``, and the first and
        behind the last word of ``words`` that they take up."""
        length = len(self.words[i])
        first = max(start - band, 0)
        text = words[first : max(start + length + band, 0)]
        if len(text) < least * length or (Counter(text) & self.counts[i]).total() < least * length:
            return None
        forward, backward = self.bits[i]
        n, end = in_order(forward, length, text, first - start, band)
        if n < least * length:
            return None
        _, taken = in_order(backward, length, text[:end][::-1], length - end - first + start, band)
        return (n, first + end - taken, first + end) if self.marked[i] <= set(text[end - taken : end]) else None

    def matches(self, text: str, least: float, band: int) -> list[tuple[str, float, int, int]]:
        """(license, part of the notice found, first word, word behind the last)."""
        hashed = word_hashes(text, PLAIN)
        if len(hashed) < TRIPLE or not len(self.hashes):
            return []
        found = shingles(hashed, TRIPLE)
        known = self.hashes[np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)] == found
        starts: dict[int, Counter] = defaultdict(Counter)
        for at in np.flatnonzero(known).tolist():
            for i, place in self.places[int(found[at])]:
                if len(hashed) >= least * len(self.words[i]):
                    # neighbouring places of a long notice are aligned as one, in a wider band
                    step = 1 + self.reach(i, band) // 8
                    starts[i][(at - place) // step * step] += 1
        words, out = hashed.tolist() if starts else [], set()
        for i, places in starts.items():
            length, spans = len(self.words[i]), []
            reach = self.reach(i, band)
            for start, _ in places.most_common():
                middle = start + length // 2
                if any(first <= middle < end for first, end in spans):
                    continue
                place = self.align(i, words, start, least, reach + reach // 8)
                if place:
                    spans.append(place[1:])
                    out.add((2 * place[0] - length, i, *place))
        kept: list[tuple[int, int, int, int]] = []
        for _, i, n, first, end in sorted(out, key=lambda x: (-x[0], x[3], x[1])):
            if not any(first < k[3] and k[2] < end and self.explained(i, k[0], words[first:end], n) for k in kept):
                kept.append((i, n, first, end))
        rows = [(self.names[i], n / len(self.words[i]), first, end) for i, n, first, end in kept]
        return sorted(rows, key=lambda k: (k[2], k[0]))

    def explained(self, i: int, other: int, words: list[int], n: int) -> bool:
        """Whether hardly any of the words that speak for notice ``i`` don't
        speak for the ``other`` one too."""
        own = sum(w in self.counts[i] and w not in self.counts[other] for w in words)
        return self.names[i] == self.names[other] or 10 * own < n


def find_licenses(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    least_coverage: float = 0.8,
    band: int = 4,
    window: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each notice in a document: ``license``, ``coverage`` (the part
    of the notice's words that is there, in order), and the span from word
    ``start`` to before word ``end``.

    Words are compared without case (A-Z) and punctuation.  A notice's words
    between asterisks must be there.  Half as many words as the notice has, and
    ``band`` at least, may be inserted in one place.  Notices of fewer
    than three words match nothing, and nothing matches a NULL text.  Ids may be
    NULL or repeat; other columns are not used.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, license string, coverage double, start long, end long"
    arrow = arrow_schema(schema)
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices, window))

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows += [(doc, *found) for found in index.value.matches(text or "", least_coverage, band)]
            yield record_batch(rows, arrow)

    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(run, schema)
