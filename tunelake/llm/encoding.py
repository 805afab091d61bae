"""Token ids of whole texts with a public tokenizer file.

Subword tokenizers treat the pieces between single spaces independently, so
each worker keeps the ids of the pieces it has met and the tokenizer only sees
new ones.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

#: Pieces that a worker remembers; later ones are encoded each time they occur.
MEMO_PIECES = 1_100_000
BESIDE_SPACE = re.compile(r"\s\s")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, which TOKENIZER_DIR names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Memo(dict):
    def __init__(self, encode, prefix: str):
        super().__init__()
        self.encode, self.prefix = encode, prefix

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(self.prefix + piece)
        if len(self) < MEMO_PIECES:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes a text to its ids as little-endian unsigned 32-bit integers.

    Two kinds of tokenizer are cut at spaces: byte-level ones that attach one
    space to the word behind it, and ones that drop white space.  Any other
    kind encodes each text as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

        def encode(text: str) -> bytes:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)

        self.whole = encode
        pre, norm = spec.get("pre_tokenizer") or {}, json.dumps(spec.get("normalizer"))
        self.attaches = pre.get("type") == "ByteLevel" and pre.get("use_regex") and norm == "null" and not pre["add_prefix_space"]
        self.drops = '"\\\\s+"' in norm and '"Removed"' in json.dumps(pre)
        self.words = _Memo(encode, " " if self.attaches else "")

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.whole(text)
        if self.drops:
            return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))
        if self.attaches and not BESIDE_SPACE.search(text):
            first, *rest = text.split(" ")
            return (self.whole(first) if first else b"") + b"".join(map(self.words.__getitem__, rest))
        return self.whole(text)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process and tokenizer file."""
    return TextEncoder(path)
