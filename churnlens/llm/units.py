"""Byte-level BPE encoding of whole texts from remembered pieces.

A byte-level tokenizer splits a text into pieces before it merges, and never joins what
stands on two sides of a white-space run's start. So a text can be cut there into units,
each unit encoded once by the tokenizer itself, and the ids put together again: equal to
encoding the whole text, at a fraction of the work, since most units repeat.

Punctuation after a letter or digit starts a new piece too. `UnitEncoder` also cuts there, so
that it learns a word once and not again with each mark that follows it.
"""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from churnlens.llm.worker_memory import remember

# Unicode's White_Space characters, which the tokenizer's split pattern calls \s.
WHITE_SPACE = ("\\t-\\r\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000")
UNIT = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
WHITE_RUN = re.compile(f"[{WHITE_SPACE}]*")
# Latin letters.
LATIN = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u024f"

# Units remembered per process. Frequent units come early and stay; the rest are encoded
# again when they return, so the limit bounds memory and never changes a result.
CAPACITY = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file `name` in `folder` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, checked to be of the kind whose units are independent."""
    spec = json.loads(definition)
    split = spec.get("pre_tokenizer") or {}
    added = [t["content"] for t in spec.get("added_tokens", [])]
    if (split.get("type") != "ByteLevel" or not split.get("use_regex", True)
            or split.get("add_prefix_space") or spec.get("normalizer") or any(re.search(r"\s", t) for t in added)):
        raise ValueError("units need a byte-level tokenizer without normaliser, prefix space or added tokens with white space")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def plain_marks(added: list[str]) -> str:
    """Punctuation that no added token holds, escaped for a set in a pattern."""
    return re.escape("".join(c for c in string.punctuation if not any(c in t for t in added)))


def finer_units(added: list[str]) -> re.Pattern:
    """Like UNIT, but also cuts between a letter or digit and punctuation that no added token holds."""
    marks = plain_marks(added)
    cut = f"(?=[{marks}])|" if marks else ""
    return re.compile(f"[{WHITE_SPACE}]*[0-9{LATIN}]+(?:{cut}[^{WHITE_SPACE}]*)|{UNIT.pattern}")


class UnitEncoder:
    """Encodes texts to ids, packed as little-endian integers of `dtype`."""

    def __init__(self, definition: str):
        self.tokenizer = load(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.cut = finer_units(list(added.values())).findall
        # Bytes of text that each id stands for; a byte-level vocabulary writes one character per byte.
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = [len(t) for t in vocabulary]
        for i, content in added.items():
            self.lengths[i] = len(content.encode())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; a null text has none."""
        parts = [self.cut(t) if t else [] for t in texts]
        known = self.known
        packed = [list(map(known.get, units)) for units in parts]
        gaps = [(row, [i for i, found in enumerate(row) if found is None], units)
                for row, units in zip(packed, parts) if None in row]
        new = list({units[i] for _, places, units in gaps for i in places})
        if new:
            encoded = dict(zip(new, self._encode_units(new)))
            for row, places, units in gaps:
                for i in places:
                    row[i] = encoded[units[i]]
            if len(known) < CAPACITY:
                known.update(encoded)
        return [b"".join(row) for row in packed]

    def _encode_units(self, units: list[str]) -> list[bytes]:
        """Encode distinct units; those that start with white space are encoded many at a time, as one text."""
        out: dict[str, bytes] = {}
        joint = [u for u in units if u[0] in " \n" and not u[-1].isspace()]
        for at in range(0, len(joint), 2000):
            some = joint[at:at + 2000]
            ids = np.array(self._ids(["".join(some)])[0], self.dtype)
            token_ends = np.cumsum(self.lengths[ids])
            unit_ends = np.cumsum([len(u.encode()) for u in some])
            # Unequal if the tokenizer drops characters: then these units are encoded one by one.
            if token_ends[-1:].tolist() == unit_ends[-1:].tolist():
                cuts = ((np.searchsorted(token_ends, unit_ends) + 1) * self.dtype.itemsize).tolist()
                packed = ids.tobytes()
                out.update(zip(some, [packed[a:b] for a, b in zip([0, *cuts], cuts)]))
        rest = [u for u in units if u not in out]
        out.update(zip(rest, [np.array(ids, self.dtype).tobytes() for ids in self._ids(rest)]))
        return [out[u] for u in units]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encoder(definition: str) -> UnitEncoder:
    """One encoder per process, so that what it knows outlives a task."""
    return remember(("units", definition), lambda: UnitEncoder(definition))
