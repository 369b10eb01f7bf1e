"""Exact token counts at every prefix of a text.

How many tokens do the first n characters make? Merges reach back, so the answer isn't a
running sum of the whole text's tokens. But every prefix of a piece ends in one certain
token, and what stands before that token is itself a shorter prefix: the count at a
position is the count before its last token, plus one. Which token comes last follows from
the one before it, since two tokens stand side by side in an encoding exactly if the two
alone encode to themselves.

The counts are kept as one signed byte per character, the change from the prefix before.
Their sum is the token count of the whole text, and with them a cut to a token budget needs
no further encoding (`count_at`, `longest_within`).

Texts repeat most of their words, so the changes within a word are worked out once, whatever
punctuation follows it. The last token is sought only among the tokens that end at a position.

Defined results: a null or empty text has no tokens. Strings of special tokens inside a text
are special tokens, as the tokenizer reads them by default.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.units import LATIN, UNIT, WHITE_RUN, load, plain_marks

# Units, and pairs of tokens, remembered per process; the limit never changes a result.
CAPACITY = 1_500_000

# The characters by which a byte-level vocabulary writes bytes: visible Latin-1 ones stand for themselves.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_ALPHABET = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


def tokens_at_ends(vocabulary: set[str]) -> dict[str, tuple[str, ...]]:
    """For each start of a token, the tokens that it ends with, longest first."""
    found: dict[str, tuple[str, ...]] = {"": ()}
    for start in sorted({t[:n] for t in vocabulary for n in range(1, len(t) + 1)}, key=len):
        shorter = start[1:]
        while shorter not in found:
            shorter = shorter[1:]
        found[start] = ((start,) if start in vocabulary else ()) + found[shorter]
    return found


def at_characters(counts: list[int], text: str) -> list[int]:
    """Counts after each character of a text, from those after 0, 1, ... of its bytes."""
    if len(counts) == len(text) + 1:
        return counts[1:]
    return [counts[end] for end in accumulate(len(c.encode("utf-8")) for c in text)]


class PrefixCounter:
    """Token counts of all prefixes, with what was worked out for frequent units."""

    def __init__(self, definition: str):
        self.tokenizer = load(definition)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [t.content for t in added]
        self.ending = tokens_at_ends({t for t in self.tokenizer.get_vocab() if t not in self.special})
        # A word that is one piece, since the unit ends there or a mark follows (no unit has a line end after a word).
        self.word = re.compile(f" ?[{LATIN}]+(?![^\\n{plain_marks(self.special)}])")
        self.known: dict[str, bytes] = {}
        self.beside = lru_cache(maxsize=CAPACITY)(self._beside)

    def _beside(self, before: str, token: str) -> bool:
        """Whether `before` and `token` stay as they are when encoded together."""
        found = self.tokenizer.model.tokenize(before + token)
        return len(found) == 1 + bool(before) and found[-1].value == token

    def piece(self, piece: str) -> list[int]:
        """Token counts at the prefixes of a piece, given in the tokenizer's byte alphabet."""
        counts, last = [0], [""]
        ending, beside = self.ending, self.beside
        reached = ""  # the longest start of a token that ends here
        for end, character in enumerate(piece, 1):
            reached += character
            while reached not in ending:
                reached = reached[1:]
            for token in ending[reached]:
                before = end - len(token)
                if beside(last[before], token):
                    break
            else:
                raise ValueError("the tokenizer lacks a token for a single byte")
            counts.append(counts[before] + 1)
            last.append(token)
        return counts

    def _pieces(self, text: str) -> list[int]:
        """Counts at each character of a text whose pieces stay the same in every prefix."""
        out, before = [], 0
        for piece, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            counts = self.piece(piece)
            out += [before + c for c in at_characters(counts, text[start:end])]
            before += counts[-1]
        return out

    def unit(self, unit: str) -> list[int]:
        """Counts at each character of white space followed by other characters."""
        special = min((s for s in self.special if s in unit), key=unit.index, default=None)
        if special:
            at = unit.index(special)
            head = self.unit(unit[:at]) if at else []
            # A cut inside the special token leaves plain text that may merge with what is before.
            last, (open_piece, _) = self.tokenizer.pre_tokenizer.pre_tokenize_str(unit[:at])[-1] if at else ("", (0, 0))
            closed = head[-1] - self.piece(last)[-1] if at else 0
            inner = [closed + len(self.tokenizer.encode(unit[open_piece:at + n], add_special_tokens=False).ids)
                     for n in range(1, len(special))]
            done = (head[-1] if head else 0) + 1
            rest = unit[at + len(special):]
            return head + inner + [done] + [done + c for c in (self.unit(rest) if rest else [])]
        spaces = len(WHITE_RUN.match(unit)[0])
        if spaces < 2:
            return self._pieces(unit)
        # At the end of a prefix a run of white space is one piece; once text follows, its
        # last character goes with that text or stands alone.
        return self._pieces(unit[:spaces]) + self._pieces(unit)[spaces:]

    def _unit_changes(self, unit: str) -> bytes:
        """The changes within a unit, remembered for it and for the word it starts with."""
        found = self.known.get(unit)
        if found is None:
            word = self.word.match(unit)
            if word and word.end() < len(unit):
                found = self._unit_changes(word[0]) + self._unit_changes(unit[word.end():])
            else:
                if word:
                    piece = unit.encode("utf-8").decode("latin-1").translate(BYTE_ALPHABET)
                    counts = at_characters(self.piece(piece), unit)
                else:
                    counts = self.unit(unit)
                found = bytes([(b - a) & 255 for a, b in zip([0, *counts], counts)])
            if len(self.known) < CAPACITY:
                self.known[unit] = found
        return found

    def changes(self, text: str | None) -> bytes:
        """The change of the count at each character, one signed byte each."""
        if not text:
            return b""
        units = UNIT.findall(text)
        found = list(map(self.known.get, units))
        if None in found:
            found = [self._unit_changes(u) if f is None else f for u, f in zip(units, found)]
        return b"".join(found)


@lru_cache(maxsize=2)
def counter(definition: str) -> PrefixCounter:
    """One counter per definition and process, so that what it knows outlives a task."""
    return PrefixCounter(definition)


def counts_at_prefixes(changes: bytes) -> np.ndarray:
    """Token counts after 1, 2, ... characters."""
    return np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64)


def count_at(changes: bytes, characters: int) -> int:
    """Tokens of the first `characters` characters."""
    return int(np.frombuffer(changes[:max(0, characters)], np.int8).sum(dtype=np.int64))


def longest_within(changes: bytes, budget: int) -> int:
    """The most characters from the start that make at most `budget` tokens."""
    fitting = np.flatnonzero(counts_at_prefixes(changes) <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def prefix_counts(spark: SparkSession, text: Column, definition: str, budget: int = 512) -> Column:
    """Struct of `n_tokens`, `fitting` (characters of the longest start within `budget` tokens) and `prefix_changes`.

    `prefix_changes` answers the same for any other budget or place (see `count_at`, `longest_within`).
    """
    tokenizer = spark.sparkContext.broadcast(definition)  # a vocabulary file: a few MB

    @F.pandas_udf("n_tokens long, fitting long, prefix_changes binary")
    def counted(texts: pd.Series) -> pd.DataFrame:
        prefixes = counter(tokenizer.value)  # once per batch: each task compares another copy of the definition
        changes = [prefixes.changes(t) for t in texts]
        return pd.DataFrame({"n_tokens": [count_at(c, len(c)) for c in changes],
                             "fitting": [longest_within(c, budget) for c in changes], "prefix_changes": changes})

    return counted(text)
