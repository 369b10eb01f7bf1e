"""Hashes of word runs ("shingles"), computed for a whole text at once."""

from __future__ import annotations

import numpy as np

# Bytes that belong to words: ASCII letters and digits, and all of any other character.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_FIRST_POWERS = _powers(256)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in order; upper and lower case are equal."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    inside = _IN_WORD[data]
    letters = np.flatnonzero(inside)
    if not len(letters):
        return np.empty(0, np.uint64)
    starts = np.flatnonzero(np.diff(letters, prepend=-2) != 1)
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    powers = _FIRST_POWERS if longest <= len(_FIRST_POWERS) else _powers(longest)
    return mix(np.add.reduceat((data[letters] + np.uint64(1)) * powers[place], starts))


def shingle_hashes(text: str | None, words: int = 5) -> np.ndarray:
    """One 64-bit hash per run of `words` words; a shorter text is one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    count = max(1, len(hashes) - words + 1)
    out = np.zeros(count, np.uint64)
    for i in range(min(words, len(hashes))):
        out = out * _BASE + hashes[i:i + count]
    return mix(out)
