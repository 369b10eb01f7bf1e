"""Text quality from compression: which dictionary squeezes a text better?

Two zstandard dictionaries are built, one from text labelled good and one from text
labelled bad. Every text is cut into blocks, each block is compressed with both
dictionaries, and the normalised difference of the two total sizes says which kind of
text it resembles. A logistic curve fitted on labelled rows that built no dictionary turns
that difference into a probability.

Defined results: a null or empty text holds no evidence and gets the difference 0; with
only one label present (or none) there is nothing to compare and every score is the share
of good labels (0.5 without labels).
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.samples import piece, sample
from churnlens.llm.worker_memory import remember

BLOCK_BYTES = 512
LEVEL = 9


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the logistic weights over what they make of a text."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]  # of the difference, the log size per byte, and 1

    def measure(self, text: str | None) -> tuple[float, float]:
        """((size with bad - size with good) / their sum, log of the smaller size per byte)."""
        data = (text or "").encode("utf-8", "replace")
        if not data or not self.good or not self.bad:
            return 0.0, 0.0
        good, bad = remember(("compressors", self.good, self.bad), lambda: (_compressor(self.good), _compressor(self.bad)))
        by_good = by_bad = 0
        for start in range(0, len(data), BLOCK_BYTES):
            block = data[start:start + BLOCK_BYTES]
            by_good += len(good.compress(block))
            by_bad += len(bad.compress(block))
        return (by_bad - by_good) / (by_bad + by_good), math.log(min(by_good, by_bad) / len(data))

    def probabilities(self, texts: Iterable[str | None]) -> np.ndarray:
        measured = np.array([(*self.measure(t), 1.0) for t in texts], dtype=float).reshape(-1, 3)
        return _sigmoid(measured @ np.array(self.weights))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor with a dictionary, without headers that say nothing of the text."""
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _dictionary(texts: list[str], size: int, seed: int) -> bytes:
    """A dictionary of at most `size` bytes: from each text as much, from a seeded place."""
    rng = np.random.default_rng(seed)
    blocks = [t.encode("utf-8", "replace") for t in texts if t]
    if not blocks:
        return b""
    share = max(64, size // len(blocks))
    starts = [rng.integers(max(1, len(b) - share + 1)) for b in blocks]
    return b"\n".join(b[at:at + share] for b, at in zip(blocks, starts))[-size:]


def _logistic(rows: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton's method with a light ridge."""
    w = np.zeros(rows.shape[1])
    ridge = 1e-3 * np.eye(len(w))
    for _ in range(50):
        p = _sigmoid(rows @ w)
        step = np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + ridge,
                               rows.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000,
        sample_chars: int = 10_000, dictionary_bytes: int = 256 * 1024, seed: int = 1) -> CompressionClassifier:
    """Fit on the texts of `docs` (doc_id, text) that `labels` (doc_id, label 0/1) marks.

    At most `sample_rows` texts of each label reach the driver, and of longer ones
    `sample_chars` characters from a seeded place. Half of them fill the dictionaries, the
    other half place the curve.
    """
    labels = labels.select("doc_id", "label").where(F.col("label").isin(0, 1))
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = reduce(DataFrame.unionByName, [sample(labels.where(F.col("label") == n), sample_rows, seed) for n in (0, 1)])
    texts = (docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "label", piece(F.col("text"), sample_chars, seed).alias("text"))
             .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "text").collect())
    picked = {label: [r.text for r in texts if r.label == label] for label in (0, 1)}
    bad, good = counts.get(0, 0), counts.get(1, 0)
    prior = math.log((good + 0.5) / (bad + 0.5))
    if not picked[0] or not picked[1]:
        return CompressionClassifier(b"", b"", (0.0, 0.0, prior if bad or good else 0.0))
    model = CompressionClassifier(_dictionary(picked[1][::2], dictionary_bytes, seed),
                                  _dictionary(picked[0][::2], dictionary_bytes, seed), (0.0, 0.0, 0.0))
    held = {label: picked[label][1::2] or picked[label] for label in (0, 1)}
    rows = np.array([(*model.measure(t), 1.0) for label in (0, 1) for t in held[label]])
    weights = _logistic(rows, np.repeat([0.0, 1.0], [len(held[0]), len(held[1])]))
    # The sample holds the labels in another proportion than the rows; move the curve back.
    weights[2] += prior - math.log(len(held[1]) / len(held[0]))
    return CompressionClassifier(model.good, model.bad, tuple(map(float, weights)))


def score(text: Column, model: CompressionClassifier) -> Column:
    """Probability (0 to 1) that a text would be labelled good, as a column."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(texts))

    return scores(text)
