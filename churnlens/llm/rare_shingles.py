"""Find which texts can be alike at all, by their rarest shingles.

Put the shingles of all texts in one order, rare ones first. Take of each text the first ones,
until the rest weighs less than `threshold` times the whole text. Two texts whose weighted
Jaccard similarity reaches the threshold then have one of these in common: if not, all that
they share would lie in the rest of one of them, and would weigh too little. So texts that
share only what many others hold too never meet, however many they are.

The order decides only how few texts meet, not which pairs are found. So rarity is counted in
`CELLS` cells, each shared by the shingles with equal first bits: a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.shingles import shingle_hashes

CELL_BITS = 20
CELLS = 1 << CELL_BITS


def cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def texts_per_cell(texts: DataFrame) -> np.ndarray:
    """For each cell, how many of the texts (column text) hold a shingle of it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                held[np.unique(cells(shingle_hashes(text)))] += 1
        there = np.flatnonzero(held)
        yield pd.DataFrame({"cell": there.astype(np.int32), "texts": held[there]})

    found = (texts.select("text").mapInPandas(count, "cell int, texts long")
             .groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow())
    out = np.zeros(CELLS, np.int64)
    out[found["cell"].to_numpy()] = found["texts"].to_numpy()
    return out


def rarest(found: np.ndarray, weights: np.ndarray, held: np.ndarray, threshold: float) -> np.ndarray:
    """The rarest shingles of a text, without those that no other text holds."""
    texts = held[cells(found)]
    order = np.lexsort((found, texts))
    rest = weights.sum() - np.cumsum(weights[order])
    # The margin covers rounding.
    first = order[:int((rest >= (threshold - 1e-6) * weights.sum()).sum()) + 1]
    return found[first[texts[first] > 1]]


def by_rarest(texts: DataFrame, weights, threshold: float) -> DataFrame:
    """(node, key) for each of the rarest shingles of `texts` (node, text); `weights` is a broadcast weighing."""
    held = texts.sparkSession.sparkContext.broadcast(texts_per_cell(texts))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weigh = weights.value
        for batch in batches:
            found = [rarest(*weigh(text), held.value, threshold).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "keys": found})

    return texts.mapInPandas(keys, "node binary, keys array<long>").select("node", F.explode("keys").alias("key"))
