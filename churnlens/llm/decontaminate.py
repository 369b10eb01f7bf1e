"""Find benchmark items inside documents, copied with up to a share of edits.

If an item was copied with at most k edits and is cut into k + 1 pieces, one piece was
copied unchanged. So one pass with an automaton of all pieces finds every place that can
hold an item, and Myers' bit-parallel distance decides there. Upper and lower case and kinds
of white space count as equal.

Items of fewer than `MIN_CHARS` characters are too short for edits: they count only where the
text holds them exactly, as whole words.

The benchmark is read in blocks of bounded size; each block is one automaton, sent to the
executors, which reads all documents.

Defined results: a null or empty text holds no item; null and blank items are never
reported; items with equal texts are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.edits import _masks, search

ERROR_RATE = 0.08
MIN_CHARS = 40
BLOCK_CHARS = 8_000_000

SCHEMA = "doc_id long, item_id long, distance int, start long, end long"


def normalise(text: str | None) -> str:
    """Lower case with plain blanks, as long as the text itself, so that positions stay."""
    if not text:
        return ""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    return low.replace("\n", " ").replace("\t", " ").replace("\r", " ").replace("\xa0", " ")


class ItemFinder:
    """The pieces of some items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        self.items = [(item_id, normalise(text)) for item_id, text in items]
        self.budget = [int(len(text) * error_rate) if len(text) >= MIN_CHARS else 0 for _, text in self.items]
        self.masks = [_masks(text) for _, text in self.items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, ((_, text), budget) in enumerate(zip(self.items, self.budget)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        if places:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, distance, start, end) of the nearest copy of each item that `text` holds."""
        if not self.items or not text:
            return []
        text = normalise(text)
        tried: set[tuple[int, int]] = set()
        best: dict[int, tuple[int, int]] = {}
        for last, where in self.pieces.iter(text):
            for number, end in where:
                start = last + 1 - end
                if (number, start) in tried or best.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                item, budget = self.items[number][1], self.budget[number]
                if len(item) < MIN_CHARS:
                    if not (text[start - 1:start].isalnum() or text[last + 1:last + 2].isalnum()):
                        best[number] = (0, last + 1)
                    continue
                low = max(0, start - budget)
                edits, stop = search(item, text[low:start + len(item) + budget], self.masks[number])
                if edits <= budget and (number not in best or edits < best[number][0]):
                    best[number] = (edits, low + stop)
        return [(self.items[number][0], edits, self._start(number, text, edits, end), end)
                for number, (edits, end) in best.items()]

    def _start(self, number: int, text: str, edits: int, end: int) -> int:
        """Where the copy that ends at `end` begins: the search run backwards from there."""
        item = self.items[number][1]
        before = text[max(0, end - len(item) - edits):end]
        return end - search(item[::-1], before[::-1])[1] if edits else end - len(item)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in lists of at most BLOCK_CHARS characters (or one item)."""
    rows = (benchmark.select(F.col("item_id").cast("long"), "text")
            .where(F.col("text").rlike(r"\S")).dropDuplicates())
    block, size = [], 0
    for item_id, text in rows.toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def find_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document and benchmark item that it holds, with the place and its edits.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def scan(block: list[tuple[int, str]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(sent.value, error_rate)
            for batch in batches:
                found = [(doc_id, *hit) for doc_id, text in batch.itertuples(index=False) for hit in finder.find(text)]
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(f[0]) else int(f[0]) for f in found], "Int64"),
                    "item_id": pd.array([f[1] for f in found], "Int64"),
                    **{c: [f[i] for f in found] for i, c in ((2, "distance"), (3, "start"), (4, "end"))}})

        return texts.mapInPandas(rows, SCHEMA)

    return reduce(DataFrame.unionByName, [scan(block) for block in _blocks(benchmark)])


def is_clean(text, benchmark: DataFrame, error_rate: float = ERROR_RATE):
    """Column that is true where `text` holds no benchmark item."""
    clean = F.lit(True)
    for block in _blocks(benchmark):
        clean = clean & _lacks(text, benchmark.sparkSession.sparkContext.broadcast(block), error_rate)
    return clean


def _lacks(text, sent, error_rate: float):
    finders: list[ItemFinder] = []

    @F.pandas_udf("boolean")
    def lacks(texts: pd.Series) -> pd.Series:
        if not finders:
            finders.append(ItemFinder(sent.value, error_rate))
        return pd.Series([not finders[0].find(t) for t in texts], dtype=bool)

    return lacks(text)
