"""Token ids in wavelet matrices: one compressed file per shard that answers queries.

A wavelet matrix stores a sequence as one plane of bits per bit of its values; each plane
orders the sequence by the bits above it. With counts of ones along each plane it gives the
token at any position, how often a token occurs before a position, and where its k-th
occurrence is, without unpacking the sequence.

Documents are written in ascending id order, each followed by an end token, and packed
whole into shards of about `shard_tokens` tokens. A shard is one row of a Parquet table and
fills one file, so that any storage Spark can write holds it and a lost executor only
repeats its own shards.

Defined results: a null text counts as empty and leaves only its end token; rows with equal
ids keep an order fixed by their text; rows without id come first; an empty table writes no
shard and reads back as no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.units import encoder

SHARD_TOKENS = 1 << 20
RANK_BLOCK = 64  # bytes of a plane between two stored counts of ones

SHARD_SCHEMA = """part int, seq int, n_tokens long, alphabet array<int>, zeros array<long>, planes binary,
                  doc_ids array<long>, doc_tokens array<long>"""


class WaveletMatrix:
    """A sequence of unsigned integers as bit planes, highest bit first.

    The values that occur are numbered in order, so there are only as many planes as their
    count needs.
    """

    def __init__(self, length: int, alphabet: np.ndarray, zeros: list[int], planes: list[np.ndarray]):
        self.length = length
        self.alphabet = alphabet
        self.zeros = zeros
        self.planes = planes
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        alphabet = np.flatnonzero(np.bincount(values))
        codes = np.zeros(int(alphabet[-1]) + 1, values.dtype)
        codes[alphabet] = np.arange(len(alphabet))
        width = max(1, (len(alphabet) - 1).bit_length())
        zeros, planes, left = [], [], codes[values]
        for bit in range(width - 1, -1, -1):
            ones = (left & values.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones))
            # Positions instead of masks: taking by position doesn't depend on the bits' order.
            below = np.flatnonzero(~ones)
            zeros.append(len(below))
            left = np.concatenate([left.take(below), left.take(np.flatnonzero(ones))])
        return cls(len(values), alphabet, zeros, planes)

    def to_bytes(self) -> bytes:
        """All planes, compressed."""
        return zstandard.compress(b"".join(p.tobytes() for p in self.planes), 1)

    @classmethod
    def from_bytes(cls, length: int, alphabet: np.ndarray, zeros: list[int], data: bytes) -> WaveletMatrix:
        size = -(-length // 8)
        flat = np.frombuffer(zstandard.decompress(data), np.uint8)
        return cls(length, np.asarray(alphabet), list(zeros), [flat[i * size:(i + 1) * size] for i in range(len(zeros))])

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        dtype = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.length, dtype)
        for bit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~ones)] = out[:zeros]
            above[np.flatnonzero(ones)] = out[zeros:] | dtype(1 << bit)
            out = above
        return self.alphabet.astype(np.uint32).take(out)

    def _rank1(self, level: int, position: int) -> int:
        """Ones of a plane before `position`."""
        if self._ones is None:
            self._ones = []
            for plane in self.planes:
                padded = np.concatenate([plane, np.zeros(-len(plane) % RANK_BLOCK, np.uint8)])
                counts = np.bitwise_count(padded).reshape(-1, RANK_BLOCK).sum(axis=1, dtype=np.int64)
                self._ones.append(np.concatenate([[0], np.cumsum(counts)]))
        byte, bit = divmod(position, 8)
        block = byte // RANK_BLOCK
        count = int(self._ones[level][block])
        count += int(np.bitwise_count(self.planes[level][block * RANK_BLOCK:byte]).sum(dtype=np.int64))
        return count + (int(self.planes[level][byte] >> (8 - bit)).bit_count() if bit else 0)

    def access(self, position: int) -> int:
        """The value at `position`."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[position >> 3] >> (7 - (position & 7))) & 1
            ones = self._rank1(level, position)
            position = self.zeros[level] + ones if bit else position - ones
            value = value << 1 | bit
        return int(self.alphabet[value])

    def _narrow(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of the value with code `value` before `end` lie below the last plane."""
        start = 0
        for level in range(len(self.planes)):
            ones = self._rank1(level, start), self._rank1(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + ones[0], self.zeros[level] + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often `value` occurs before `end` (by default in all)."""
        code = int(np.searchsorted(self.alphabet, value))
        if code == len(self.alphabet) or self.alphabet[code] != value:
            return 0
        start, stop = self._narrow(code, self.length if end is None else end)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """Position of occurrence `k` (from 0) of `value`."""
        if not 0 <= k < self.rank(value):
            raise IndexError(f"value {value} has {self.rank(value)} occurrences")
        value = int(np.searchsorted(self.alphabet, value))
        start, _ = self._narrow(value, self.length)
        position = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = bool(value >> (len(self.planes) - 1 - level) & 1)
            wanted = position - self.zeros[level] if one else position
            position = self._select_bit(level, one, wanted)
        return position

    def _select_bit(self, level: int, one: bool, k: int) -> int:
        """Position of bit number `k` of its kind in a plane, by halving on the counts."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            ones = self._rank1(level, middle + 1)
            if (ones if one else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low


def write_shards(docs: DataFrame, path: str, definition: str, end_token: int = 0,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode `docs` (doc_id, text; other columns are ignored) and write their shards to `path`."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(definition)  # a vocabulary file: a few MB
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text"))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer.value)
        end = np.array([end_token], encode.dtype).tobytes()
        part, seq, size, ids, kept = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = batch.iloc[at:at + 512]
                for doc_id, packed in zip(rows["doc_id"], encode.encode(rows["text"].tolist())):
                    ids.append(None if pd.isna(doc_id) else int(doc_id))
                    kept.append(packed + end)
                    size += len(kept[-1]) // encode.dtype.itemsize
                    if size >= shard_tokens:
                        yield _shard(part, seq, ids, kept, encode.dtype)
                        seq, size, ids, kept = seq + 1, 0, [], []
        if ids:
            yield _shard(part, seq, ids, kept, encode.dtype)

    (ordered.mapInPandas(shards, SHARD_SCHEMA).write.mode("errorifexists")
     .option("maxRecordsPerFile", 1).option("compression", "uncompressed").parquet(path))


def _shard(part: int, seq: int, ids: list, packed: list[bytes], dtype: np.dtype) -> pd.DataFrame:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(packed), dtype))
    return pd.DataFrame({
        "part": [part], "seq": [seq], "n_tokens": [matrix.length], "alphabet": [matrix.alphabet.astype(np.int32)],
        "zeros": [matrix.zeros], "planes": [matrix.to_bytes()],
        "doc_ids": [ids], "doc_tokens": [[len(p) // dtype.itemsize for p in packed]]})


def open_shard(row) -> WaveletMatrix:
    """The matrix of one shard row."""
    return WaveletMatrix.from_bytes(row.n_tokens, row.alphabet, list(row.zeros), row.planes)


def _tokens_before(shards: DataFrame) -> DataFrame:
    """part, seq and `before`, the tokens of all earlier shards: sums per part first, then within a part."""
    sizes = shards.select("part", "seq", "n_tokens")
    parts = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
             .select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("earlier")))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("seq")) - F.col("n_tokens")
    return (sizes.withColumn("inside", inside).join(parts, "part")
            .select("part", "seq", (F.col("inside") + F.col("earlier")).alias("before")))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards back: doc_id, start, n_tokens (with the end token), ids_crc32.

    `start` counts the tokens of all documents before; `ids_crc32` is the CRC-32 of the ids
    as little-endian 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tokens = open_shard(row).values().astype("<u4", copy=False)
                ends = np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                yield pd.DataFrame({
                    "part": row.part, "seq": row.seq,
                    "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64"),
                    "inside": starts, "n_tokens": row.doc_tokens,
                    "ids_crc32": [zlib.crc32(tokens[a:b]) for a, b in zip(starts, ends)]})

    read = shards.mapInPandas(documents, "part int, seq int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return (read.join(_tokens_before(shards), ["part", "seq"])
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often `token` occurs in each shard, from its planes alone."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"part": batch["part"], "seq": batch["seq"],
                                "occurrences": [open_shard(r).rank(token) for r in batch.itertuples()]})

    return (shards.select("part", "seq", "n_tokens", "alphabet", "zeros", "planes")
            .mapInPandas(counts, "part int, seq int, occurrences long"))
