"""Fingerprints that stay alike when a text is edited.

A rolling hash over the last seven bytes decides where a chunk ends, so boundaries move with
the content and an edit only disturbs the chunks it touches. Each chunk leaves one character
of its hash. The mean chunk length is a power of two times three, picked so that a text of
any length leaves up to 64 characters; a second signature at twice that length lets texts of
different sizes be compared. Likeness is one minus the edit distance of two signatures of
equal chunk length over the longer one's length.

Defined results: a null text counts as empty, whose fingerprint is "3::"; equal texts have
equal fingerprints and likeness 1; fingerprints without a chunk length in common have
likeness 0, and so have signatures without any run of `COMMON` equal characters, which
chance alone explains.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.edits import distance

WINDOW = 7
SMALLEST = 3
LENGTH = 64
COMMON = 5
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# Ranges per shuffle partition; several even out what hashing deals to each.
RANGES_PER_PARTITION = 8


def fingerprint(text: str | None) -> str:
    """`chunk length:signature:signature at twice the length`."""
    data = (text or "").encode("utf-8", "replace")
    values = np.frombuffer(data, np.uint8)
    if not len(values):
        return f"{SMALLEST}::"
    rolling = np.zeros(len(values), np.uint32)
    for back in range(min(WINDOW, len(values))):
        rolling[back:] = rolling[back:] + values[:len(values) - back] * np.uint32(pow(0x01000193, back + 1, 1 << 32))
    rolling ^= rolling >> np.uint32(15)
    size = SMALLEST
    while size * LENGTH < len(data):
        size *= 2
    while True:
        ends = np.flatnonzero(rolling % np.uint32(size) == size - 1)
        if len(ends) >= LENGTH // 2 or size == SMALLEST:
            break
        size //= 2
    double = ends[rolling[ends] % np.uint32(2 * size) == 2 * size - 1]
    return f"{size}:{_signature(data, ends, LENGTH)}:{_signature(data, double, LENGTH // 2)}"


def _signature(data: bytes, ends: np.ndarray, most: int) -> str:
    """One character per chunk; the last takes the rest of the text."""
    cuts = [0, *(ends[:most - 1] + 1).tolist()]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    return "".join(ALPHABET[zlib.crc32(data[a:b]) & 63] for a, b in zip(cuts, cuts[1:]))


def likeness(a: str, b: str) -> float:
    """0 to 1 for two fingerprints."""
    if a == b:
        return 1.0
    (size_a, one_a, two_a), (size_b, one_b, two_b) = a.split(":"), b.split(":")
    by_size_a, by_size_b = {int(size_a): one_a, 2 * int(size_a): two_a}, {int(size_b): one_b, 2 * int(size_b): two_b}
    return max((_alike(by_size_a[s], by_size_b[s]) for s in by_size_a.keys() & by_size_b.keys()), default=0.0)


def _alike(a: str, b: str) -> float:
    run = min(COMMON, len(a), len(b))
    parts = {a[i:i + run] for i in range(len(a) - run + 1)}
    if not run or not any(b[i:i + run] in parts for i in range(len(b) - run + 1)):
        return 0.0
    return 1 - distance(a, b) / max(len(a), len(b))


def _with_following(docs: DataFrame, work, schema: str) -> DataFrame:
    """Apply `work(doc_id, text, next_text)` to each document and the one after it.

    Documents follow each other in descending id, the first after the last. They are dealt
    into ranges of ids, and the first document of every range is also sent to the range
    before it: each text moves once, and no task needs more than two texts at a time.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"))
    # Every partition of sorted ids names its own cuts, so that no task sees the ids of others.
    shares = F.array(*[F.lit(i / RANGES_PER_PARTITION) for i in range(1, RANGES_PER_PARTITION + 1)])
    named = (ids.repartitionByRange(partitions, "key").withColumn("part", F.spark_partition_id())
             .groupBy("part").agg(F.percentile_approx("key", shares, 1000).alias("cuts")).collect())
    cuts = np.unique(np.array([c for r in named for c in r.cuts], np.int64))[:-1]

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, keys.to_numpy(np.int64)), dtype="int32")

    firsts = sorted((r[0], r[1]) for r in
                    ids.groupBy(range_of("key").alias("range")).agg(F.max("key")).collect())
    before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def targets(keys: pd.Series) -> pd.Series:
        own = len(cuts) - np.searchsorted(cuts, keys.to_numpy(np.int64))
        return pd.Series([[r, before[k]] if k in before else [r] for r, k in zip(own.tolist(), keys.tolist())])

    dealt = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63))))
             .select("doc_id", "text", "key", F.posexplode(targets("key")).alias("extra", "range"))
             .repartition(partitions, "range")
             .sortWithinPartitions("range", "extra", F.desc("key"), "text")
             .select("doc_id", "text", "extra", "range"))

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, extra, within in batch.itertuples(index=False):
                if held and held[2] == within:
                    out.append(work(held[0], held[1], text))
                held = None if extra else (doc_id, text, within)
            if out:
                yield pd.DataFrame(out)

    return dealt.mapInPandas(pairs, schema)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the text with its second half replaced, and compare.

    `docs` needs doc_id and text; other columns are ignored. The last half of the characters
    (rounded down) is replaced by the first as many of the next document. `near_edited` is
    the likeness to the edited text, `near_next` that to the next document.
    """

    def work(doc_id, text: str, following: str) -> dict:
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        own, changed = fingerprint(text), fingerprint(edited)
        return {"doc_id": doc_id, "n_chars": len(text),
                "edited_sha256": hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                "fingerprint": own, "edited_fingerprint": changed,
                "near_edited": likeness(own, changed), "near_next": likeness(own, fingerprint(following))}

    return _with_following(docs, work, """doc_id long, n_chars long, edited_sha256 string, fingerprint string,
                                          edited_fingerprint string, near_edited double, near_next double""")
