"""Group near-duplicate texts by weighted MinHash over TF-IDF shingles.

A text is the bag of its runs of five words, each weighted by how often it occurs in the text
and how few documents share it. Improved consistent weighted sampling draws `SAMPLES` samples
per text, such that two texts draw the same sample with the probability of their weighted
Jaccard similarity. Texts that agree on all samples of a band are candidates; the similarity
of every candidate pair is then computed from the texts themselves, and the pairs that reach
the threshold are joined into groups.

Equal texts are one text here, however many rows hold them. In a band's bucket of up to
`SMALL` texts all pairs are candidates. In a larger one, all texts are first compared with its
most central text (the one with most company in all its buckets), which ties most of a group
together. Texts of a bucket that are still in different groups meet next by their rarest
shingles (see `rare_shingles`), of which any two texts at the threshold share one. Texts that
have only a common passage in each other's company share none, so they cost no pairs. Where more
than `SMALL` texts of several groups share a rarest shingle, the pairs of these texts in their
buckets are compared by blocks of about `BLOCK` texts. No task ever holds a group.

Document shares are counted over all documents, exactly, for every shingle in at least
`COMMON_SHARE` of them; rarer ones weigh as if in just that share. To find them, each block of
documents reports the shingles in a quarter of that share of its rows. What a shingle lacks
in these reports is less than that quarter, so all that reach three quarters of the share are
counted in a second pass. The list is bounded by the mean shingles of a text over the share.

Defined results: a null text counts as empty, and empty texts are equal to each other; a text
of fewer than five words is one shingle; rows without doc_id get the class of their text if
others have it, else none (null); rows with equal ids but different texts are told apart by
text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import components
from churnlens.llm.rare_shingles import by_rarest
from churnlens.llm.shingles import mix, shingle_hashes
from churnlens.session import shuffles_freed

THRESHOLD = 0.8
BANDS, ROWS = 16, 5
SAMPLES = BANDS * ROWS
SMALL = 16
BLOCK = 128
COMMON_SHARE = 0.01
# Documents, and shingles, that are counted together; fewer documents than PART_DOCS get no task of their own.
BLOCK_DOCS, BLOCK_SHINGLES, PART_DOCS = 4000, 8_000_000, 500
# Share of equal samples below which a pair cannot plausibly reach the threshold: five
# standard deviations of the estimate.
FAR = THRESHOLD - 5 * (THRESHOLD * (1 - THRESHOLD) / SAMPLES) ** 0.5

LEVELS = 32  # quantised weights: quarter powers of two
CELLS = 1 << 16


class ShingleWeights:
    """TF-IDF weights: 1 + ln(count in the text), times 1 (in all documents) to 2 (rare)."""

    def __init__(self, common: dict[int, float]):
        """`common`: the share of documents of each common shingle, by signed 64-bit hash."""
        hashes = np.array(list(common), np.int64).view(np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        share = np.clip(np.array(list(common.values()), float)[order], COMMON_SHARE, 1)
        self.idf = 1 + np.log(share) / np.log(COMMON_SHARE)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles in ascending order, and their weights."""
        found, counts = np.unique(shingle_hashes(text), return_counts=True)
        idf = np.full(len(found), 2.0)
        if len(self.hashes) and len(found):
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            known = self.hashes[at] == found
            idf[known] = self.idf[at[known]]
        return found, (1 + np.log(counts)) * idf


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the sum of lesser weights over the sum of greater ones."""
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][in_a], b[1][in_b]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def overlaps(bags: list[tuple[np.ndarray, np.ndarray]], first: int) -> np.ndarray:
    """Sums of lesser weights of each of the first `first` bags with each of the others.

    A weight is cut into steps at all weights that its shingle has in any bag. The steps that
    two bags share then add up to the lesser weight, which makes the sums a matrix product.
    """
    bag = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    shingle, weight = (np.concatenate([b[i] for b in bags]) for i in (0, 1))
    order = np.lexsort((weight, shingle))
    bag, shingle, weight = bag[order], shingle[order], weight[order]
    new_shingle = np.diff(shingle, prepend=~shingle[:1]) != 0
    new_step = new_shingle | (np.diff(weight, prepend=0) != 0)
    step = np.cumsum(new_step) - 1
    lowest = np.maximum.accumulate(np.where(new_shingle, step, 0))
    height = np.diff(weight[new_step], prepend=0)
    height[step[new_shingle]] = weight[new_shingle]
    count = step - lowest + 1
    column = np.repeat(lowest - np.cumsum(count) + count, count) + np.arange(count.sum())
    row = np.repeat(bag, count)
    # Only steps on both sides count.
    both = (np.bincount(column[row < first], minlength=len(height)) > 0) & (np.bincount(column[row >= first], minlength=len(height)) > 0)
    row, column = row[both[column]], (np.cumsum(both) - 1)[column[both[column]]]
    height = height[both]
    out = np.zeros((first, len(bags) - first))
    for start in range(0, len(height), 4096):
        here = (column >= start) & (column < start + 4096)
        held = np.zeros((len(bags), min(4096, len(height) - start)), np.float32)
        held[row[here], column[here] - start] = 1
        out += (held[:first] * height[start:start + 4096].astype(np.float32)) @ held[first:].T
    return out


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each weight level and cell: ln a and t of consistent weighted sampling; cell multipliers.

    A shingle's random numbers r, c (gamma) and beta (uniform) for a sample are those of the
    cell that a hash of both picks.
    """
    rng = np.random.default_rng(20)
    r, c = rng.gamma(2, 1, CELLS), rng.gamma(2, 1, CELLS)
    beta = rng.uniform(0, 1, CELLS)
    log_weight = np.log(2) / 4 * np.arange(LEVELS)[:, None]
    t = np.floor(log_weight / r + beta)
    log_a = np.log(c) - r * (t - beta) - r
    multipliers = rng.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return log_a.astype(np.float32).ravel(), t.astype(np.int32).ravel(), multipliers


def draw_samples(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SAMPLES 64-bit samples of a weighted set that has at least one element."""
    log_a, steps, multipliers = _tables()
    level = np.clip(np.rint(4 * np.log2(weights)), 0, LEVELS - 1).astype(np.int64) * CELLS
    best = np.full(SAMPLES, np.inf, np.float32)
    out = np.zeros(SAMPLES, np.uint64)
    columns = np.arange(SAMPLES)
    for start in range(0, len(found), 4096):
        part = found[start:start + 4096]
        cell = (part[:, None] * multipliers >> np.uint64(48)).astype(np.int64) + level[start:start + 4096, None]
        value = log_a[cell]
        row = value.argmin(axis=0)
        least = value[row, columns]
        better = least < best
        best[better] = least[better]
        drawn = part[row] + steps[cell[row, columns]].astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
        out[better] = drawn[better]
    return mix(out)


def common_shingles(docs: DataFrame) -> dict[int, float]:
    """Share of documents of each shingle that at least COMMON_SHARE of all documents hold."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for text in batch["text"]:
                held.append(np.unique(shingle_hashes(text)))
                size += len(held[-1])
                if len(held) == BLOCK_DOCS or size > BLOCK_SHINGLES:
                    yield frequent(held)
                    held, size = [], 0
        if held:
            yield frequent(held)

    def frequent(held: list[np.ndarray]) -> pd.DataFrame:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts >= COMMON_SHARE / 4 * len(held)
        return pd.DataFrame({"shingle": found[often].view(np.int64), "docs": counts[often]})

    total = docs.count()
    # Small partitions are read together: a block of few documents would report all it has.
    texts = docs.select("text")
    likely = (texts.coalesce(max(1, total // PART_DOCS)).mapInPandas(blocks, "shingle long, docs long")
              .groupBy("shingle").agg(F.sum("docs").alias("docs"))
              .where(F.col("docs") >= 0.75 * COMMON_SHARE * total).select("shingle").collect())
    if not likely:
        return {}
    wanted = docs.sparkSession.sparkContext.broadcast(np.sort(np.array([r.shingle for r in likely], np.int64).view(np.uint64)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        among = wanted.value
        held = np.zeros(len(among), np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = shingle_hashes(text)
                at = np.minimum(np.searchsorted(among, found), len(among) - 1)
                held[np.unique(at[among[at] == found])] += 1
        there = held > 0
        yield pd.DataFrame({"shingle": among[there].view(np.int64), "docs": held[there]})

    rows = (texts.mapInPandas(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
            .where(F.col("docs") >= COMMON_SHARE * total).collect())
    return {r.shingle: r.docs / total for r in rows}


def sketch(docs: DataFrame, weights) -> DataFrame:
    """doc_id, node (the text's 128-bit hash), its samples (16 bits of each) and band keys."""

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weigh = weights.value
        order = np.uint64(0x9FB21C651E98DF25) ** np.arange(ROWS, dtype=np.uint64)
        for batch in batches:
            nodes, samples, bands = [], [], []
            for text in batch["text"]:
                found, weight = weigh(text)
                drawn = draw_samples(found, weight) if len(found) else np.zeros(0, np.uint64)
                nodes.append(hashlib.md5((text or "").encode("utf-8"), usedforsecurity=False).digest())
                samples.append((drawn >> np.uint64(48)).astype(np.uint16).view(np.int16))
                keys = mix((drawn.reshape(-1, ROWS) * order).sum(axis=1, dtype=np.uint64) + np.arange(len(drawn) // ROWS, dtype=np.uint64))
                bands.append(keys.view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "node": nodes, "samples": samples, "bands": bands})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sketches, "doc_id long, node binary, samples array<short>, bands array<long>")


def _alike(a: str, b: str) -> Column:
    """Share of equal samples."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / SAMPLES


def _pairs_in_small(members: DataFrame) -> DataFrame:
    """All pairs of nodes within buckets of at most SMALL texts."""
    together = members.groupBy("key").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    return (together.select("nodes", F.posexplode("nodes").alias("at", "a"))
            .select("a", F.explode(F.slice("nodes", F.col("at") + 2, SMALL)).alias("b")))


def _sized(members: DataFrame) -> DataFrame:
    """`members` (key and more) of buckets with company, and their bucket's size."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "key").checkpoint()


def candidate_pairs(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs (a, b) of `texts` that may be near-duplicates: all of small buckets, those with the centre of large ones."""
    large = members.where(F.col("size") > SMALL)
    company = large.groupBy("node").agg(F.sum("size").alias("company"))
    centres = large.join(company, "node").groupBy("key").agg(F.max_by("node", F.struct("company", "node")).alias("b"))
    # A centre stands second, so that its text is read once for all its company.
    with_centre = large.join(centres, "key").where("node <> b").select(F.col("node").alias("a"), "b")
    return _plausible(texts, _pairs_in_small(members.where(F.col("size") <= SMALL)).unionByName(with_centre))


def _plausible(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The distinct `pairs` (a, b) whose samples don't rule out that they reach the threshold."""
    samples = texts.select("node", "samples")
    return (pairs.distinct()
            .join(samples.select(F.col("node").alias("a"), F.col("samples").alias("samples_a")), "a")
            .join(samples.select(F.col("node").alias("b"), F.col("samples").alias("samples_b")), "b")
            .where(_alike("samples_a", "samples_b") >= FAR).select("a", "b"))


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, node, root) of the buckets that hold texts of several groups."""
    named = members.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    group = F.xxhash64("root")
    several = named.groupBy("key").agg(F.min(group).alias("least"), F.max(group).alias("most")).where("least <> most")
    return named.join(several.select("key"), "key")


def links_in_large(docs: DataFrame, texts: DataFrame, large: DataFrame, roots: DataFrame, weights) -> DataFrame:
    """Links (a, b) between the groups `roots` (node, root) that share buckets of `large` (node, key)."""
    # Read once, so that the other documents are shuffled once.
    apart = _read(docs, texts, _apart(large, roots).select("node").distinct()).checkpoint()
    rare = _sized(_apart(by_rarest(apart, weights, THRESHOLD), roots))
    met = _pairs_in_small(rare.where(F.col("size") <= SMALL).select("key", F.struct("node", "root").alias("node")))
    pairs = _plausible(texts, met.where("a.root <> b.root").select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    links = verify(apart, pairs.checkpoint(), weights)
    crowded = large.join(rare.where(F.col("size") > SMALL).select("node").distinct(), "node").checkpoint()
    if crowded.isEmpty():
        return links
    return links.unionByName(links_between_groups(apart, crowded, roots, weights))


def _block_pairs(large: DataFrame, roots: DataFrame) -> DataFrame:
    """(pair, second, node, root): the texts of every two blocks of a bucket that hold different groups.

    A group of `BLOCK` texts or more in a bucket has blocks of its own, which are not paired
    with each other. The texts of all other groups share blocks, which are also paired with themselves.
    """
    named = large.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    groups = named.groupBy("key", "root").agg(F.count("*").alias("size"))
    several = groups.groupBy("key").count().where("count > 1").select("key")
    groups = groups.join(several, "key").withColumn("own", F.when(F.col("size") >= BLOCK, F.col("root")).otherwise(F.lit(b"")))
    blocks = groups.groupBy("key", "own").agg(F.ceil(F.sum("size") / BLOCK).alias("blocks"))
    placed = (named.join(groups.select("key", "root", "own"), ["key", "root"]).join(blocks, ["key", "own"])
              .select("key", "node", "root", F.struct("own", F.pmod(F.xxhash64("node"), "blocks").alias("part")).alias("block"))
              .checkpoint())
    there = placed.select("key", "block").distinct()
    shared = F.col("first.own") == F.lit(b"")
    pairs = (there.withColumnRenamed("block", "first").join(there.withColumnRenamed("block", "last"), "key")
             .where((F.col("first") < F.col("last")) & (shared | (F.col("first.own") != F.col("last.own")))
                    | (F.col("first") == F.col("last")) & shared)
             .withColumn("pair", F.monotonically_increasing_id()).checkpoint())
    sides = (pairs.withColumn("block", F.explode(F.array_distinct(F.array("first", "last"))))
             .select("pair", "key", "block", (F.col("block") != F.col("first")).alias("second")))
    return placed.join(sides, ["key", "block"]).select("pair", "second", "node", "root")


def links_between_groups(read: DataFrame, large: DataFrame, roots: DataFrame, weights) -> DataFrame:
    """Links (a, b) that join the groups `roots` (node, root) wherever two texts of a large bucket reach the threshold.

    `read` (node, text) holds at least the texts of `large` (node, key).
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("second", kind="stable")
        weigh = weights.value
        bags = [weigh(t) for t in rows["text"]]
        nodes, groups = list(rows["node"]), list(rows["root"])
        first = int((~rows["second"]).sum())
        if first == len(bags):  # a block with itself
            bags, nodes, groups = bags * 2, nodes * 2, groups * 2
        total = np.array([b[1].sum() for b in bags])
        shared = overlaps(bags, first)
        # Rounding may hide a pair at the threshold, so the last word has `similarity`.
        near = shared >= (THRESHOLD - 1e-4) * (total[:first, None] + total[None, first:] - shared)
        parent = {g: g for g in groups}

        def root(group: bytes) -> bytes:
            while parent[group] != group:
                parent[group] = group = parent[parent[group]]
            return group

        links = []
        for a, b in np.argwhere(near):
            b += first
            one, other = root(groups[a]), root(groups[b])
            if one != other and similarity(bags[a], bags[b]) >= THRESHOLD:
                parent[one] = other
                links.append((nodes[a], nodes[b]))
        return pd.DataFrame(links, columns=["a", "b"])

    placed = _block_pairs(large, roots).checkpoint()
    return (placed.join(read, "node")
            .groupBy("pair").applyInPandas(compare, "a binary, b binary"))


def _read(docs: DataFrame, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, text) of the `wanted` nodes."""
    named = texts.select("node", "first_id").join(wanted, "node")
    return (docs.select(F.col("doc_id").cast("long").alias("first_id"), "text").join(named, "first_id")
            .where(text_hash(F.col("text")) == F.col("node")).select("node", "text"))


def verify(read: DataFrame, pairs: DataFrame, weights) -> DataFrame:
    """The pairs (a, b) whose similarity reaches the threshold, computed from their texts in `read` (node, text)."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weigh = weights.value
        last_b, bag_b = None, None
        for batch in batches:
            kept = []
            for a, b, text_a, text_b in batch[["a", "b", "text_a", "text_b"]].itertuples(index=False):
                if b != last_b:
                    last_b, bag_b = b, weigh(text_b)
                kept.append(similarity(weigh(text_a), bag_b) >= THRESHOLD)
            yield batch.loc[kept, ["a", "b"]]

    return (pairs.join(read.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(read.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInPandas(check, "a binary, b binary"))


def text_hash(text: Column) -> Column:
    """The 128-bit hash by which texts are told apart."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, class_id, text_hash and first of every row; class_id is the least doc_id of its group.

    `text_hash` (see `text_hash`) tells different texts with one doc_id apart. `first` is true for
    the text that stands for its group. `docs` needs doc_id and text; other columns are ignored.
    """
    with shuffles_freed(docs.sparkSession):
        return _classes(docs)


def _classes(docs: DataFrame) -> DataFrame:
    weights = docs.sparkSession.sparkContext.broadcast(ShingleWeights(common_shingles(docs)))
    rows = sketch(docs, weights).checkpoint()
    firsts = rows.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    texts = (rows.join(firsts, "node").where("doc_id = first_id")
             .select("node", "first_id", "samples", "bands").dropDuplicates(["node"]).checkpoint())
    members = _sized(texts.select("node", F.explode("bands").alias("key")))
    pairs = candidate_pairs(texts, members).checkpoint()
    read = _read(docs, texts, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    roots = components(verify(read, pairs, weights))
    large = members.where(F.col("size") > SMALL).select("node", "key")
    if not large.isEmpty():
        more = links_in_large(docs, texts, large, roots, weights).checkpoint()
        roots = components(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    named = firsts.join(roots, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    has_id = F.col("first_id").isNotNull()
    classes = named.groupBy("root").agg(F.min(F.when(has_id, F.struct("first_id", "node"))).alias("least"))
    by_node = named.join(classes, "root").select("node", "least")
    first = (F.col("node") == F.col("least.node")) & (F.col("doc_id") == F.col("least.first_id"))
    return rows.select("doc_id", "node").join(by_node, "node").select(
        "doc_id", F.col("least.first_id").alias("class_id"), F.col("node").alias("text_hash"),
        F.coalesce(first, F.lit(False)).alias("first"))
