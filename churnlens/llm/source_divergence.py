"""How the sources of a language differ in their words, and which words make each one stand out.

A term is a run of letters or other characters beyond ASCII, with A-Z in lower case. A language
keeps the terms that at least `MIN_DOCS` of its documents hold. Every source of it, and the
language itself, gives each kept term a smoothed share in billionths, p; the distance of two
shares p and q is floor((p - q)^2 / (p + q)). Two sources are as far apart as their terms'
distances add up to. A source's own terms are those it uses more than the language does, by
distance. All arithmetic is in integers.

The ranking of own terms never sorts a vocabulary. A term's distance grows with its count in the
source and falls with its count in the language, so whoever is beaten in both, and later in
UTF-8 order, by `TOP` others cannot be among the first `TOP`. Each partition keeps the terms
beaten by fewer (a skyband), the skybands are merged the same way, and what is left is ranked.

Defined results: null text, language and source count as ''; a source without kept terms still
has its distances, to which every term adds; a language without kept terms has distances of 0.
The pairs of sources are a result of their own, so a language's sources should number thousands
at most; texts and terms may grow without bound.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_DOCS = 10
TOP = 10
BILLION = 10 ** 9
WAITING = 400_000  # terms that a task adds up before it hands them on
CELLS = 1 << 20  # numbers in a block of terms by sources
MERGES = 32  # skybands of a source are first merged in this many groups

# Bytes of terms: letters in lower case, and all of characters beyond ASCII; others part terms.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, term, occurrences and documents: added up within a task as far as memory allows."""
    uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
    holders: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def results() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in uses.items():
            docs = holders[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array([source] * len(found)), pa.array(list(found), pa.binary()),
                 pa.array(list(found.values()), pa.int64()), pa.array([docs[t] for t in found], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        uses.clear()
        holders.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            found = terms(text)
            uses[lang, source].update(found)
            holders[lang, source].update(set(found))
        if sum(map(len, uses.values())) >= WAITING:
            yield from results()
    yield from results()


def kept_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """lang, term, n (its occurrences) and `sources` (source, n) of the terms that enough documents hold."""
    counted = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        _count, "lang string, source string, term binary, n long, docs long")
    per_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (per_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= min_docs).select("lang", F.col("term").cast("string").alias("term"), "n", "sources"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / totals), digit by digit so that no product leaves 64 bits."""
    whole, rest = np.zeros_like(counts), counts
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // totals, rest % totals
    return whole + 1


def _pair_sums(batches: Iterable[pd.DataFrame], totals: dict[str, dict[str, int]]) -> Iterator[pd.DataFrame]:
    """Distances of all pairs of sources, added up over the terms of a partition."""
    sums = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            place = {source: i for i, source in enumerate(totals[lang])}
            whole = np.array(list(totals[lang].values()), np.int64)
            added = sums.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
            step = max(1, CELLS // len(place))
            for begin in range(0, len(rows), step):
                found = rows["sources"].iloc[begin:begin + step]
                counts = np.full((len(found), len(place)), 2, np.int64)
                for row, sources in zip(counts, found):
                    for source in sources:
                        row[place[source["source"]]] += source["n"]
                p = shares(counts, whole)
                for i in range(len(place)):
                    q = p[:, i:i + 1]
                    added[i] += ((p - q) ** 2 // (p + q)).sum(axis=0)
    for lang, added in sums.items():
        names = np.array(list(totals[lang]), object)
        for i, name in enumerate(names):
            yield pd.DataFrame({"lang": lang, "source": name, "item": names, "value": added[i]}).drop(index=i)


def skyband(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows (own, all, term) that fewer than k others beat: own at least as high, all as low, term earlier."""
    rows = rows.sort_values(["own", "all", "term"], ascending=[False, True, True], kind="stable")
    rows = rows.groupby(["own", "all"], sort=False).head(k)
    # Whoever beats a row comes before it, and of those at least k are in the band if k there are.
    overall, place = rows["all"].to_numpy(), rows["term"].rank(method="first").to_numpy()
    band = np.empty(len(rows), np.int64)
    size = 0
    for i in range(len(rows)):
        inside = band[:size]
        if np.count_nonzero((overall[inside] <= overall[i]) & (place[inside] < place[i])) < k:
            band[size] = i
            size += 1
    return rows.iloc[band[:size]]


def _skybands(batches: Iterable[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The skyband of each source among the rows of a partition, built up `WAITING` rows at a time."""
    bands, waiting = pd.DataFrame(), []

    def merged() -> pd.DataFrame:
        rows = pd.concat([bands, *waiting])
        return pd.concat([skyband(rows, k) for _, rows in rows.groupby(["lang", "source"])])

    for batch in batches:
        if len(batch):
            waiting.append(batch)
        if sum(map(len, waiting)) >= WAITING:
            bands, waiting = merged(), []
    if waiting:
        bands = merged()
    if len(bands):
        yield bands


def _exact_share(count: Column, total: Column) -> Column:
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return F.call_function("div", scaled, total.cast("decimal(20,0)")) + 1


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """lang, source, part, item, value, rank: distances to other sources (`pair`), and own terms (`term`).

    `docs` needs text, lang and source. Ranks start at 1 with the highest value; equal ones are
    in UTF-8 order.
    """
    kept = kept_terms(docs, min_docs).checkpoint()
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_n"))
    used = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("source_n"))
    groups = (docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
              .distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("source_n", "terms", "lang_n")])
              .checkpoint())
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.orderBy("lang", "source").collect():  # a row per source and language
        totals[row.lang][row.source] = row.source_n + 2 * row.terms

    sums = kept.select("lang", "sources").mapInPandas(
        lambda batches: _pair_sums(batches, totals), "lang string, source string, item string, value long")
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    pairs = (others.where("source <> item").withColumn("value", F.lit(0).cast("long")).unionByName(sums)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.lit("pair").alias("part")))

    band = kept.select("lang", "term", F.col("n").alias("all"), F.explode("sources").alias("s")).select(
        "lang", "s.source", "term", F.col("s.n").alias("own"), "all")
    # Partition by partition, then per source in groups, then per source.
    for keys in ([], ["lang", "source", F.pmod(F.xxhash64("term"), F.lit(MERGES))], ["lang", "source"]):
        band = (band.repartition(*keys) if keys else band).mapInPandas(
            lambda batches: _skybands(batches, top), "lang string, source string, term string, own long, all long")
    p = _exact_share(F.col("own"), F.col("source_n") + 2 * F.col("terms"))
    q = _exact_share(F.col("all"), F.col("lang_n") + 2 * F.col("terms"))
    own_terms = (band.join(groups, ["lang", "source"]).withColumns({"p": p, "q": q}).where("p > q")
                 .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"),
                         F.lit("term").alias("part")))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return (pairs.unionByName(own_terms).withColumn("rank", F.row_number().over(ranks))
            .where((F.col("part") == "pair") | (F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))
