"""How quality filters interact: what each removes, repeats or alone catches, in every order.

Five filters fail a text: A with under 200 words; B where under half of its words are distinct;
C where over 2% of its characters are A-Z; D if it holds any of `#$%&*|`; E if a document with a
smaller id has the same text. A and B are read off the document-term matrix (see `term_matrix`):
row sums and nonzero entries. The other flags ride along with the matrix's documents.

Documents collapse to counts per text and set of failures before anything is sorted, so a text
with any number of copies costs a few rows per task. Per part, 32 counts (how many documents
pass each set of filters) then answer every step of all 120 orders.

Defined results: a null text is empty and a null source is the part ''; a row without doc_id is
no copy of another, nor the first of any; of rows that repeat one doc_id and text, none is a copy
of the others; labels that repeat count once; a document without labels is neither good nor toxic.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm import term_matrix

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MEASURES = ("n", "good", "toxic")


def _bit(name: str, fails: Column) -> Column:
    return F.when(fails, 1 << FILTERS.index(name)).otherwise(0)


def failures(docs: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Counts of documents per part, text, set of failed filters A to D and labels; writes the matrix to `path`."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    term_matrix.write_matrix(docs, text, [
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        F.sha2(text.cast("binary"), 256).alias("digest"),
        (_bit("C", 100 * capitals > 2 * F.length(text)) + _bit("D", text.rlike(r"[#$%&*|]"))).alias("flags")], path)
    rows = term_matrix.row_totals(docs.sparkSession, path)
    failed = (F.col("flags") + _bit("A", F.col("words") < 200)
              + _bit("B", 100 * F.col("distinct_words") < 50 * F.col("words")))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (rows.join(known, "doc_id", "left")
            .groupBy("digest", "part", failed.alias("failed"), F.coalesce("good", F.lit(False)).alias("good"),
                     F.coalesce("toxic", F.lit(False)).alias("toxic"), "doc_id").agg(F.count(F.lit(1)).alias("n")))


def _with_copies(documents: DataFrame) -> DataFrame:
    """Add filter E to `failures`, and collapse its documents to counts."""
    has_id = F.col("doc_id").isNotNull()
    per_text = documents.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.sum("n").alias("n"), F.sum(F.when(has_id, 0).otherwise(F.col("n"))).alias("without_id"),
        F.min(F.when(has_id, F.struct("doc_id", "n"))).alias("least"))
    first = F.min("least.doc_id").over(Window.partitionBy("digest"))
    unique = F.col("without_id") + F.when(F.col("least.doc_id") == F.col("first"), F.col("least.n")).otherwise(0)
    return (per_text.withColumn("first", first).withColumn("unique", unique)
            .select("part", "good", "toxic", F.explode(F.array(
                F.struct(F.col("failed"), F.col("unique").alias("n")),
                F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - F.col("unique")).alias("n")))).alias("c"))
            .select("part", "good", "toxic", "c.*"))


def _set(names: Column) -> Column:
    """The filters in a text such as 'BD', as bits."""
    return sum(_bit(f, F.contains(names, F.lit(f))) for f in FILTERS)


def audit(docs: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """One row per part, order of the filters and step; the document-term matrix stays in `path`.

    `docs` needs doc_id, text and source, `labels` doc_id, quality and toxic.
    """
    counts = _with_copies(failures(docs, labels, path))
    sets = F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1))
    passing = (counts.select("part", "n", F.when(F.col("good"), F.col("n")).otherwise(0).alias("good"),
                             F.when(F.col("toxic"), F.col("n")).otherwise(0).alias("toxic"),
                             F.explode(F.filter(sets, lambda s: F.col("failed").bitwiseAND(s) == 0)).alias("passed"))
               .groupBy("part", "passed").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    parts = (counts.select("part").distinct().join(passing, "part", "left").groupBy("part")
             .agg(F.collect_list(F.when(F.col("passed").isNotNull(), F.struct("passed", F.struct(*MEASURES)))).alias("sets"))
             .select("part", F.map_from_entries("sets").alias("passing")))

    def documents(passed: Column, measure: str = "n") -> Column:
        return F.coalesce(F.try_element_at("passing", passed)[measure], F.lit(0)).cast("long")

    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = (parts.select("part", "passing", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .withColumn("own", _set(F.substr("filter_order", F.col("step"), F.lit(1))))
             .withColumn("before", _set(F.left("filter_order", F.col("step") - 1)))
             .withColumn("after", F.col("before") + F.col("own")))
    others = F.lit((1 << len(FILTERS)) - 1) - F.col("own")
    everywhere = Window.partitionBy("part", "own")
    removed = documents(F.col("before")) - documents(F.col("after"))
    fails = documents(F.lit(0)) - documents(F.col("own"))
    return (steps.select(
        "part", "filter_order", "step", "own", documents(F.col("after")).alias("kept"), removed.alias("removed"),
        (fails - removed).alias("redundant"),
        (documents(others) - documents(others + F.col("own"))).alias("unique_fails"),
        (documents(F.col("before"), "good") - documents(F.col("after"), "good")).alias("good_lost"),
        (documents(F.col("before"), "toxic") - documents(F.col("after"), "toxic")).alias("toxic_lost"))
        .withColumn("shapley", F.sum("removed").over(everywhere)).drop("own"))
