"""Sparse document-term matrix of a corpus, in compressed sparse row (CSR) shards.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Each task packs the documents it reads into shards of about `SHARD_BYTES` of
text, whose columns are the words of the shard. The words of all shards are then numbered
together: the global dictionary. That takes one row per shard and word instead of one per
document and word, so a word that every document holds costs a row per shard. Shards and
dictionary are written to the given folder, so a lost executor repeats only its own tasks, and
later steps read tables.

Defined results: a null text has no words; rows are kept as they come, repeated ones too; an
empty table gives an empty matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHARD_BYTES = 16 << 20
# Words are numbered in this many groups; ids hold the group's number above bit 40. With a few words
# in each group, sorting compares numbers more often than words.
BUCKETS = 1 << 22


def words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of an array of UTF-8 texts in order: the place of their text, and the words."""
    found = pc.ascii_split_whitespace(pc.fill_null(texts, b"").view(pa.string()))  # splits at exactly the six characters above
    text, word = pc.list_parent_indices(found), pc.list_flatten(found).view(pa.binary())
    some = pc.greater(pc.binary_length(word), 0)  # texts that start or end with a space have an empty part there
    return text.filter(some).to_numpy(), word.filter(some)


def _shard(number: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One CSR shard of all documents in `batches`: their words by column, and each one's counts."""
    docs = pa.Table.from_batches(batches).combine_chunks()
    text, word = words(docs["text"].chunk(0))
    coded = word.dictionary_encode()
    width = max(1, len(coded.dictionary))
    entries, counts = np.unique(text * width + coded.indices.to_numpy(), return_counts=True)
    starts = np.searchsorted(entries, np.arange(docs.num_rows + 1) * width)

    def whole(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    rows = docs["document"].combine_chunks()
    rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), whole(rows), whole(pa.array(starts.astype(np.int32))),
         whole(pa.array((entries % width).astype(np.int32))), whole(pa.array(counts.astype(np.int32))),
         whole(coded.dictionary)],
        names=["shard", "documents", "starts", "columns", "counts", "words"])


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    waiting, size = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += batch.nbytes
        if size >= SHARD_BYTES:
            yield _shard(number, waiting)
            waiting, size, number = [], 0, number + 1
    if waiting:
        yield _shard(number, waiting)


def write_matrix(docs: DataFrame, text: Column, keep: list[Column], path: str) -> None:
    """Write the matrix of `docs` as the tables `shards` and `columns` below `path`.

    `shards` has a row per shard: `documents` (an array with the columns `keep` of each document),
    `starts` (where each document begins in the next two, and the end), `columns` (of the
    shard) and `counts`. `columns` gives each shard's columns (`shard`, `place`) their `id` in
    the dictionary; its `word` stands in one row of each id.
    """
    rows = docs.select(F.struct(*keep).alias("document"), text.cast("binary").alias("text"))
    schema = T.StructType([
        T.StructField("shard", T.LongType()),
        T.StructField("documents", T.ArrayType(rows.schema["document"].dataType)),
        T.StructField("starts", T.ArrayType(T.IntegerType())), T.StructField("columns", T.ArrayType(T.IntegerType())),
        T.StructField("counts", T.ArrayType(T.IntegerType())), T.StructField("words", T.ArrayType(T.BinaryType()))])
    rows.mapInArrow(_pack, schema).write.parquet(f"{path}/shards")
    in_order = Window.partitionBy("bucket").orderBy("word")
    (docs.sparkSession.read.parquet(f"{path}/shards").select("shard", F.posexplode("words").alias("place", "word"))
     .withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(BUCKETS)))
     .select("shard", "place", (F.shiftleft("bucket", 40) + F.dense_rank().over(in_order)).alias("id"),
             F.when(~F.col("word").eqNullSafe(F.lag("word").over(in_order)), F.col("word")).alias("word"))
     .write.parquet(f"{path}/columns"))


def dictionary(spark: SparkSession, path: str) -> DataFrame:
    """All words of a written matrix: id and word."""
    return spark.read.parquet(f"{path}/columns").where("word is not null").select("id", "word")


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a written matrix with the dictionary's ids as `columns`."""
    ids = (spark.read.parquet(f"{path}/columns").groupBy("shard")
           .agg(F.array_sort(F.collect_list(F.struct("place", "id"))).alias("known")))
    known = F.coalesce("known.id", F.array().cast("array<long>"))
    return (spark.read.parquet(f"{path}/shards").join(ids, "shard", "left")
            .select("documents", "starts", F.transform("columns", lambda c: F.get(known, c)).alias("columns"), "counts"))


def row_totals(spark: SparkSession, path: str) -> DataFrame:
    """The kept columns of every document with its `words` (row sum) and `distinct_words` (nonzero entries)."""
    def totals(document: Column, i: Column) -> Column:
        begin = F.get("starts", i)
        size = F.get("starts", i + 1) - begin
        count = F.aggregate(F.slice("counts", begin + 1, size), F.lit(0).cast("long"), lambda total, n: total + n)
        return F.struct(document.alias("document"), count.alias("words"), size.alias("distinct_words"))

    return (spark.read.parquet(f"{path}/shards").select(F.explode(F.transform("documents", totals)).alias("row"))
            .select("row.document.*", "row.words", "row.distinct_words"))
