"""Bounded samples of documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample(docs: DataFrame, count: int, seed: int = 1) -> DataFrame:
    """At most `count` rows of `docs`, chosen by a seeded hash of doc_id.

    Only ids are put in order, and only the chosen rows' texts move.
    """
    ids = (docs.select("doc_id").where("doc_id is not null")
           .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(count).distinct())
    return docs.join(F.broadcast(ids), "doc_id", "left_semi").limit(count)


def sample_each(docs: DataFrame, group: str, count: int, seed: int = 1) -> DataFrame:
    """At most `count` rows of each value of column `group`, chosen in the same way.

    Every task keeps its own first `count` ids of each value, so a value that most rows have
    needs no large sort. Rows that repeat doc_id and value count once.
    """
    order = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    ids = (docs.select("doc_id", group).where("doc_id is not null").withColumn("place", F.dense_rank().over(order))
           .where(F.col("place") <= count).select("doc_id", group).distinct())
    return docs.join(F.broadcast(ids), ["doc_id", group], "left_semi").dropDuplicates(["doc_id", group])


def piece(text: Column, chars: int, seed: int = 1) -> Column:
    """`chars` characters from a seeded place anywhere in the text; a shorter text stays whole."""
    places = F.greatest(F.length(text) - chars + 1, F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), places.cast("long")) + 1
    return F.substring(text, start.cast("int"), F.lit(chars))
