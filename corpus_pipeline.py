"""Turn raw documents into token files for training, in stages.

Each stage is a function (spark, docs, sf_dir) -> DataFrame over what the one before kept.
`run` writes every stage's result as Parquet into the shared folder and reads it back for
the next, so that a stopped run loses one stage at most and no plan grows over all of them.
All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontaminate, jobs, mixing, near_dup, quality, token_files
from churnlens.llm.units import tokenizer_file
from churnlens.session import new_run_dir, shuffles_freed

# The mix reads each document at most once, since copies were removed before.
MIX_SHARE = 0.8


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects, whatever their id; empty texts are scored too."""
    model = jobs.quality_model(docs, jobs.read(spark, sf_dir, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= jobs.KEEP_QUALITY)


def _matching(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Rows of `docs` whose id and text are (or are not) among `found`."""
    named = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()
    return docs.join(named, (docs["doc_id"] == named["found_id"])
                     & (near_dup.text_hash(docs["text"]) == named["found_hash"]), how)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates.

    Different texts that share an id are documents of their own. Of rows that repeat both id and
    text one stays; rows without id stay as they are.
    """
    jobs.prepare(spark)
    with shuffles_freed(spark):
        classes = near_dup.near_duplicates(docs).where("doc_id is not null").checkpoint()
        repeated = classes.where("first").groupBy("doc_id", "text_hash").count().where("count > 1")
        none_repeated = repeated.isEmpty()
    kept = _matching(docs, classes.where("not first"), "left_anti")
    if none_repeated:
        return kept
    return _matching(kept, repeated, "left_anti").unionByName(
        _matching(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not; those without text stay."""
    return docs.where(decontaminate.is_clean(F.col("text"), jobs.read(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources reach their shares of the token budget."""
    jobs.prepare(spark)
    plan = mixing.plan_mix(docs, jobs.mix_levels(), jobs.MIX_WEIGHTS, MIX_SHARE, epochs=1)
    whole = docs.select("doc_id", "lang", "source", F.struct("*").alias("whole"))
    return mixing.draw(whole, plan, jobs.mix_levels()).where("mix.copies > 0").select("whole.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the texts as token files, and return where each document lies in them."""
    jobs.prepare(spark)
    path = new_run_dir(spark, "corpus_tokens")
    token_files.write_shards(docs, path, tokenizer_file(jobs.TOKENIZER))
    return token_files.read_documents(spark, path)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of a folder of tables."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
