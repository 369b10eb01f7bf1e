"""The operators with production settings, over a folder of tables.

Each job takes (spark, data_dir), reads `documents` and what else it needs, and returns a
DataFrame with integer document ids.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    decontaminate, filter_audit, fuzzy_hash, language, licences, mixing, near_dup, quality, secret_scan,
    source_divergence, token_counts, token_files, url_rules)
from churnlens.llm.units import tokenizer_file
from churnlens.session import ensure_checkpoint_dir, new_run_dir
from churnlens.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
KEEP_QUALITY = 0.3

# The tree of sources: which source belongs to which domain, and the weights of its nodes
# among their siblings. Sources not listed belong to "web"; nodes not listed weigh 1.
DOMAINS = {"books": ["src1", "src2", "src3", "src4"], "reference": ["src5", "src6", "src7"]}
MIX_WEIGHTS = {("web",): 5.0, ("books",): 3.0, ("reference",): 2.0,
               ("web", "en"): 3.0, ("books", "en"): 2.0, ("reference", "en"): 2.0}
MIX_SHARE = 0.6
MIX_EPOCHS = 3


# Hosts with their subdomains, and starts of paths, that a crawl takes or leaves.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]

# Rows handed to Python at once: whole texts are long, so fewer than Spark's default.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Settings the operators need: the shared checkpoint folder, and batches that fit in memory."""
    ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _remainder(divisor: int) -> Column:
    """A fixed split of documents: the CRC-32 of the id's digits, modulo `divisor`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.CompressionClassifier:
    """Fit on the labelled documents outside the held-out fifth."""
    known = labels.where(_remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(docs, known)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside a held-out fifth."""
    docs = read(spark, data_dir, "documents")
    model = quality_model(docs, read(spark, data_dir, "labels"))
    return (docs.select("doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"),
                        quality.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_QUALITY).cast("int")))


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from those outside a held-out quarter."""
    docs = read(spark, data_dir, "documents")
    model = language.fit(docs.where(_remainder(4) != 2))
    return docs.select("doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"),
                       language.predict(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and read back where each one lies in them."""
    path = new_run_dir(spark, "token_files")
    token_files.write_shards(read(spark, data_dir, "documents"), path, tokenizer_file(TOKENIZER))
    return token_files.read_documents(spark, path)


def mix_levels() -> dict[str, Column]:
    """Domain, language and source of a document, as columns."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return {"domain": domain, "language": F.coalesce("lang", F.lit("unknown")),
            "origin": F.coalesce("source", F.lit("unknown"))}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that domains, languages and sources reach their shares of a token budget."""
    docs = read(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mix_levels(), MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)
    narrow = docs.select("doc_id", "lang", "source", mixing.token_estimate(F.col("text")).alias("tokens"))
    return (mixing.draw(narrow, plan, mix_levels()).where("mix.copies > 0")
            .select("doc_id", "tokens", "mix.*"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, the best match first, and how many there are."""
    found = licences.find_licences(read(spark, data_dir, "documents"))
    best = F.get("licences", F.lit(0))
    return found.select("doc_id", F.size("licences").alias("n_licences"), best.licence.alias("licence"),
                        best.score.alias("score"), F.col("licences.licence").alias("all_licences"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), secret_scan.fit(docs)).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    fixed = F.filter("found", lambda s: s.kind != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it stays when half of the text is replaced."""
    return fuzzy_hash.fingerprint_edits(read(spark, data_dir, "documents"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and the number of edits."""
    return decontaminate.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to, named by its least id."""
    return near_dup.near_duplicates(read(spark, data_dir, "documents")).select("doc_id", "class_id")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds the token limit, and how many characters fit into it."""
    docs = read(spark, data_dir, "documents")
    counted = token_counts.prefix_counts(spark, F.col("text"), tokenizer_file(TOKENIZER), TOKEN_LIMIT)
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        counted.alias("counted"))
            .select("doc_id", "n_bytes", "counted.n_tokens", (F.col("counted.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                    F.col("counted.fitting").alias("chars_in_limit")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules allow or block each page's URL, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read(spark, data_dir, "pages"), rules)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes at each place of every order, per source."""
    return filter_audit.audit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"),
                              new_run_dir(spark, "filter_audit"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that mark each source."""
    return source_divergence.divergence(read(spark, data_dir, "documents"))


def check_sql() -> dict[str, str]:
    """DuckDB SQL stating what the jobs with an exact answer return."""
    folder = resources.files("churnlens.llm").joinpath("sql")
    sql = {job: folder.joinpath(f"{name}.sql").read_text() for job, name in (
        ("url_verdicts", "url_verdicts"), ("filter_interactions", "filter_interactions"),
        ("source_differences", "source_divergence"))}
    rules = ", ".join(str(rule) for rule in URL_RULES)
    return sql | {"url_verdicts": sql["url_verdicts"].format(rules=rules)}
