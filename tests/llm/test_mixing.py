"""Budget sharing and drawing against a plain computation, and the pipeline's stages."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm import jobs, mixing
from tests.conftest import sf_dir

WEIGHTS = {("one",): 3.0, ("two", "s4"): 2.0, ("two", "s5"): 0.0}


@pytest.fixture(scope="module")
def levels(spark):
    return {"domain": F.when(F.col("source") < "s3", "one").otherwise("two"),
            "origin": F.coalesce("source", F.lit("unknown"))}


def fill(budget, rooms, weights):
    """Share a budget in rounds: whoever is full gives the rest back."""
    given = dict.fromkeys(rooms, 0.0)
    while budget > 1e-9 and (open_ := [n for n in rooms if weights.get(n, 1) > 0 and given[n] < rooms[n] - 1e-9]):
        total, left = sum(weights.get(n, 1) for n in open_), 0.0
        for n in open_:
            part = budget * weights.get(n, 1) / total
            given[n] += part
            left += max(0.0, given[n] - rooms[n])
            given[n] = min(given[n], rooms[n])
        budget = left
    return given


@pytest.mark.parametrize("share, epochs", [(0.3, 1), (0.8, 2), (1.5, 2)])
def test_budgets_and_draws(documents, levels, share, epochs):
    rng = random.Random(13)
    rows = [(i, "word" * rng.randrange(1, 60)) for i in range(1200)]
    docs = documents(rows, source=F.concat(F.lit("s"), F.floor(F.sqrt(F.col("doc_id") / 33)).cast("string")))
    plan = {r.origin: r for r in mixing.plan_mix(docs, levels, WEIGHTS, share, epochs).collect()}
    rooms = {n: r.available * epochs for n, r in plan.items()}
    have = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(mixing.token_estimate(F.col("text"))).alias("n")).collect()}
    domains = {"one": ["s0", "s1", "s2"], "two": ["s3", "s4", "s5", "s6"]}
    usable = {d: [s for s in sources if s in have] for d, sources in domains.items()}
    top = fill(share * sum(have.values()), {d: sum(have[s] * epochs for s in ss) for d, ss in usable.items()}, {"one": 3.0})
    for domain, sources in usable.items():
        wanted = fill(top[domain], {s: have[s] * epochs for s in sources}, {"s4": 2.0, "s5": 0.0} if domain == "two" else {})
        for source, budget in wanted.items():
            assert (plan[source].budget if source in plan else 0) == pytest.approx(budget, abs=1.01)
    drawn = mixing.draw(docs, mixing.plan_mix(docs, levels, WEIGHTS, share, epochs), levels)
    used = {r.source: r for r in drawn.groupBy("source").agg(
        F.sum(F.col("mix.copies") * mixing.token_estimate(F.col("text"))).alias("n"), F.max("mix.copies").alias("most")).collect()}
    for source, row in plan.items():
        assert row.budget - 60 < used[source].n <= row.budget and used[source].most <= epochs
        assert rooms[source] >= used[source].n


def test_known_token_counts_set_the_budget(documents, levels, monkeypatch):
    docs = documents([(i, "word") for i in range(400)], source=F.concat(F.lit("s"), (F.col("doc_id") % 4).cast("string")),
                     n_chars=F.col("doc_id") % 4 * 10)
    plans = []
    for most in (mixing.MOST_SOURCES, 0):  # with the plan broadcast, and joined as a table of any size
        monkeypatch.setattr(mixing, "MOST_SOURCES", most)
        plan = mixing.plan_mix(docs, levels, {}, 0.5, 1, tokens=F.col("n_chars"))
        drawn = mixing.draw(docs, plan, levels).where("mix.copies > 0")
        plans.append((sorted(plan.collect()), sorted(r.doc_id for r in drawn.select("doc_id").collect())))
    assert plans[0] == plans[1]
    assert {r.origin: r.available for r in plans[0][0]} == {"s0": 0, "s1": 1000, "s2": 2000, "s3": 3000}


def test_mix_of_odd_rows(odd, empty, levels):
    plan = mixing.plan_mix(odd, levels, {}, 1.0, 1)
    assert mixing.draw(odd, plan, levels).where("mix.copies = 1").count() == 11
    assert mixing.plan_mix(empty, levels, {}, 1.0, 1).count() == 0


def test_stages_keep_columns_and_clean_documents(spark, odd, empty):
    data_dir = sf_dir("sf0.001")
    for docs in (odd, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, data_dir)
            assert kept.columns == docs.columns
            kept.count()
    one_of_each = corpus_pipeline.keep_one_of_each_group(spark, odd, data_dir).select("doc_id").collect()
    assert sorted(r.doc_id or 0 for r in one_of_each) == [0, 1, 3, 4, 6, 7, 8, 9]


def test_different_texts_with_one_id_are_kept(spark, documents):
    first, second, third = ("".join(f"{a}{i} " for i in range(40)) for a in "abc")
    docs = documents([(1, first), (2, second), (2, third), (2, third), (3, second), (4, first)])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, sf_dir("sf0.001")).collect()
    assert sorted((r.doc_id, r.text[0]) for r in kept) == [(1, "a"), (2, "b"), (2, "c")]


def test_pipeline_and_jobs_cover_their_table(spark):
    data_dir = sf_dir("sf0.001")
    count = spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert 0 < corpus_pipeline.run(spark, data_dir).count() < count
    for job in (jobs.text_quality, jobs.text_language, jobs.token_positions, jobs.licence_notices, jobs.secret_spans,
                jobs.document_fingerprints, jobs.near_duplicate_classes, jobs.token_totals):
        assert job(spark, data_dir).select("doc_id").distinct().count() == count
    assert jobs.source_mix(spark, data_dir).count() > 0
    assert jobs.benchmark_copies(spark, data_dir).count() > 0
