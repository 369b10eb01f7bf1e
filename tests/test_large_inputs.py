"""Inputs as a cluster holds them: tables in folders of files, and many distinct values."""

import random

import pytest
from pyspark.sql import functions as F

from churnlens.model.metrics import score_metrics
from churnlens.operators.running import running_totals
from churnlens.plans import streams

from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The raw tables, each as a folder of several files."""
    target = str(tmp_path_factory.mktemp("tables"))
    for name in ("shop_orders", "order_items", "order_updates", "order_updates_archive"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_folders_and_files_alike(spark, folders):
    for job in (streams.stream_feed_dedup, streams.stream_current_order_status, streams.stream_daily_status_counts,
                streams.stream_late_event_drop, streams.stream_seller_last_sale):
        from_folders = rows(job(spark, folders))
        assert from_folders and from_folders == rows(job(spark, sf_dir("sf0.001"))), job.__name__


def test_stream_reads_only_its_own_table(spark, folders):
    events = spark.read.parquet(f"{folders}/order_updates.parquet").select("event_id").distinct().count()
    assert streams.stream_feed_dedup(spark, sf_dir("sf0.001")).count() == events


def test_late_events_are_dropped_in_one_batch(spark):
    updates = spark.read.parquet(f"{sf_dir('sf0.01')}/order_updates.parquet").dropDuplicates(["event_id"])
    in_time = updates.where(F.col("ingested_at") <= F.col("event_at") + F.expr("INTERVAL 3 days")).count()
    counted = streams.stream_late_event_drop(spark, sf_dir("sf0.01")).agg(F.sum("changes")).first()[0]
    assert counted == in_time < updates.count()


def test_auc_of_many_distinct_scores(spark):
    rng = random.Random(1)
    scored = [(rng.random(), rng.randrange(2)) for _ in range(100_000)]
    below = wins = 0
    for _, label in sorted(scored):
        wins += below * label
        below += 1 - label
    found = score_metrics(spark.createDataFrame(scored, "churn_prob double, churned int")).first()
    assert found.auc == pytest.approx(wins / (below * (len(scored) - below)), abs=1e-12)


def test_running_totals_with_a_carried_column(spark):
    df = spark.range(100_000).select(F.xxhash64("id").alias("v"), F.lit(1).alias("n"), F.col("id").alias("carried"))
    ranked = running_totals(df, "v", ["n"]).orderBy("v").select("n_before", "n_total").toPandas()
    assert (ranked.n_before.to_numpy() == range(100_000)).all() and (ranked.n_total == 100_000).all()
