"""Evaluation on new months: no knowledge of the future, resampling, shuffling and the monthly routine."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.model import metrics, permutation, tree, walk_forward
from churnlens.operators.profile import sale_profiles
from churnlens.plans import evaluation
from churnlens.schema import FEATURES, LABEL
from churnlens.sources import storage
from tests.conftest import sf_dir
from tests.fixtures import make_tables
from tests.test_model import rows_with_x

START, D = "2023-01-01", date(2023, 5, 1)
TABLES = ["shop_orders", "order_items", "sellers", "products", "order_updates", "order_updates_archive"]


@pytest.fixture(scope="module")
def changed_future(spark, tmp_path_factory):
    """The sf0.01 tables with other orders and status changes from D on."""
    folder = str(tmp_path_factory.mktemp("changed"))
    for name in TABLES:
        table = spark.read.parquet(f"{sf_dir('sf0.01')}/{name}.parquet")
        if name == "shop_orders":
            table = table.where((F.col("purchased_at") < F.lit(D)) | (F.col("order_id") % 3 == 0))
        if name.startswith("order_updates"):
            known = F.greatest("event_at", "ingested_at") < F.lit(D)
            table = table.withColumn("status", F.when(known, F.col("status")).otherwise("canceled"))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def scores_at(spark, data_dir, store):
    scored, _ = evaluation.scores_on_new_months(spark, data_dir, START, D, 8, store)
    return sorted((r.seller_id, r.churn_prob) for r in scored.where(F.col("ref_date") == F.lit(D)).collect())


def test_the_future_never_affects_a_date(spark, changed_future, store):
    before = scores_at(spark, sf_dir("sf0.01"), store + "/a")
    assert len(before) > 20 and before == scores_at(spark, changed_future, store + "/b")


def test_known_dates():
    dates = ["2023-01-31", "2023-02-28", "2023-03-28", "2023-04-28", "2023-05-28"]
    # Three months after the 31st of January is the 1st of May.
    assert walk_forward.known_dates(dates, 3) == {date(2023, 5, 28): [date(2023, 1, 31), date(2023, 2, 28)]}


def test_evaluation_backtest_and_intervals_agree(spark, store):
    folder = sf_dir("sf0.01")
    dates = {r.ref_date: r for r in evaluation.walk_forward_evaluation(spark, folder, store=store + "/a").collect()}
    assert list(sorted(dates)) == [date(2023, m, 1) for m in range(4, 10)]
    panel = storage.read_panel_table(spark, storage.panel_table_path(store + "/a", START, "2023-09-01"))
    counts = walk_forward.rows_per_date(panel.where("seller_id is not null"))
    for d, row in dates.items():
        assert row.test_rows == counts[d]
        assert row.train_rows == sum(n for r, n in counts.items() if r.month + 3 <= d.month)
    tenths = evaluation.call_list_backtest(spark, folder, store=store + "/b").orderBy("ref_date", "tenth").collect()
    for d, row in dates.items():
        own = [t for t in tenths if t.ref_date == d]
        assert [t.tenth for t in own] == list(range(1, 11))
        assert sum(t.sellers for t in own) == row.test_rows
        assert sum(t.churners for t in own) == pytest.approx(row.churn_rate * row.test_rows)
        means = [t.revenue_at_risk / t.sellers for t in own]
        assert means == sorted(means, reverse=True)
    quality = {r.metric: r for r in evaluation.model_quality_intervals(spark, folder, resamples=100, store=store + "/c").collect()}
    rows = sum(r.test_rows for r in dates.values())
    assert quality["accuracy"].value == pytest.approx(sum(r.accuracy * r.test_rows for r in dates.values()) / rows)
    assert all(0 <= r.low <= r.value <= r.high <= 1 for r in quality.values())


def test_renewal_keeps_the_better_model(spark, store):
    rows = evaluation.monthly_model_renewal(spark, sf_dir("sf0.01"), store=store).orderBy("ref_date").collect()
    assert rows[0].renewed and rows[0].used_auc is None
    for last, row in zip(rows, rows[1:]):
        assert row.renewed == (row.new_auc > row.used_auc)
        assert row.renewed or row.trained_to == last.trained_to
    model = tree.load_model(store + "/models/churn_tree")
    assert tree.feature_names(model) == FEATURES
    saved = spark.read.parquet(storage.table_path(store, "renewal_scores"))
    assert saved.count() == saved.select("ref_date", "seller_id").distinct().count() == sum(r.sellers for r in rows)


def auc_of(probs, labels, times):
    wins = pairs = 0.0
    for p, y, n in zip(probs, labels, times):
        if y:
            for q, z, m in zip(probs, labels, times):
                if not z:
                    pairs += n * m
                    wins += n * m * ((p > q) + (p == q) / 2)
    return wins / pairs if pairs else None


def test_intervals_against_plain_resampling(spark):
    rng = random.Random(3)
    rows = [(seller, round(rng.random(), 1), int(rng.random() < 0.4)) for seller in range(40) for _ in range(rng.randrange(1, 4))]
    scored = spark.createDataFrame(rows, "seller_id long, churn_prob double, churned int")
    got = {r.metric: r for r in metrics.quality_intervals(scored, "seller_id").collect()}
    assert got == {r.metric: r for r in metrics.quality_intervals(scored.repartition(5), "seller_id").collect()}
    draws = np.random.default_rng(1).poisson(1, (1500, 40))
    sellers, probs, labels = zip(*rows)
    right = np.array([(p > 0.5) == y for p, y in zip(probs, labels)])
    times = draws[:, sellers]
    plain = {"accuracy": (times * right).sum(1) / times.sum(1), "auc": [auc_of(probs, labels, t) for t in times[:400]]}
    for metric, values in plain.items():
        low, high = np.quantile(np.array(values, float), [0.025, 0.975])
        assert got[metric].low == pytest.approx(low, abs=0.15 * (high - low))
        assert got[metric].high == pytest.approx(high, abs=0.15 * (high - low))
    one_class = metrics.quality_intervals(scored.withColumn("churned", F.lit(1)), "seller_id", 20).collect()
    assert {r.metric: r.low for r in one_class}["auc"] is None
    assert [r.low for r in metrics.quality_intervals(scored.limit(0), "seller_id", 5).collect()] == [None, None]


def test_a_task_resamples_few_scores(spark):
    rows = spark.range(4000).selectExpr("id % 500 as seller_id", "(id * 7919 % 64) / 64D as churn_prob", "int(id % 3 = 0) as churned")
    dealt = metrics.counts_by_score(rows, "seller_id").withColumn("task", F.spark_partition_id())
    assert dealt.agg(F.sum("n")).first()[0] == 4000
    per_task = dealt.groupBy("task").agg(F.countDistinct("churn_prob").alias("scores")).collect()
    assert len(per_task) == 8 and max(r.scores for r in per_task) <= 16


def test_only_features_in_splits_lose_value(spark):
    rows = rows_with_x(spark, [(x, int(x > 30)) for x in range(60)]).withColumn(
        "freight", F.when(F.col("seller_id") % 4 > 0, F.col("seller_id").cast("double")))
    model = tree.fit_tree(rows.withColumn("freight", F.lit(0.0)), max_depth=2)
    values = permutation.feature_values(model, rows, repeats=20).collect()
    assert [r.auc_drop for r in values[:-1]] == [0.0] * 9 and values[-1].feature == "revenue"
    # Shuffled at random, the scores of churners and others are alike.
    assert values[-1].auc == 1.0 and values[-1].shuffled_auc == pytest.approx(0.5, abs=0.07)
    one_class = permutation.feature_values(model, rows.withColumn(LABEL, F.lit(0)), repeats=1).collect()
    assert len(one_class) == 10 and {r.auc_drop for r in one_class} == {None}


def test_training_and_test_months_must_not_meet(spark):
    with pytest.raises(ValueError, match="3 months"):
        evaluation.feature_value_on_new_months(spark, sf_dir("sf0.01"), START, "2023-06-01", "2023-08-01", "2023-09-01")


def test_sale_profiles_of_hand_made_sales(spark):
    on_time, late = ("2021-03-09 00:00:00", "2021-03-10 00:00:00"), ("2021-03-10 00:00:01", "2021-03-10 00:00:00")
    orders = [(1, "2021-03-01 00:00:00", *late), (2, "2021-03-31 23:59:59", *on_time), (3, "2021-04-10 00:00:00", None, None),
              (4, "2020-09-30 23:59:59", *late), (5, "2021-03-05 00:00:00", *late)]
    tables = make_tables(spark, [(i, "shipped", *times) for i, *times in orders],
                         [(1, 7, 11, 5, 0), (1, 7, 12, 5, 0), (2, 7, 13, 3, 0), (3, 7, 13, 8, 0), (4, 7, 11, 99, 0), (5, 7, 11, 99, 0),
                          (1, 8, 14, 4, 0), (1, 8, 11, 4, 0)],
                         [(7, "SP"), (7, "SP")], [(11, "toys"), (12, "books"), (13, None)])
    april, may, june = date(2021, 4, 1), date(2021, 5, 1), date(2021, 6, 1)
    # Order 1 is known to be delivered until May, order 5 never.
    known = [(1, [(april, june)]), (2, [(april, date(2021, 7, 1))]), (3, [(may, date(2021, 7, 1))]), (4, [(april, june)])]
    spans = spark.createDataFrame(known, "order_id long, _spans array<struct<first:date,end:date>>")
    got = sorted(tuple(r) for r in sale_profiles(spark, tables, spans, [april, may, june]).collect())
    assert got == [(april, 7, 0.5, "SP", "books"), (april, 8, 1.0, None, "toys"), (may, 7, pytest.approx(1 / 3), "SP", None),
                   (may, 8, 1.0, None, "toys"), (june, 7, 0.0, "SP", None)]


def test_added_features_share_rows_with_the_plain_test(spark, store):
    folder = sf_dir("sf0.01")
    plain = evaluation.walk_forward_evaluation(spark, folder, start=START, end="2023-05-01", store=store + "/a").collect()
    more = evaluation.added_features_test(spark, folder, start=START, end="2023-05-01", store=store + "/b").collect()
    assert sorted((r.ref_date, r.test_rows, r.auc, r.accuracy) for r in more) == sorted(
        (r.ref_date, r.test_rows, r.auc, r.accuracy) for r in plain)
    assert all(0 <= r.more_auc <= 1 for r in more)
