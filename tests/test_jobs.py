"""Jobs without a SQL statement, checked on the sf0.01 tables by exact values, brute force and laws."""

import os

import pytest
from pyspark.sql import functions as F

from churnlens.model import metrics, tree
from churnlens.plans import models, panel, reports, storage
from churnlens.plans import params as P
from churnlens.schema import FEATURES

from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def test_approx_monthly_counts_are_close(spark, data_dir):
    exact = {r.month: r for r in reports.monthly_active_sellers(spark, data_dir).collect()}
    approx = {r.month: r for r in reports.approx_monthly_active_sellers(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    within = [abs(approx[m].sellers - exact[m].sellers) <= 0.05 * exact[m].sellers
              and abs(approx[m].orders - exact[m].orders) <= 0.05 * exact[m].orders for m in exact]
    assert sum(within) >= 0.95 * len(within)


def test_approx_quantiles_rank_error(spark, data_dir):
    snap = panel.seller_feature_snapshot(spark, data_dir)
    values = sorted(r.revenue for r in snap.collect() if r.seller_id is not None and r.revenue is not None)
    n = len(values)
    got = reports.approx_seller_revenue_quantiles(spark, data_dir).orderBy("q").collect()
    assert [r.q for r in got] == [0.25, 0.5, 0.75]
    assert [r.value for r in got] == sorted(r.value for r in got)
    for r in got:
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_top_sellers_order(spark, data_dir):
    top = reports.top_sellers_by_revenue(spark, data_dir, k=5).orderBy("position").collect()
    assert [r.position for r in top] == [1, 2, 3, 4, 5]
    assert [r.revenue for r in top] == sorted((r.revenue for r in top), reverse=True)


def test_train_score_reload_and_laws(spark, data_dir, store):
    imp = models.train_churn_tree(spark, data_dir, store=store).collect()
    assert sorted(r.feature for r in imp) == sorted(FEATURES)
    assert all(r.importance >= 0 for r in imp)
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    path = models.model_path(store)
    scores = models.score_active_sellers(spark, data_dir, model_path=path).collect()
    assert scores and all(0.0 <= r.churn_prob <= 1.0 for r in scores)
    assert all(r.seller_id is not None for r in scores)
    model = tree.load_model(path)
    snap = panel.seller_feature_snapshot(spark, data_dir, P.SCORE_DATE)
    by_features = {}
    for r in tree.predict(model, snap.where(F.col("seller_id").isNotNull())).collect():
        by_features.setdefault(tuple(r[f] for f in FEATURES), set()).add(r.churn_prob)
    assert all(len(p) == 1 for p in by_features.values())


def test_model_save_reload_scores_equal(spark, data_dir, store):
    rows = models.model_save_reload(spark, data_dir, store=store).collect()
    assert rows and all(r.prob_before == r.prob_after for r in rows)


def test_leaf_shares_and_classes(spark, data_dir):
    leaves = models.leaf_churn_shares(spark, data_dir).collect()
    rows = models.training_rows(spark, data_dir)
    n, churned = rows.count(), rows.where(F.col("churned") == 1).count()
    assert sum(r.leaf_rows for r in leaves) == n
    assert sum(r.churners for r in leaves) == churned
    assert all(r.churn_share == r.churners / r.leaf_rows for r in leaves)
    classes = models.predict_churn_class(spark, data_dir)
    check = classes.join(rows.select("ref_date", "seller_id", "churned"), ["ref_date", "seller_id"])
    per_prob = check.groupBy("churn_prob").agg(F.avg("churned").alias("share")).collect()
    assert all(r.share == pytest.approx(r.churn_prob) for r in per_prob)
    assert check.where(F.col("predicted") != (F.col("churn_prob") > 0.5).cast("int")).count() == 0


def test_evaluation_and_depth_sweep_laws(spark, data_dir):
    ev = models.churn_model_evaluation(spark, data_dir).collect()[0]
    rows = models.training_rows(spark, data_dir)
    share = rows.agg(F.avg("churned")).collect()[0][0]
    assert ev.accuracy >= max(share, 1 - share)
    assert ev.auc is None or ev.auc >= 0.5
    all_rows = panel.churn_training_table(spark, data_dir).agg(F.avg("churned")).collect()[0][0]
    assert ev.churn_rate == pytest.approx(all_rows)
    sweep = models.tree_depth_sweep(spark, data_dir, depths=(1, 2, 4, 8)).orderBy("max_depth").collect()
    accs = [r.accuracy for r in sweep]
    assert accs == sorted(accs)
    assert [r.leaves for r in sweep] == sorted(r.leaves for r in sweep)


def test_build_train_score_run_reruns_to_the_same_scores(spark, data_dir, store):
    first = sorted(map(tuple, storage.build_train_score_run(spark, data_dir, store=store).collect()))
    again = sorted(map(tuple, storage.build_train_score_run(spark, data_dir, store=store).collect()))
    assert first == again
    with pytest.raises(ValueError):
        storage.build_train_score_run(spark, data_dir, score_date=P.PANEL_END, store=store)


def test_score_table_export_refuses_second_run(spark, data_dir, store):
    path = models.model_path(store)
    models.train_churn_tree(spark, data_dir, store=store)
    first = storage.export_scores_table(spark, data_dir, model_path=path, store=store)
    n = first.count()
    with pytest.raises(Exception):
        storage.export_scores_table(spark, data_dir, model_path=path, store=store)
    assert first.count() == n


def test_score_metrics_stand_in_law(spark, data_dir):
    m = models.score_metrics(spark, data_dir).collect()[0]
    rows = models.training_rows(spark, data_dir)
    assert m.pairs == rows.count()
    scored = rows.select((F.lit(1.0) - F.col("active_month_ratio") * 6.0 / 7.0).alias("churn_prob"), "churned")
    pairs = [(r.churn_prob, r.churned) for r in scored.collect()]
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert m.auc == pytest.approx(brute)
    assert metrics.score_metrics(scored).collect()[0].auc == pytest.approx(brute)


def test_fitted_root_equals_the_exact_best_split(spark, data_dir):
    rows = models.training_rows(spark, data_dir)
    best = models.best_first_split(spark, data_dir).collect()[0]
    model = tree.fit_tree(rows, max_depth=1)
    root = tree.tree_stage(model)._call_java("rootNode")
    split = root.split()
    feature = FEATURES[split.featureIndex()]
    assert feature == best.feature
    assert split.threshold() == pytest.approx(best.threshold)
    left = tree.predict(model, rows).where(F.col(feature) <= best.threshold)
    assert left.count() == best.left_rows
    probs = [r.churn_prob for r in left.select("churn_prob").distinct().collect()]
    assert probs == [pytest.approx(best.left_share)]


def test_score_history_covers_known_panel_rows(spark, data_dir, store):
    models.train_churn_tree(spark, data_dir, store=store)
    history = models.score_history(spark, data_dir, model_path=models.model_path(store))
    known = panel.churn_training_table(spark, data_dir).where(F.col("seller_id").isNotNull())
    assert history.count() == known.count()
    assert history.where((F.col("churn_prob") < 0) | (F.col("churn_prob") > 1)).count() == 0
    joined = history.join(known.select("ref_date", "seller_id", F.col("churned").alias("label")),
                          ["ref_date", "seller_id"])
    assert joined.where(F.col("churned") != F.col("label")).count() == 0


def test_explanations_lead_from_the_root_to_the_score(spark, data_dir, store):
    models.train_churn_tree(spark, data_dir, store=store)
    path = models.model_path(store)
    scores = {r.seller_id: r.churn_prob for r in models.score_active_sellers(spark, data_dir, model_path=path).collect()}
    steps = {}
    for r in models.score_explanations(spark, data_dir, model_path=path).orderBy("seller_id", "step").collect():
        steps.setdefault(r.seller_id, []).append(r)
        assert r.above == (r.value is not None and r.value > r.threshold)
    assert set(steps) == set(scores)
    assert len({(s[0].feature, s[0].threshold, s[0].share_before) for s in steps.values()}) == 1
    for seller, way in steps.items():
        assert [r.step for r in way] == list(range(1, len(way) + 1))
        assert all(a.share_after == b.share_before for a, b in zip(way, way[1:]))
        assert way[-1].share_after == scores[seller]


def test_call_list_ranks_every_scored_seller_and_leaves_named_tables(spark, data_dir, store):
    models.train_churn_tree(spark, data_dir, store=store)
    path = models.model_path(store)
    rows = models.retention_call_list(spark, data_dir, model_path=path, store=store).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r.revenue_at_risk, r.seller_id))
    assert all(r.revenue_at_risk == r.churn_prob * r.revenue for r in rows)
    named = spark.sql("SELECT seller_id, churn_prob FROM churn_scores_20231001").collect()
    assert sorted((r.seller_id, r.churn_prob) for r in rows) == sorted(map(tuple, named))
    assert spark.table("seller_snapshot_20231001").count() >= len(rows)


def test_dated_query_leaves_the_views_of_the_caller_alone(spark, data_dir):
    spark.range(3).createOrReplaceTempView("shop_orders")
    try:
        text = "SELECT count(*) AS orders FROM shop_orders WHERE purchased_at < :d"
        rows = reports.dated_sql_report(spark, data_dir, "2023-01-01", "2023-02-01", text).collect()
        assert [str(r.ref_date) for r in rows] == ["2023-01-01", "2023-02-01"]
        assert 3 < rows[0].orders < rows[1].orders
        assert spark.table("shop_orders").count() == 3
    finally:
        spark.catalog.dropTempView("shop_orders")


def test_depth_sweep_equals_separate_fits(spark, data_dir):
    sweep = {r.max_depth: r for r in models.tree_depth_sweep(spark, data_dir, depths=(1, 3, 6)).collect()}
    rows = models.materialize(models.training_rows(spark, data_dir))
    for depth, found in sweep.items():
        fitted = tree.fit_tree(rows, max_depth=depth)
        own = metrics.score_metrics(tree.predict(fitted, rows)).collect()[0]
        assert (found.accuracy, found.auc) == (pytest.approx(own.accuracy), pytest.approx(own.auc))
        assert found.leaves == len(tree.split_paths(tree.fitted_root(fitted)))
