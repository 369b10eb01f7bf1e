import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.model import metrics, splits, tree
from churnlens.schema import FEATURES, LABEL


def rows_with_x(spark, pairs):
    """Training rows whose only informative feature is revenue = x; other features are 0."""
    data = [(i, float(x), int(y)) for i, (x, y) in enumerate(pairs)]
    df = spark.createDataFrame(data, "seller_id long, x double, churned int")
    cols = [F.col("x").alias("revenue") if f == "revenue" else F.lit(0).cast(
        "double" if f in ("freight", "revenue_per_order", "freight_per_product", "freight_per_order",
                          "active_month_ratio") else "long").alias(f) for f in FEATURES]
    return df.select(F.lit("2017-01-01").cast("date").alias("ref_date"), "seller_id", *cols, LABEL)


def test_leaf_probabilities_are_churn_shares_not_merged(spark):
    pairs = [(0, 1)] + [(0, 0)] * 9 + [(1, 1)] * 4 + [(1, 0)] * 6
    rows = rows_with_x(spark, pairs)
    model = tree.fit_tree(rows, max_depth=3)
    probs = sorted({r.churn_prob for r in tree.predict(model, rows).collect()})
    assert probs == pytest.approx([0.1, 0.4])
    shares = tree.leaf_churn_shares(tree.predict(model, rows)).collect()
    assert sorted((r.leaf_rows, r.churners) for r in shares) == [(10, 1), (10, 4)]
    assert sum(r.leaf_rows for r in shares) == 20


def test_one_class_gives_zero_probability_and_null_auc(spark):
    rows = rows_with_x(spark, [(x, 0) for x in range(10)])
    model = tree.fit_tree(rows, max_depth=4)
    scored = tree.predict(model, rows)
    assert {r.churn_prob for r in scored.collect()} == {0.0}
    m = metrics.score_metrics(scored).collect()[0]
    assert m.auc is None and m.accuracy == 1.0 and m.pairs == 10
    imp = tree.feature_importances(spark, model).collect()
    assert all(r.importance == 0.0 for r in imp) and len(imp) == 10


def test_metrics_with_a_tie(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 0), (0.5, 0), (0.5, 1), (0.9, 1)],
                               "churn_prob double, churned int")
    m = metrics.score_metrics(df).collect()[0]
    assert m.pairs == 5
    assert m.accuracy == pytest.approx(0.8)
    assert m.auc == pytest.approx(5 / 6)


def brute_force_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force_across_blocks(spark):
    import random
    rng = random.Random(7)
    pairs = [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "churn_prob double, churned int").repartition(6)
    got = metrics.score_metrics(df).collect()[0]
    assert got.auc == pytest.approx(brute_force_auc(pairs), abs=1e-12)
    assert got.accuracy == pytest.approx(sum((s > 0.5) == (y == 1) for s, y in pairs) / 400)


def test_best_first_split_matches_brute_force_and_depth_one_tree(spark):
    import random
    rng = random.Random(3)
    pairs = [(rng.randint(0, 60), 1 if rng.random() < 0.3 else 0) for _ in range(300)]
    pairs = [(x, 1 if x > 40 and rng.random() < 0.8 else y) for x, y in pairs]
    rows = rows_with_x(spark, pairs)
    best = splits.best_first_split(rows).collect()[0]

    def gini(c, n):
        p = c / n
        return 2 * p * (1 - p)
    n, c = len(pairs), sum(y for _, y in pairs)
    values = sorted({x for x, _ in pairs})
    top = max(
        (gini(c, n) - (nl / n) * gini(cl, nl) - ((n - nl) / n) * gini(c - cl, n - nl), v)
        for v in values[:-1]
        for nl, cl in [(sum(1 for x, _ in pairs if x <= v), sum(y for x, y in pairs if x <= v))])
    assert best.feature == "revenue"
    assert best.gini_decrease == pytest.approx(top[0])
    assert top[1] <= best.threshold < values[values.index(top[1]) + 1]
    model = tree.fit_tree(rows, max_depth=1, max_bins=1024)
    root = tree.tree_stage(model).toDebugString
    assert "feature 0 <=" in root
    left = [r.churn_prob for r in tree.predict(model, rows).where(F.col("revenue") <= best.threshold)
            .select("churn_prob").distinct().collect()]
    assert left == [pytest.approx(best.left_share)]


def test_importances_sum_to_one_and_reload_scores_the_same(spark, store):
    pairs = [(x, 1 if x % 7 < 3 else 0) for x in range(200)]
    rows = rows_with_x(spark, pairs)
    model = tree.fit_tree(rows, max_depth=5)
    imp = tree.feature_importances(spark, model).collect()
    assert [r.feature for r in imp][-1] == "revenue"
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert [r.importance for r in imp] == sorted(r.importance for r in imp)
    path = tree.save_model(model, store + "/model")
    tree.save_model(model, store + "/model")
    again = tree.load_model(path)
    assert tree.feature_names(again) == FEATURES
    a = tree.predict(model, rows).select("seller_id", "churn_prob").collect()
    b = tree.predict(again, rows).select("seller_id", "churn_prob").collect()
    assert sorted(a) == sorted(b)


def test_null_features_stay_and_rank_below_every_number(spark, store):
    rows = rows_with_x(spark, [(x, x % 2) for x in range(-10, 10)]).withColumn(
        "freight", F.when(F.col(LABEL) == 0, F.col("freight") - 1000))
    kept = tree.training_rows(rows)
    assert kept.where("freight is null").count() == 10
    model = tree.load_model(tree.save_model(tree.fit_tree(kept, max_depth=1), store + "/model"))
    root = tree.fitted_root(model)
    assert (root.feature, root.below.share, root.above.share) == ("freight", 1.0, 0.0) and root.threshold < -10 ** 9
    assert tree.predict(model, kept).where(f"churn_prob <> {LABEL}").count() == 0
    best = splits.best_first_split(kept).first()
    assert (best.feature, best.left_rows, best.left_share) == ("freight", 10, 1.0)


def test_text_features_split_by_value(spark):
    rows = rows_with_x(spark, [(1, x % 2) for x in range(30)]).withColumn(
        "state", F.when(F.col(LABEL) == 1, F.lit("")).when(F.col("seller_id") % 3 > 0, F.lit("SP")))
    model = tree.fit_tree(rows, max_depth=1, texts=["state"])
    assert tree.predict(model, rows).where(f"churn_prob <> {LABEL}").count() == 0
    assert tree.predict(model, rows.withColumn("state", F.lit("unseen"))).count() == 30


def test_null_seller_rows_are_left_out(spark):
    rows = rows_with_x(spark, [(x, x % 2) for x in range(10)])
    with_null = rows.unionByName(rows.limit(1).withColumn("seller_id", F.lit(None).cast(T.LongType())))
    assert tree.training_rows(with_null).count() == 10


def test_accuracy_never_falls_with_depth(spark):
    import random
    rng = random.Random(11)
    pairs = [(rng.randint(0, 200), rng.randint(0, 1)) for _ in range(300)]
    rows = rows_with_x(spark, pairs).cache()
    last = 0.0
    for depth in range(1, 7):
        model = tree.fit_tree(rows, max_depth=depth)
        acc = metrics.score_metrics(tree.predict(model, rows)).collect()[0].accuracy
        assert acc >= last - 1e-12
        last = acc


def test_drift_is_the_largest_gap_of_cumulative_shares(spark):
    from churnlens.model.drift import feature_drift
    training = rows_with_x(spark, [(x, 0) for x in (1, 2, 3, 4)])
    scored = rows_with_x(spark, [(x, 0) for x in (3, 4)]).withColumn("freight", F.lit(None).cast("double"))
    drift = {r.feature: r for r in feature_drift(training, scored).collect()}
    assert set(drift) == set(FEATURES)
    assert drift["revenue"].distance == 0.5 and drift["order_count"].distance == 0.0
    assert (drift["freight"].train_nulls, drift["freight"].scored_nulls, drift["freight"].distance) == (0, 2, None)
