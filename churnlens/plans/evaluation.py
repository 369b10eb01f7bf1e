"""Evaluation on new months: how the churn model does on dates it could not have seen."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date, shift_months_value
from churnlens.model import metrics, permutation, tree, walk_forward
from churnlens.operators import feed, profile
from churnlens.operators.running import running_totals
from churnlens.plans import params as P
from churnlens.plans.models import materialize, training_rows
from churnlens.plans.panel import panel_dates, panel_status_as_of
from churnlens.schema import FEATURES, LABEL
from churnlens.session import new_run_dir
from churnlens.sources import storage
from churnlens.sources.tables import load_shop_tables, read_table


def known_panel(spark: SparkSession, data_dir: str, start, end, store: str) -> DataFrame:
    """The saved panel with statuses as known at each date, without the null seller."""
    panel_status_as_of(spark, data_dir, start, end, save_table=True, store=store)
    saved = storage.read_panel_table(spark, storage.panel_table_path(store, start, end))
    return saved.where(F.col("seller_id").isNotNull())


def _tested_dates(rows: DataFrame, start, end) -> tuple[dict[date, list[date]], dict[date, int]]:
    """Dates that have both test rows and training rows, with their training dates; and rows per date."""
    counts = walk_forward.rows_per_date(rows)
    known = walk_forward.known_dates(panel_dates(start, end), P.HORIZON)
    return {d: earlier for d, earlier in known.items() if d in counts and any(r in counts for r in earlier)}, counts


def scores_on_new_months(spark: SparkSession, data_dir: str, start, end, max_depth: int,
                         store: str) -> tuple[DataFrame, DataFrame]:
    """Test rows of all dates with churn_prob, and ref_date with train_rows."""
    rows = known_panel(spark, data_dir, start, end, store)
    known, counts = _tested_dates(rows, start, end)
    models = walk_forward.fit_each_date(rows, known, max_depth, P.MAX_BINS, P.SEED)
    trained = [(d, sum(counts.get(r, 0) for r in earlier)) for d, earlier in known.items()]
    return (materialize(walk_forward.score_each_date(rows, models)),
            spark.createDataFrame(trained, "ref_date date, train_rows long"))


def walk_forward_evaluation(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                            max_depth: int = P.TRAIN_DEPTH, store: str | None = None) -> DataFrame:
    """Per date: churn rate, accuracy and AUC of a tree that was fitted on what was known by then."""
    store = store or new_run_dir(spark, "walk_forward_evaluation")
    scored, trained = scores_on_new_months(spark, data_dir, start, end, max_depth, store)
    rates = scored.groupBy("ref_date").agg(F.avg(LABEL).alias("churn_rate"))
    measured = metrics.score_metrics(scored, keys=["ref_date"])
    return trained.join(rates, "ref_date").join(measured, "ref_date").select(
        "ref_date", "train_rows", F.col("pairs").alias("test_rows"), "churn_rate", "accuracy", "auc")


def call_list_backtest(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                       max_depth: int = P.TRAIN_DEPTH, store: str | None = None) -> DataFrame:
    """What each tenth of the retention call list would have reached in past months.

    Sellers are ranked by the revenue their churn was expected to cost, as in `retention_call_list`.
    """
    store = store or new_run_dir(spark, "call_list_backtest")
    scored, _ = scores_on_new_months(spark, data_dir, start, end, max_depth, store)
    at_risk = F.col("churn_prob") * F.col("revenue")
    listed = scored.select("ref_date", "churn_prob", "revenue", LABEL, at_risk.alias("at_risk"), F.lit(1).alias("one"),
                           F.struct(at_risk.isNull().alias("unknown"), (-at_risk).alias("least"), "seller_id").alias("place"))
    ranked = running_totals(listed, "place", ["one"], ["ref_date"])
    tenth = F.ceil(10 * (F.col("one_before") + 1) / F.col("one_total")).cast("int")
    churner = F.col(LABEL) == 1
    return ranked.groupBy("ref_date", tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("churn_prob").alias("expected_churners"),
        F.count(F.when(churner, 1)).alias("churners"), F.sum("at_risk").alias("revenue_at_risk"),
        F.coalesce(F.sum(F.when(churner, F.col("revenue"))), F.lit(0.0)).alias("churned_revenue"))


def model_quality_intervals(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                            max_depth: int = P.TRAIN_DEPTH, resamples: int = P.RESAMPLES,
                            store: str | None = None) -> DataFrame:
    """Out-of-time accuracy and AUC over all dates, with 95% intervals from resampled sellers."""
    store = store or new_run_dir(spark, "model_quality_intervals")
    scored, _ = scores_on_new_months(spark, data_dir, start, end, max_depth, store)
    return metrics.quality_intervals(scored, "seller_id", resamples)


def monthly_model_renewal(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                          max_depth: int = P.TRAIN_DEPTH, store: str | None = None) -> DataFrame:
    """The monthly routine over past dates: a new tree replaces the one in use only if it does better.

    Both are compared on v, the newest date whose labels are known; the new tree has seen only
    what was known at v. The store keeps the model in use, and the table `renewal_scores` with
    each date's scores, one partition per date.
    """
    store = store or new_run_dir(spark, "monthly_model_renewal")
    rows = known_panel(spark, data_dir, start, end, store)
    counts = walk_forward.rows_per_date(rows)
    known = walk_forward.known_dates(panel_dates(start, end), P.HORIZON)
    newest = {d: max(earlier) for d, earlier in known.items()}
    tested = {d: v for d, v in newest.items() if any(r in counts for r in known.get(v, []))}
    new_trees = walk_forward.fit_each_date(rows, {v: known[v] for v in sorted(set(tested.values()))}, max_depth,
                                           P.MAX_BINS, P.SEED)

    def auc(model, v: date) -> float | None:
        return metrics.score_metrics(tree.predict(model, rows.where(F.col("ref_date") == F.lit(v)))).first().auc

    used, trained_to, steps = None, None, []
    scores = storage.table_path(store, "renewal_scores")
    for d, v in sorted(tested.items()):
        new_auc, used_auc = auc(new_trees[v], v), auc(used, v) if used else None
        renewed = used is None or (new_auc is not None and used_auc is not None and new_auc > used_auc)
        if renewed:
            used, trained_to = new_trees[v], max(r for r in known[v] if r in counts)
            tree.save_model(used, f"{store.rstrip('/')}/models/churn_tree")
        scored = tree.score_snapshot(used, rows.where(F.col("ref_date") == F.lit(d)))
        scored.write.mode("overwrite").parquet(f"{scores}/ref_date={d}")
        steps.append((d, new_auc, used_auc, renewed, trained_to))
    routine = spark.createDataFrame(steps, "ref_date date, new_auc double, used_auc double, renewed boolean, trained_to date")
    if not steps:
        return routine.withColumns({"sellers": F.lit(0).cast("long"), "mean_prob": F.lit(None).cast("double")})
    saved = (spark.read.schema("seller_id long, churn_prob double, ref_date date").parquet(scores)
             .groupBy("ref_date").agg(F.count(F.lit(1)).alias("sellers"), F.avg("churn_prob").alias("mean_prob")))
    return routine.join(saved, "ref_date", "left").select(
        *routine.columns, F.coalesce("sellers", F.lit(0)).cast("long").alias("sellers"), "mean_prob")


def feature_value_on_new_months(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.VALUE_TRAIN_END,
                                test_start=P.VALUE_TEST_START, test_end=P.PANEL_END, repeats: int = P.SHUFFLES,
                                max_depth: int = P.TRAIN_DEPTH) -> DataFrame:
    """How much worse the tree predicts later months once one feature's values are shuffled.

    The test dates must start when the labels of all training dates are known.
    """
    if parse_date(test_start) < shift_months_value(end, P.HORIZON):
        raise ValueError(f"test dates must start at least {P.HORIZON} months after the last training date")
    model = tree.fit_tree(training_rows(spark, data_dir, start, end), max_depth, P.MAX_BINS, P.SEED)
    return permutation.feature_values(model, materialize(training_rows(spark, data_dir, test_start, test_end)), repeats)


def added_features_test(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                        max_depth: int = P.TRAIN_DEPTH, store: str | None = None) -> DataFrame:
    """Whether late deliveries, state and category improve the prediction of new months.

    Per date, two trees with the same training and test rows: one on the ten features, one on
    these and the seller's sale profile.
    """
    store = store or new_run_dir(spark, "added_features_test")
    tables = load_shop_tables(spark, data_dir, with_feed=True)
    dates = panel_dates(start, end)
    spans = feed.status_spans(tables.updates, read_table(spark, data_dir, "order_updates_archive"), dates)
    profiles = profile.sale_profiles(spark, tables, spans, dates, P.LOOKBACK)
    rows = materialize(known_panel(spark, data_dir, start, end, store).join(profiles, ["ref_date", "seller_id"], "left"))
    known, _ = _tested_dates(rows, start, end)

    def measured(prefix: str, **features) -> DataFrame:
        models = walk_forward.fit_each_date(rows, known, max_depth, P.MAX_BINS, P.SEED, **features)
        return metrics.score_metrics(walk_forward.score_each_date(rows, models), keys=["ref_date"]).select(
            "ref_date", F.col("pairs").alias(f"{prefix}rows"), F.col("auc").alias(f"{prefix}auc"),
            F.col("accuracy").alias(f"{prefix}accuracy"))

    more = measured("more_", numbers=[*FEATURES, *profile.PROFILE_NUMBERS], texts=profile.PROFILE_TEXTS)
    return measured("").join(more, "ref_date").select(
        "ref_date", F.col("rows").alias("test_rows"), "auc", "more_auc", "accuracy", "more_accuracy")
