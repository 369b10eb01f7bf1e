"""Model jobs: training rows, fitting, scoring, evaluation and checks of the churn tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.dates import monthly_calendar, parse_date
from churnlens.model import drift, metrics, splits, tree
from churnlens.operators import features, summary
from churnlens.operators.running import running_totals
from churnlens.plans import params as P
from churnlens.plans.panel import churn_training_table, panel_dates
from churnlens.schema import FEATURES, LABEL
from churnlens.session import ensure_checkpoint_dir, new_run_dir
from churnlens.sources import storage
from churnlens.sources.tables import load_shop_tables, read_table, scan_query


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a frame into the shared folder so repeated passes do not recompute its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def training_rows(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END) -> DataFrame:
    """The rows and columns the tree is fitted on, without the null seller; null features stay null."""
    return tree.training_rows(churn_training_table(spark, data_dir, start, end))


def model_path(store: str) -> str:
    return f"{store.rstrip('/')}/models/churn_tree"


# Selects the call list from the score and snapshot tables, by their names.
REVENUE_AT_RISK = """
    SELECT s.seller_id, s.churn_prob, f.revenue, s.churn_prob * f.revenue AS revenue_at_risk
    FROM IDENTIFIER(:scores) s JOIN IDENTIFIER(:snapshot) f ON f.seller_id = s.seller_id
"""


@dataclass
class TrainResult:
    model: PipelineModel
    importances: DataFrame
    model_path: str
    panel_source: str


def train_from_saved_panel(spark: SparkSession, store: str, start, end, file_type: str = "table",
                           max_depth: int = P.TRAIN_DEPTH, max_bins: int = P.MAX_BINS,
                           seed: int = P.SEED, path: str | None = None) -> TrainResult:
    """Read a saved panel (table or CSV), fit the tree, save it and report importances."""
    panel_dates(start, end)
    if file_type == "table":
        source = storage.panel_table_path(store, start, end)
        panel = storage.read_panel_table(spark, source)
    elif file_type == "csv":
        source = storage.panel_csv_path(store, start, end)
        panel = storage.all_accepted(*storage.read_panel_csv(spark, source), source)
    else:
        raise ValueError("file_type must be 'table' or 'csv'")
    # The saved panel is already materialised and fit_tree persists its input
    # for MLlib's passes, so no checkpoint is needed here.
    model = tree.fit_tree(tree.training_rows(panel), max_depth, max_bins, seed)
    path = path or model_path(store)
    tree.save_model(model, path)
    return TrainResult(model, tree.feature_importances(spark, model), path, source)


def train_churn_tree(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                     file_type: str = "table", max_depth: int = P.TRAIN_DEPTH,
                     store: str | None = None) -> DataFrame:
    """Build and save the panel, fit the tree on the saved copy, save the model; return importances."""
    store = store or new_run_dir(spark, "train_churn_tree")
    churn_training_table(spark, data_dir, start, end, save_table=file_type == "table",
                         save_csv=file_type == "csv", store=store)
    return train_from_saved_panel(spark, store, start, end, file_type, max_depth).importances


def ensure_model(spark: SparkSession, data_dir: str, path: str | None) -> PipelineModel:
    """Load the model at path, or fit and save one on the default panel when none is given."""
    if path:
        return tree.load_model(path)
    store = new_run_dir(spark, "model")
    churn_training_table(spark, data_dir, P.PANEL_START, P.PANEL_END, save_table=True, store=store)
    result = train_from_saved_panel(spark, store, P.PANEL_START, P.PANEL_END)
    return tree.load_model(result.model_path)


def score_active_sellers(spark: SparkSession, data_dir: str, d=P.SCORE_DATE,
                         model_path: str | None = None) -> DataFrame:
    """Churn probability at d of every active, known seller, from the saved model."""
    model = ensure_model(spark, data_dir, model_path)
    snapshot = features.seller_feature_snapshot(spark, load_shop_tables(spark, data_dir), d)
    return tree.score_snapshot(model, snapshot)


def score_explanations(spark: SparkSession, data_dir: str, d=P.SCORE_DATE,
                       model_path: str | None = None) -> DataFrame:
    """Why each active seller got its score: the splits it passed, and how each moved the churn share."""
    model = ensure_model(spark, data_dir, model_path)
    snapshot = features.seller_feature_snapshot(spark, load_shop_tables(spark, data_dir), d)
    scored = tree.predict(model, snapshot.where(F.col("seller_id").isNotNull()))
    # At most one row per level and leaf of the tree.
    paths = [(leaf, step, *split) for leaf, path in enumerate(tree.split_paths(tree.fitted_root(model)))
             for step, split in enumerate(path, 1)]
    splits_passed = spark.createDataFrame(paths, "leaf long, step int, feature string, threshold double, "
                                                 "above boolean, share_before double, share_after double")
    passed = scored.join(F.broadcast(splits_passed), tree.LEAF)
    value = F.coalesce(*[F.when(F.col("feature") == f, F.col(f).cast("double")) for f in FEATURES])
    return passed.select("seller_id", "step", "feature", value.alias("value"), "threshold", "above",
                         "share_before", "share_after")


def retention_call_list(spark: SparkSession, data_dir: str, d=P.SCORE_DATE, model_path: str | None = None,
                        store: str | None = None) -> DataFrame:
    """Active sellers by the revenue their churn would cost, the costliest first.

    Saves the scores and the snapshot as the tables `churn_scores_<d>` and `seller_snapshot_<d>`,
    replacing earlier ones, and selects the list from them; SQL can read both by these names.
    """
    store = store or new_run_dir(spark, "retention_call_list")
    day = f"{parse_date(d):%Y%m%d}"
    names = {"snapshot": f"seller_snapshot_{day}", "scores": f"churn_scores_{day}"}
    model = ensure_model(spark, data_dir, model_path)
    snapshot = features.seller_feature_snapshot(spark, load_shop_tables(spark, data_dir), d)
    storage.save_named_table(snapshot, names["snapshot"], store)
    storage.save_named_table(tree.score_snapshot(model, spark.table(names["snapshot"])), names["scores"], store)
    at_risk = scan_query(spark, REVENUE_AT_RISK, **names)
    # Positions come from running totals, so that no task sorts all sellers.
    order = F.struct(F.col("revenue_at_risk").isNull(), -F.col("revenue_at_risk"), F.col("seller_id"))
    ranked = running_totals(at_risk.withColumns({"_order": order, "_one": F.lit(1)}), "_order", ["_one"])
    sellers = read_table(spark, data_dir, "sellers").groupBy("seller_id").agg(
        F.min(F.struct("state", "city", "zip_prefix")).alias("_at"))
    return ranked.join(sellers, "seller_id", "left").select(
        (F.col("_one_before") + 1).cast("long").alias("position"), "seller_id", "churn_prob", "revenue",
        "revenue_at_risk", "_at.state", "_at.city", "_at.zip_prefix")


def feature_drift(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                  d=P.SCORE_DATE) -> DataFrame:
    """How far each feature at a scoring date has moved from the training panel: when to fit anew."""
    snapshot = features.seller_feature_snapshot(spark, load_shop_tables(spark, data_dir), d)
    return drift.feature_drift(training_rows(spark, data_dir, start, end),
                               snapshot.where(F.col("seller_id").isNotNull()))


def score_history(spark: SparkSession, data_dir: str, dates=None,
                  model_path: str | None = None) -> DataFrame:
    """Backtest: scores at each date from one model, next to the label learnt later."""
    dates = dates or monthly_calendar(P.PANEL_START, P.PANEL_END)
    model = ensure_model(spark, data_dir, model_path)
    panel = features.seller_panel(spark, load_shop_tables(spark, data_dir), dates)
    rows = panel.where(F.col("seller_id").isNotNull())
    scored = tree.predict(model, rows.select("ref_date", "seller_id", *FEATURES, LABEL))
    return scored.select("ref_date", "seller_id", "churn_prob", LABEL)


def _fitted(spark, data_dir, start, end, max_depth):
    rows = materialize(training_rows(spark, data_dir, start, end))
    return rows, tree.fit_tree(rows, max_depth, P.MAX_BINS, P.SEED)


def predict_churn_class(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                        max_depth: int = P.TRAIN_DEPTH) -> DataFrame:
    """Probability and predicted class of each training row from the fitted tree."""
    rows, model = _fitted(spark, data_dir, start, end, max_depth)
    scored = tree.predict(model, rows)
    return scored.select("ref_date", "seller_id", "churn_prob",
                         tree.predicted_class().alias("predicted"))


def leaf_churn_shares(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                      max_depth: int = P.TRAIN_DEPTH) -> DataFrame:
    """Leaves of the fitted tree with their training rows, churners and churn share."""
    rows, model = _fitted(spark, data_dir, start, end, max_depth)
    return tree.leaf_churn_shares(tree.predict(model, rows))


def best_first_split(spark: SparkSession, data_dir: str, start=P.PANEL_START,
                     end=P.PANEL_END) -> DataFrame:
    """The exact best root split over all thresholds of all ten features."""
    return splits.best_first_split(training_rows(spark, data_dir, start, end))


def score_metrics(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END) -> DataFrame:
    """Exact accuracy and AUC of a stand-in score, 1 - active_month_ratio * 6 / 7, against churn."""
    rows = training_rows(spark, data_dir, start, end)
    stand_in = F.lit(1.0) - F.col("active_month_ratio") * F.lit(6.0) / F.lit(7.0)
    return metrics.score_metrics(rows.select(stand_in.alias("churn_prob"), LABEL))


def tree_depth_sweep(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                     depths=tuple(range(1, 11))) -> DataFrame:
    """In-sample accuracy, AUC and leaf count of trees of several depths on one panel.

    Only the deepest tree is fitted: shallower ones are its upper levels. The rows are reduced to
    counts per leaf and label, which then take the churn share of the leaf's ancestor at each depth.
    """
    if not depths:
        raise ValueError("at least one depth is required")
    depths = sorted({int(depth) for depth in depths})
    rows = materialize(training_rows(spark, data_dir, start, end))
    model = tree.fit_tree(rows, depths[-1], P.MAX_BINS, P.SEED)
    root = tree.fitted_root(model)
    paths = tree.split_paths(root)
    shares = [(depth, leaf, ([root.share] + [split[-1] for split in path])[:depth + 1][-1])
              for depth in depths for leaf, path in enumerate(paths)]
    leaves = [(depth, len(tree.split_paths(tree.cut(root, depth)))) for depth in depths]
    counts = tree.predict(model, rows).groupBy(tree.LEAF, LABEL).agg(F.count(F.lit(1)).alias("rows"))
    scored = counts.join(F.broadcast(spark.createDataFrame(shares, "max_depth int, leaf long, share double")), tree.LEAF)
    measured = metrics.score_metrics(scored, "share", LABEL, ["max_depth"], "rows")
    return (measured.join(spark.createDataFrame(leaves, "max_depth int, leaves long"), "max_depth")
            .select("max_depth", "accuracy", "auc", "leaves"))


@dataclass
class Evaluation:
    metrics: DataFrame
    importances: DataFrame


def evaluate_churn_model(spark: SparkSession, data_dir: str, dates=None,
                         max_depth: int = P.EVAL_DEPTH) -> Evaluation:
    """Base churn rate over all panel rows, and in-sample accuracy, AUC and importances of a tree."""
    dates = dates or monthly_calendar(P.PANEL_START, P.PANEL_END)
    panel = materialize(features.seller_panel(spark, load_shop_tables(spark, data_dir), dates))
    rows = tree.training_rows(panel)
    model = tree.fit_tree(rows, max_depth, P.MAX_BINS, P.SEED)
    fitted = metrics.score_metrics(tree.predict(model, rows)).withColumn("_k", F.lit(0))
    rate = summary.churn_rate(panel).withColumn("_k", F.lit(0))
    joined = rate.join(fitted, "_k").select("churn_rate", "accuracy", "auc")
    return Evaluation(joined, tree.feature_importances(spark, model))


def churn_model_evaluation(spark: SparkSession, data_dir: str, dates=None,
                           max_depth: int = P.EVAL_DEPTH, store: str | None = None) -> DataFrame:
    """The experiment over nine monthly dates: churn_rate, accuracy and auc in one row.

    The tree's feature importances (sorted ascending) are written next to it
    as the table `evaluation_importances` in the store.
    """
    result = evaluate_churn_model(spark, data_dir, dates, max_depth)
    store = store or new_run_dir(spark, "churn_model_evaluation")
    result.importances.write.mode("overwrite").parquet(storage.table_path(store, "evaluation_importances"))
    return result.metrics


def model_save_reload(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                      store: str | None = None) -> DataFrame:
    """Probabilities of every training row from the fitted model and from its saved and reloaded copy."""
    store = store or new_run_dir(spark, "model_save_reload")
    rows, model = _fitted(spark, data_dir, start, end, P.TRAIN_DEPTH)
    path = tree.save_model(model, model_path(store))
    reloaded = tree.load_model(path)
    if tree.feature_names(reloaded) != FEATURES:
        raise RuntimeError("the reloaded model lost its feature names")
    before = model.transform(rows).select("ref_date", "seller_id", *FEATURES,
                                          F.col("churn_prob").alias("prob_before"))
    after = reloaded.transform(before)
    return after.select("ref_date", "seller_id", "prob_before", F.col("churn_prob").alias("prob_after"))
