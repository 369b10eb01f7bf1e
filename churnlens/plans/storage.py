"""Storage jobs: saved snapshots and panels, CSV round trips, score exports, appends and backfills."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.dates import parse_date, shift_months_value
from churnlens.model import tree
from churnlens.operators import features, summary
from churnlens.operators.windows import interval_tables, window_span
from churnlens.plans import params as P
from churnlens.plans.models import ensure_model, materialize, train_from_saved_panel
from churnlens.plans.panel import churn_training_table, panel_dates
from churnlens.schema import PANEL, PANEL_COLUMNS
from churnlens.session import new_run_dir
from churnlens.sources import bucketed, storage
from churnlens.sources.tables import ShopTables, load_shop_tables


def save_feature_snapshot(spark: SparkSession, data_dir: str, d=P.REF_DATE, stage: str = "train",
                          store: str | None = None) -> DataFrame:
    """Store the snapshot of d as the stage's table, replacing the last one, and read it back."""
    store = store or new_run_dir(spark, "save_feature_snapshot")
    snapshot = features.seller_feature_snapshot(spark, load_shop_tables(spark, data_dir), d)
    storage.save_snapshot(snapshot, store, stage)
    return spark.table(storage.snapshot_table_name(stage))


def save_panel_table(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                     store: str | None = None) -> DataFrame:
    """Store the panel as the table named for its range, replacing it, and read it back by name."""
    store = store or new_run_dir(spark, "save_panel_table")
    churn_training_table(spark, data_dir, start, end, save_table=True, store=store)
    return spark.table(storage.panel_table_name(start, end)).select(*PANEL_COLUMNS)


def export_panel_csv(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                     store: str | None = None) -> DataFrame:
    """Write the panel as CSV with a header and read it back with the declared types."""
    store = store or new_run_dir(spark, "export_panel_csv")
    churn_training_table(spark, data_dir, start, end, save_csv=True, store=store)
    path = storage.panel_csv_path(store, start, end)
    return storage.all_accepted(*storage.read_panel_csv(spark, path), path)


def load_panel_csv(spark: SparkSession, data_dir: str, path: str | None = None,
                   quarantine: str | None = None, start=P.PANEL_START, end=P.PANEL_END) -> DataFrame:
    """Read a panel CSV with the declared schema; malformed rows go to the quarantine folder.

    Without a path the panel of [start, end] is exported first and read back.
    """
    if path is None:
        store = new_run_dir(spark, "load_panel_csv")
        churn_training_table(spark, data_dir, start, end, save_csv=True, store=store)
        path = storage.panel_csv_path(store, start, end)
    accepted, rejected = storage.read_panel_csv(spark, path)
    rejected.write.mode("overwrite").parquet(quarantine or path.rstrip("/") + "_rejected")
    return accepted


def export_scores_table(spark: SparkSession, data_dir: str, d=P.SCORE_DATE, model_path: str | None = None,
                        store: str | None = None, name: str | None = None) -> DataFrame:
    """Create the score table of d, failing if it exists, and read it back by name.

    `name` is churn_scores followed by the name of the store's folder, unless given.
    """
    store = store or new_run_dir(spark, "export_scores_table")
    name = name or re.sub(r"\W", "_", f"churn_scores_{store.rstrip('/').rsplit('/', 1)[-1]}")
    storage.create_score_table(_scores(spark, data_dir, d, model_path), storage.score_table_path(store), name)
    return spark.table(name)


def export_scores_csv(spark: SparkSession, data_dir: str, d=P.SCORE_DATE, model_path: str | None = None,
                      store: str | None = None) -> DataFrame:
    """Write the scores of d as CSV, replacing earlier scores, and read them back."""
    store = store or new_run_dir(spark, "export_scores_csv")
    scores = _scores(spark, data_dir, d, model_path)
    path = storage.write_scores_csv(scores, storage.scores_csv_path(store))
    return storage.read_scores_csv(spark, path)


def _scores(spark, data_dir, d, model_path):
    model = ensure_model(spark, data_dir, model_path)
    snapshot = features.seller_feature_snapshot(spark, load_shop_tables(spark, data_dir), d)
    return tree.score_snapshot(model, snapshot)


def append_month(spark: SparkSession, tables: ShopTables, panel_path: str, d) -> DataFrame:
    """Build the panel rows of d and replace only that ref_date partition of the saved panel."""
    rows = features.seller_panel(spark, tables, [parse_date(d)])
    storage.replace_panel_dates(rows, panel_path, [parse_date(d)])
    return storage.read_panel_table(spark, panel_path)


def append_panel_month(spark: SparkSession, data_dir: str, d=P.PANEL_END, panel_path: str | None = None,
                       start=P.PANEL_START) -> DataFrame:
    """Add reference date d to a saved panel, replacing d if present; return the whole panel.

    Without a saved panel, one covering start up to the month before d is
    saved first, so the result is the panel from start to d.
    """
    tables = load_shop_tables(spark, data_dir)
    if panel_path is None:
        store = new_run_dir(spark, "append_panel_month")
        previous = shift_months_value(d, -1)
        storage.save_panel_table(features.seller_panel(spark, tables, panel_dates(start, previous)),
                                 store, start, previous)
        panel_path = storage.panel_table_path(store, start, previous)
    return append_month(spark, tables, panel_path, d)


def _ledger_path(panel_path: str) -> str:
    return panel_path.rstrip("/") + "_finished_dates"


def finished_dates(spark: SparkSession, panel_path: str) -> set:
    """Reference dates whose panel rows are committed (a list as long as the calendar)."""
    ledger = storage.read_parquet_table(spark, _ledger_path(panel_path), T.StructType([PANEL["ref_date"]]),
                                        missing_as_empty=True)
    return {row.ref_date for row in ledger.distinct().collect()}


def backfill_panel(spark: SparkSession, tables: ShopTables, panel_path: str, start, end,
                   stop_after: int | None = None, dates_per_commit: int = 1) -> DataFrame:
    """Build the panel into panel_path, skipping dates finished by an earlier run.

    The tables are read once per run, for all dates still to build: their interval summaries are
    kept in the shared folder, and every commit reads only those. Dates are committed
    `dates_per_commit` at a time (one by default): each group replaces only its own ref_date
    partitions, and its dates are recorded as finished only after that write commits. A run
    stopped at any point therefore leaves whole dates only, and a restart redoes at most the
    group in flight. stop_after ends the run after that many new dates (to stop a long run in
    steps).
    """
    if dates_per_commit < 1:
        raise ValueError("dates_per_commit must be at least 1")
    done = finished_dates(spark, panel_path)
    todo = [d for d in panel_dates(start, end) if d not in done]
    if stop_after is not None:
        todo = todo[:stop_after]
    if todo:
        day_map, window_map = interval_tables(spark, todo, P.LOOKBACK, P.HORIZON)
        summaries = materialize(
            features.interval_summaries(tables, day_map, window_span(todo, P.LOOKBACK, P.HORIZON)))
    for i in range(0, len(todo), dates_per_commit):
        group = todo[i:i + dates_per_commit]
        rows = features.panel_of(summaries, window_map.where(F.col("ref_date").isin(group)))
        storage.replace_panel_dates(rows, panel_path, group)
        (spark.createDataFrame([(d,) for d in group], "ref_date date").write.mode("append")
         .parquet(_ledger_path(panel_path)))
    return storage.read_panel_table(spark, panel_path)


def restartable_panel_backfill(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                               store: str | None = None, dates_per_commit: int = 1) -> DataFrame:
    """Backfill the panel of [start, end] into the store, resuming an earlier run of the same store."""
    store = store or new_run_dir(spark, "restartable_panel_backfill")
    return backfill_panel(spark, load_shop_tables(spark, data_dir),
                          storage.panel_table_path(store, start, end), start, end,
                          dates_per_commit=dates_per_commit)


def panel_from_bucketed_orders(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                               store: str | None = None, buckets: int = bucketed.BUCKETS) -> DataFrame:
    """Store orders and lines by order, and build the panel from these tables without moving lines to their orders."""
    store = store or new_run_dir(spark, "panel_from_bucketed_orders")
    tables = load_shop_tables(spark, data_dir)
    bucketed.save_by_order(tables, store, buckets)
    return features.seller_panel(spark, bucketed.load_by_order(spark, tables), panel_dates(start, end))


def stack_snapshot_runs(spark: SparkSession, data_dir: str, ranges=None) -> DataFrame:
    """Union panels built separately for each (start, end) range, keeping every row."""
    ranges = ranges or [(P.PANEL_START, "2023-05-01"), ("2023-04-01", P.PANEL_END)]
    tables = load_shop_tables(spark, data_dir)
    panels = [features.seller_panel(spark, tables, panel_dates(s, e)) for s, e in ranges]
    return summary.stack_panels(*panels)


def build_train_score_run(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                          score_date=P.SCORE_DATE, store: str | None = None) -> DataFrame:
    """Whole run: backfill the panel, fit and save the tree, score the sellers active at score_date.

    Every step writes to the store and can be rerun: the panel resumes from
    its finished dates, the model and the score CSV are replaced.
    """
    if parse_date(score_date) <= parse_date(end):
        raise ValueError("the score date must come after the panel's last date")
    store = store or new_run_dir(spark, "build_train_score_run")
    tables = load_shop_tables(spark, data_dir)
    backfill_panel(spark, tables, storage.panel_table_path(store, start, end), start, end)
    trained = train_from_saved_panel(spark, store, start, end, "table")
    model = tree.load_model(trained.model_path)
    scores = tree.score_snapshot(model, features.seller_feature_snapshot(spark, tables, score_date))
    path = storage.write_scores_csv(scores, storage.scores_csv_path(store))
    return storage.read_scores_csv(spark, path).where(F.col("seller_id").isNotNull())
