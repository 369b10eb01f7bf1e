"""Command-line jobs for spark-submit: build the panel, train the tree, score sellers, evaluate.

    spark-submit churnlens/cli.py build --data s3://bucket/raw --start 2023-01-01 --end 2023-09-01 --save-table
    spark-submit churnlens/cli.py train --start 2023-01-01 --end 2023-09-01 --file-type table
    spark-submit churnlens/cli.py score --data s3://bucket/raw --date 2023-10-01 --export csv
    spark-submit churnlens/cli.py evaluate --data s3://bucket/raw --start 2023-01-01 --end 2023-09-01

Saved tables, models and exports live under --store, which defaults to a
folder inside the cluster's spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from churnlens.functions.dates import monthly_calendar  # noqa: E402
from churnlens.model import tree  # noqa: E402
from churnlens.operators import features  # noqa: E402
from churnlens.plans import models, panel  # noqa: E402
from churnlens.plans import params as P  # noqa: E402
from churnlens.plans.storage import backfill_panel  # noqa: E402
from churnlens.session import build_session  # noqa: E402
from churnlens.sources import storage  # noqa: E402
from churnlens.sources.tables import load_shop_tables  # noqa: E402


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="churnlens", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build", help="build the labelled monthly panel")
    b.add_argument("--data", required=True, help="folder with <table>.parquet inputs")
    b.add_argument("--start", "-i", required=True)
    b.add_argument("--end", "-e", required=True)
    b.add_argument("--save-table", "-db", action="store_true", help="replace the panel table")
    b.add_argument("--save-file", "-f", action="store_true", help="replace the panel CSV")
    b.add_argument("--resume", action="store_true", help="build date by date, resuming finished dates")
    b.add_argument("--dates-per-commit", type=int, default=1,
                   help="with --resume, dates built and committed together")
    b.add_argument("--store")

    t = sub.add_parser("train", help="fit the tree on a saved panel and save it")
    t.add_argument("--start", "-i", required=True)
    t.add_argument("--end", "-e", required=True)
    t.add_argument("--file-type", required=True, choices=["table", "csv"])
    t.add_argument("--max-depth", type=int, default=P.TRAIN_DEPTH)
    t.add_argument("--store")

    s = sub.add_parser("score", help="score the sellers active at a date")
    s.add_argument("--data", required=True)
    s.add_argument("--date", "-d", required=True)
    s.add_argument("--export", required=True, choices=["table", "csv"])
    s.add_argument("--model", help="model folder (default: the store's model)")
    s.add_argument("--store")

    v = sub.add_parser("evaluate", help="base rate, in-sample accuracy and AUC of a tree")
    v.add_argument("--data", required=True)
    v.add_argument("--start", "-i", required=True)
    v.add_argument("--end", "-e", required=True)
    v.add_argument("--max-depth", type=int, default=P.EVAL_DEPTH)
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    owned = SparkSession.getActiveSession() is None
    spark = build_session(app=f"churnlens-{args.command}")
    store = getattr(args, "store", None) or storage.default_store(spark)
    if args.command == "build":
        if args.resume:
            tables = load_shop_tables(spark, args.data)
            backfill_panel(spark, tables, storage.panel_table_path(store, args.start, args.end),
                           args.start, args.end, dates_per_commit=args.dates_per_commit)
            if args.save_file:
                saved = storage.read_panel_table(spark, storage.panel_table_path(store, args.start, args.end))
                storage.write_panel_csv(saved, storage.panel_csv_path(store, args.start, args.end))
        else:
            panel.churn_training_table(spark, args.data, args.start, args.end, save_table=args.save_table,
                                       save_csv=args.save_file, store=store)
    elif args.command == "train":
        result = models.train_from_saved_panel(spark, store, args.start, args.end, args.file_type,
                                               args.max_depth)
        result.importances.show(truncate=False)
    elif args.command == "score":
        model = tree.load_model(args.model or models.model_path(store))
        snapshot = features.seller_feature_snapshot(spark, load_shop_tables(spark, args.data), args.date)
        scores = tree.score_snapshot(model, snapshot)
        if args.export == "table":
            storage.create_score_table(scores, storage.score_table_path(store))
        else:
            storage.write_scores_csv(scores, storage.scores_csv_path(store))
    elif args.command == "evaluate":
        result = models.evaluate_churn_model(spark, args.data, monthly_calendar(args.start, args.end),
                                             args.max_depth)
        result.metrics.show(truncate=False)
        result.importances.show(truncate=False)
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
