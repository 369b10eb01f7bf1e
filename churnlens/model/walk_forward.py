"""Out-of-time models: for each date a tree fitted only on labels known by then.

The label of a panel date r is known once its whole window has passed, at r + horizon months. A
date d is therefore scored by a tree that has seen the rows of the dates r with
r + horizon <= d, and never its own. The panel must be free of look-ahead itself
(features that count only what was known at each date).

Trees of different dates don't depend on each other, so several are fitted at once. Their
training rows are dealt by key into a fixed number of partitions and sorted there, so that
rows of later dates cannot change what MLlib samples for thresholds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import distinct_dates, shift_months_value
from churnlens.model import tree
from churnlens.schema import FEATURES

FITS_AT_ONCE = 4


def known_dates(dates, horizon: int) -> dict[date, list[date]]:
    """For each date that has any: the dates whose labels are known by then."""
    dates = distinct_dates(dates)
    known = {d: [r for r in dates if shift_months_value(r, horizon) <= d] for d in dates}
    return {d: earlier for d, earlier in known.items() if earlier}


def rows_per_date(rows: DataFrame) -> dict[date, int]:
    """Number of panel rows of each date (as many as the calendar has)."""
    return {r.ref_date: r["count"] for r in rows.groupBy("ref_date").count().collect()}


def fit_each_date(rows: DataFrame, known: Mapping[date, Sequence[date]], max_depth: int, max_bins: int = 1024,
                  seed: int = 42, numbers=FEATURES, texts=()) -> dict[date, PipelineModel]:
    """A tree for each date in `known`, fitted on the rows of the dates listed for it.

    `rows` is read once per date, so it should be a saved table, best partitioned by ref_date.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def fit(d: date) -> PipelineModel:
        training = (rows.where(F.col("ref_date").isin(list(known[d]))).repartition(parts, "ref_date", "seller_id")
                    .sortWithinPartitions("ref_date", "seller_id"))
        return tree.fit_tree(training, max_depth, max_bins, seed, numbers, texts)

    with ThreadPool(FITS_AT_ONCE) as pool:
        return dict(zip(known, pool.map(inheritable_thread_target(rows.sparkSession)(fit), known)))


def score_each_date(rows: DataFrame, models: Mapping[date, PipelineModel]) -> DataFrame:
    """The rows of each date in `models`, scored by its tree."""
    if not models:
        return rows.where("false").withColumns({tree.PROBABILITY: F.lit(0.0), tree.LEAF: F.lit(0).cast("long")})
    return reduce(DataFrame.unionByName, [
        tree.predict(model, rows.where(F.col("ref_date") == F.lit(d))) for d, model in models.items()])
