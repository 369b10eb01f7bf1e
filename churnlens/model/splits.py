"""The exact best first split of the churn tree, as a check on the fitted root.

Every threshold between two consecutive distinct values of every feature is
a candidate. Rows are unpivoted to (feature, value, label), reduced to one row
per distinct value, and cumulative counts come from distributed running
totals, so no feature's values are sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.model.tree import MISSING_VALUE
from churnlens.operators.running import running_totals
from churnlens.schema import FEATURES, LABEL


def _gini(churners, rows):
    p = churners / rows
    return F.lit(2.0) * p * (F.lit(1.0) - p)


def best_first_split(rows: DataFrame, features=FEATURES) -> DataFrame:
    """One row: feature, threshold, gini_decrease, left_rows and left_share of the best split.

    The threshold is the midpoint between the two neighbouring values; the
    left side holds the rows with value <= threshold. Ties in gini_decrease
    go to the first feature by name and the smallest threshold. A null ranks
    below every number, as it does in the fitted model.
    """
    long = rows.select(
        F.col(LABEL).cast("long").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                     F.coalesce(F.col(f).cast("double"), F.lit(MISSING_VALUE)).alias("value"))
                            for f in features])).alias("_fv"))
    long = long.select("_fv.feature", "_fv.value", "_y")
    per_value = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("c"))
    ranked = running_totals(per_value, "value", ["n", "c"], keys=["feature"], with_next=True)
    n_all, c_all = F.col("n_total").cast("double"), F.col("c_total").cast("double")
    n_left = (F.col("n_before") + F.col("n")).cast("double")
    c_left = (F.col("c_before") + F.col("c")).cast("double")
    n_right, c_right = n_all - n_left, c_all - c_left
    decrease = (_gini(c_all, n_all)
                - (n_left / n_all) * _gini(c_left, n_left)
                - (n_right / n_all) * _gini(c_right, n_right))
    candidates = ranked.where(F.col("next_value").isNotNull()).select(
        "feature",
        ((F.col("value") + F.col("next_value")) / F.lit(2.0)).alias("threshold"),
        decrease.alias("gini_decrease"),
        n_left.cast("long").alias("left_rows"),
        (c_left / n_left).alias("left_share"))
    return candidates.orderBy(F.col("gini_decrease").desc(), "feature", "threshold").limit(1)
