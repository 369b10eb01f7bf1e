"""Exact accuracy and ROC AUC of churn probabilities, computed on the executors."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.running import running_totals


def score_metrics(scored: DataFrame, prob: str = "churn_prob", label: str = "churned", keys=(),
                  weight: str | None = None) -> DataFrame:
    """One row (per value of `keys`, if given): pairs, accuracy at the 0.5 cut (ties give 0) and exact AUC.

    AUC is the chance that a random churner scores above a random
    non-churner, ties counting one half: rows are reduced to one per distinct
    score with its positive and negative counts, negatives below each score
    come from distributed running totals, and
    auc = sum(pos * (neg_below + neg / 2)) / (P * N). It is null when only
    one class is present. `weight` names a column with the number of pairs a row stands for.
    """
    y = F.col(label).cast("long")
    pairs_of = F.col(weight) if weight else F.lit(1)
    per_score = scored.groupBy(*keys, F.col(prob).alias("_s")).agg(
        F.sum(y * pairs_of).alias("pos"), F.sum((F.lit(1) - y) * pairs_of).alias("neg"))
    ranked = running_totals(per_score, "_s", ["neg"], keys)
    right = F.when(F.col("_s") > F.lit(0.5), F.col("pos")).otherwise(F.col("neg"))
    totals = (ranked.groupBy(*keys) if keys else ranked).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_area"),
        F.sum(right).alias("_correct"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    pairs = F.coalesce(F.col("_p") + F.col("_n"), F.lit(0)).cast("long")
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_area") / (F.col("_p").cast("double") * F.col("_n").cast("double")))
    accuracy = F.when(pairs > 0, F.col("_correct") / pairs)
    return totals.select(*keys, pairs.alias("pairs"), accuracy.cast("double").alias("accuracy"),
                         auc.cast("double").alias("auc"))


def _poisson(uniform) -> Column:
    """A draw from the Poisson distribution with mean 1, from a uniform number in [0, 1)."""
    below, chance = 0.0, math.exp(-1)
    steps = []
    for k in range(1, 18):  # 18 or more have a chance below the precision of a double
        below += chance
        chance /= k
        steps.append((uniform >= below).cast("int"))
    return reduce(Column.__add__, steps)


def counts_by_score(scored: DataFrame, unit: str) -> DataFrame:
    """Rows per unit, score and label, dealt so that a task gets few scores, however many rows there are."""
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (scored.groupBy(F.col(unit).cast("string").alias("unit"), "churn_prob", "churned").agg(F.count(F.lit(1)).alias("n"))
            .repartitionByRange(parts, "churn_prob", "unit"))


def quality_intervals(scored: DataFrame, unit: str, resamples: int = 1000, seed: int = 1) -> DataFrame:
    """Accuracy and AUC of `scored` with the bounds of their 95% intervals, one row per metric.

    Rows of one `unit` (a seller, say) belong together, so a resample draws whole units: all rows
    of a unit count k times, with k from the Poisson distribution with mean 1. Draws come from
    a hash of the unit, the resample and the seed, so they are the same wherever a row lies and
    in every run. Each row meets all resamples in one pass, which keeps only counts per score; as a
    task gets few scores, these counts fit in its memory.
    """
    if resamples < 1:
        raise ValueError("at least one resample is required")
    counts = counts_by_score(scored, unit)
    drawn = counts.select("*", F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample"))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "resample", "unit"), 11) * 2.0 ** -53
    # Units that aren't drawn add 0: a filter on the draw would compute it once per comparison.
    drawn = (drawn.groupBy("resample", "churn_prob", "churned").agg(F.sum(_poisson(uniform) * F.col("n")).alias("times"))
             .where("times > 0"))
    bounds = _by_metric(score_metrics(drawn, keys=["resample"], weight="times")).groupBy("metric").agg(
        F.percentile("value", F.lit(0.025)).alias("low"), F.percentile("value", F.lit(0.975)).alias("high"))
    return _by_metric(score_metrics(scored)).join(bounds, "metric", "left").select("metric", "value", "low", "high")


def _by_metric(measured: DataFrame) -> DataFrame:
    return measured.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("accuracy", "auc")])).alias("m")).select("m.*")
