"""How far the features of scored sellers have moved from those the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.running import running_totals
from churnlens.schema import FEATURES
from churnlens.session import ensure_checkpoint_dir


def _values(rows: DataFrame, trained: int) -> DataFrame:
    pairs = [F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 6).alias("value")) for f in FEATURES]
    return rows.select(F.explode(F.array(*pairs)).alias("_v"), F.lit(trained).alias("trained"),
                       F.lit(1 - trained).alias("scored")).select("_v.*", "trained", "scored")


def feature_drift(training: DataFrame, scored: DataFrame) -> DataFrame:
    """Per feature: nulls on both sides, and the largest gap between the two cumulative shares.

    The gap (the Kolmogorov-Smirnov distance) is 0 for equal distributions and at most 1; it is
    null where a side has no values. Rows are reduced to one per distinct value before sorting.
    """
    spark = training.sparkSession
    ensure_checkpoint_dir(spark)
    per_value = (_values(training, 1).unionByName(_values(scored, 0)).groupBy("feature", "value")
                 .agg(F.sum("trained").alias("trained"), F.sum("scored").alias("scored")).checkpoint())
    ranked = running_totals(per_value.where(F.col("value").isNotNull()), "value", ["trained", "scored"], ["feature"])

    def share(side):
        return F.try_divide(F.col(f"{side}_before") + F.col(side), F.col(f"{side}_total"))

    gaps = ranked.groupBy("feature").agg(F.max(F.abs(share("trained") - share("scored"))).alias("distance"))
    nulls = per_value.where(F.col("value").isNull())
    names = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    return names.join(nulls, "feature", "left").join(gaps, "feature", "left").select(
        "feature", F.coalesce("trained", F.lit(0)).cast("long").alias("train_nulls"),
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored_nulls"), "distance")
