"""What each feature is worth to a fitted tree: the AUC lost when its values are shuffled."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.model import metrics, tree
from churnlens.operators.running import running_totals
from churnlens.schema import LABEL


def _numbered(rows: DataFrame, place, keys=()) -> DataFrame:
    """`rows` with `position` from 0 in the order of `place` (per value of `keys`), without a single sorting task."""
    ordered = running_totals(rows.withColumns({"_place": place, "_one": F.lit(1)}), "_place", ["_one"], keys)
    return ordered.withColumnRenamed("_one_before", "position").drop("_place", "_one", "_one_total")


def feature_values(model: PipelineModel, rows: DataFrame, repeats: int = 10, seed: int = 1) -> DataFrame:
    """feature, auc, shuffled_auc (mean over `repeats`) and auc_drop, the least needed feature first.

    In each repeat the rows are put in a random order, and row i takes the value of the i-th row
    there, nulls included; every order is equally likely. One order serves all features, each of
    which is exchanged on its own. Features that no split tests cannot change a score and are
    not scored again. `rows` needs ref_date and seller_id as its key.
    """
    if repeats < 1:
        raise ValueError("at least one repeat is required")
    spark = rows.sparkSession
    names = tree.feature_names(model)
    auc = metrics.score_metrics(tree.predict(model, rows)).first().auc
    tested = sorted({split[0] for path in tree.split_paths(tree.fitted_root(model)) for split in path})
    every = spark.createDataFrame([(f, auc) for f in names], "feature string, auc double")
    if not tested or auc is None:
        return every.select("feature", "auc", F.col("auc").alias("shuffled_auc"), (F.col("auc") * 0).alias("auc_drop"))
    key = F.struct("ref_date", "seller_id")
    takers = _numbered(rows.select("ref_date", "seller_id", *names, LABEL), key)
    drawn = F.struct(F.xxhash64(F.lit(seed), "repeat", "ref_date", "seller_id"), "ref_date", "seller_id")
    givers = _numbered(rows.select("ref_date", "seller_id", F.struct(*tested).alias("given"),
                                   F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat")), drawn, ["repeat"])
    exchanged = (takers.join(givers.select("position", "repeat", "given"), "position")
                 .select("*", F.explode(F.lit(tested)).alias("feature"))
                 .withColumns({f: F.when(F.col("feature") == f, F.col(f"given.{f}")).otherwise(F.col(f)) for f in tested}))
    shuffled = (metrics.score_metrics(tree.predict(model, exchanged), keys=["feature", "repeat"])
                .groupBy("feature").agg(F.avg("auc").alias("shuffled")))
    return (every.join(shuffled, "feature", "left")
            .select("feature", "auc", F.coalesce("shuffled", "auc").alias("shuffled_auc"))
            .withColumn("auc_drop", F.col("auc") - F.col("shuffled_auc")).orderBy("auc_drop", "feature"))
