"""Fit, apply, save and inspect the churn decision tree with MLlib.

The tree is a DecisionTreeRegressor on the 0/1 churn label. Its variance
impurity p(1 - p) is half the Gini impurity 2p(1 - p), so it ranks every split
the same way as a Gini classification tree, and its leaf prediction is the
churn share of the leaf's training rows, which is the probability the model
exports. (A classification tree would merge sibling leaves that predict the
same class and report their pooled share instead.) Thresholds come from up to
max_bins candidate values per feature: every midpoint between distinct values
when a feature has at most max_bins of them, else approximate quantiles of a
sample of max_bins squared rows.

Missing features. A ratio is null when its denominator is zero (a seller whose
lines all lack a product has no freight per product), and a sum is null when
every summed value is. Nulls stay in the training rows and rank below every
number: the pipeline's first stage writes them as the lowest double, so the
tree can give them a branch of their own. The stage is saved with the model,
and scoring applies the same rule.

Text features. Besides numbers the tree can split on the values of text
columns, null among them, where rows to score may hold values that the training
rows lack. Each may have at most max_bins - 1 different values.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.schema import FEATURES, LABEL, require_columns

VECTOR = "features"
PROBABILITY = "churn_prob"
LEAF = "leaf"
MISSING_VALUE = -sys.float_info.max
MODEL_INPUT_SUFFIX = "__model_in"
TEXT_SUFFIX = "__text"


def training_rows(panel: DataFrame) -> DataFrame:
    """Panel rows the tree learns from: non-null sellers, ten features in order (nulls kept), and the label."""
    require_columns(panel, ["ref_date", "seller_id", *FEATURES, LABEL], "panel")
    return panel.where(F.col("seller_id").isNotNull()).select(
        "ref_date", "seller_id", *FEATURES, F.col(LABEL).cast("int").alias(LABEL))


def _input_stage(numbers, texts) -> SQLTransformer:
    """Adds the model's inputs: numbers with nulls as the lowest double, and texts with a mark that null lacks."""
    inputs = [f"coalesce(CAST({f} AS DOUBLE), CAST('{MISSING_VALUE!r}' AS DOUBLE)) AS {f}{MODEL_INPUT_SUFFIX}"
              for f in numbers]
    inputs += [f"coalesce(concat('=', {f}), '') AS {f}{TEXT_SUFFIX}" for f in texts]
    return SQLTransformer(statement=f"SELECT *, {', '.join(inputs)} FROM __THIS__")


def tree_pipeline(max_depth: int = 8, max_bins: int = 1024, seed: int = 42, numbers=FEATURES, texts=()) -> Pipeline:
    """Input stage, numbering of text values, VectorAssembler over the features, regression tree."""
    if max_depth < 0:
        raise ValueError("max_depth must not be negative")
    stages = [_input_stage(numbers, texts)]
    if texts:
        stages.append(StringIndexer(inputCols=[f + TEXT_SUFFIX for f in texts], handleInvalid="keep",
                                    outputCols=[f + MODEL_INPUT_SUFFIX for f in texts]))
    assembler = VectorAssembler(inputCols=[f + MODEL_INPUT_SUFFIX for f in [*numbers, *texts]], outputCol=VECTOR,
                                handleInvalid="error")
    tree = DecisionTreeRegressor(featuresCol=VECTOR, labelCol=LABEL, predictionCol=PROBABILITY,
                                 leafCol=LEAF, maxDepth=max_depth, maxBins=max_bins,
                                 minInstancesPerNode=1, minInfoGain=0.0, impurity="variance",
                                 seed=seed)
    return Pipeline(stages=[*stages, assembler, tree])


def fit_tree(rows: DataFrame, max_depth: int = 8, max_bins: int = 1024, seed: int = 42, numbers=FEATURES,
             texts=()) -> PipelineModel:
    """Fit the tree on training rows; the rows are persisted for the passes MLlib makes."""
    require_columns(rows, [*numbers, *texts, LABEL], "training rows")
    data = rows.select(*numbers, *texts, F.col(LABEL).cast("double").alias(LABEL))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return tree_pipeline(max_depth, max_bins, seed, numbers, texts).fit(data)
    finally:
        data.unpersist()


def tree_stage(model: PipelineModel):
    return model.stages[-1]


def feature_names(model: PipelineModel) -> list[str]:
    """The feature names the model was fitted with, in vector order."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    return [c.removesuffix(MODEL_INPUT_SUFFIX) for c in assembler.getInputCols()]


def predict(model: PipelineModel, rows: DataFrame, keep=()) -> DataFrame:
    """Add churn_prob (the leaf's churn share) and leaf (its index) to rows."""
    require_columns(rows, feature_names(model), "rows to score")
    scored = model.transform(rows)
    return scored.select(*[c for c in rows.columns if c not in keep], *keep,
                         F.col(PROBABILITY).cast("double").alias(PROBABILITY),
                         F.col(LEAF).cast("long").alias(LEAF))


def predicted_class(prob=PROBABILITY):
    """Class 1 only when the probability exceeds one half; a tie gives 0."""
    return (F.col(prob) > F.lit(0.5)).cast("int")


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Normalised total impurity decrease per feature, sorted ascending (all 0 without a split)."""
    values = tree_stage(model).featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(feature_names(model), values)]
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(rows, schema).orderBy("importance", "feature")


def leaf_churn_shares(scored: DataFrame) -> DataFrame:
    """Training rows, churners and churn share per leaf reached by the rows."""
    grouped = scored.groupBy(LEAF).agg(F.count(F.lit(1)).alias("leaf_rows"),
                                       F.sum(F.col(LABEL).cast("long")).alias("churners"))
    return grouped.select(F.col(LEAF).alias("leaf"), "leaf_rows", "churners",
                          (F.col("churners") / F.col("leaf_rows")).cast("double").alias("churn_share"))


@dataclass(frozen=True)
class Node:
    """A node of a fitted tree: its churn share and, unless it is a leaf, its split."""

    share: float
    feature: str | None = None
    threshold: float | None = None
    below: Node | None = None
    above: Node | None = None


def fitted_root(model: PipelineModel) -> Node:
    """The fitted tree, read from the model; its size is bounded by the depth it was fitted with."""
    names = feature_names(model)

    def read(node) -> Node:
        if node.getClass().getSimpleName() == "LeafNode":
            return Node(node.prediction())
        split = node.split()
        return Node(node.prediction(), names[split.featureIndex()], split.threshold(),
                    read(node.leftChild()), read(node.rightChild()))

    return read(tree_stage(model)._call_java("rootNode"))


def split_paths(root: Node) -> list[list[tuple]]:
    """For each leaf, numbered as `predict` does (from below to above), the splits on the way to it.

    A split is (feature, threshold, above, share before, share after).
    """
    if root.feature is None:
        return [[]]
    paths = []
    for child, above in ((root.below, False), (root.above, True)):
        first = (root.feature, root.threshold, above, root.share, child.share)
        paths += [[first, *path] for path in split_paths(child)]
    return paths


def cut(node: Node, depth: int) -> Node:
    """The tree that a fit of at most `depth` levels gives: splits are chosen from the root downwards.

    As in any fit, sibling leaves of equal share are one leaf.
    """
    if depth == 0 or node.feature is None:
        return Node(node.share)
    below, above = cut(node.below, depth - 1), cut(node.above, depth - 1)
    if below.feature is None and above.feature is None and below.share == above.share:
        return Node(node.share)
    return replace(node, below=below, above=above)


def save_model(model: PipelineModel, path: str) -> str:
    """Save the pipeline (feature names and tree), replacing an earlier model at path."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    if not path:
        raise ValueError("a model path is required")
    return PipelineModel.load(path)


def score_snapshot(model: PipelineModel, snapshot: DataFrame) -> DataFrame:
    """seller_id and churn_prob for every snapshot row with a known seller."""
    known = snapshot.where(F.col("seller_id").isNotNull())
    scored = model.transform(known.select("seller_id", *feature_names(model)))
    return scored.select("seller_id", F.col(PROBABILITY).cast("double").alias(PROBABILITY))
