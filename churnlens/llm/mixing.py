"""Draw documents so that sources reach target shares of a token budget.

Sources form a tree, such as domain, language, source. Each node shares its budget among its
children by weight. A child that has too few tokens (even after the allowed number of
passes) gives back the rest, which its siblings take up by weight; only what all of them
cannot use goes back to the node's own siblings. Each source then reads its documents in
passes ("epochs"), each in its own seeded order: whole passes first, and of the last pass
the longest start that fits the budget.

Everything is aggregates, windows over sums and joins with the plan, which has a row per
source and is broadcast up to `MOST_SOURCES` of them: then the texts themselves are never
shuffled, and a source that holds most documents stays spread over all tasks. A source's order is cut into `BLOCKS` blocks by key, sums per block find the
block where the budget ends, and only its rows are put in order.

Defined results: null or absent levels count as "unknown"; a document without text has no
tokens and comes with any start that reaches it; rows with one doc_id come or go together;
nodes of weight 0 get nothing; an empty table gives an empty result; columns of the documents
named `mix`, `mix_leaf` or `mix_end` are replaced or dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 4096
BYTES_PER_TOKEN = 4
MOST_SOURCES = 100_000


def token_estimate(text: Column) -> Column:
    """Tokens of a text at a mean of BYTES_PER_TOKEN bytes each."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")


def _small(plan: DataFrame) -> DataFrame:
    """`plan`, which must be cheap to count, marked for broadcast if it has at most MOST_SOURCES rows."""
    return F.broadcast(plan) if plan.limit(MOST_SOURCES + 1).count() <= MOST_SOURCES else plan


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
                 total: Column) -> DataFrame:
    """Add `budget` to `leaves` (the level columns and `capacity`, one row each).

    `weights` maps a node's path (a tuple of level values) to its weight among its siblings;
    others weigh 1. Children fill up like connected vessels: with children ordered by
    capacity per weight, the level if all before are full is (budget - their capacity) /
    (remaining weight), and the common level is the highest of these.
    """
    nodes = leaves.withColumn("budget", total.cast("double"))
    for depth, level in enumerate(levels, 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        listed = [(F.lit(True), 1.0)] + [
            (F.array(*path) == F.array(*map(F.lit, node)), w) for node, w in weights.items() if len(node) == depth]
        weight = F.coalesce(*[F.when(is_node, F.lit(float(w))) for is_node, w in reversed(listed)])
        children = (nodes.groupBy(*path).agg(F.sum("capacity").alias("room"), F.first("budget").alias("to_share"))
                    .withColumn("weight", weight))
        order = Window.partitionBy(*parent).orderBy(F.col("room") / F.nullif("weight", F.lit(0.0)), level)
        siblings = Window.partitionBy(*parent)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = (children.where("weight > 0")
                    .withColumn("filled", (F.col("to_share") - before) / rest)
                    .withColumn("height", F.max("filled").over(siblings))
                    .select(*path, F.least(F.col("room"), F.col("weight") * F.col("height")).alias("budget")))
        nodes = nodes.drop("budget").join(children, path)
    return nodes


def _order_key(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), F.col("doc_id").cast("long"))


def plan_mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float],
             budget_share: float, epochs: int, seed: int = 1, tokens: Column | None = None) -> DataFrame:
    """One row per source: its levels, tokens, budget, whole passes and the cut in the last one.

    `budget_share` is the budget as a share of all tokens there are. `tokens` gives each
    document's exact token count where it is known; by default it is estimated from the bytes.
    """
    tokens = token_estimate(F.col("text")) if tokens is None else F.coalesce(tokens.cast("long"), F.lit(0))
    names = list(levels)
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), tokens.alias("tokens"),
                        *[c.alias(n) for n, c in levels.items()]).checkpoint())
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("available"))
    total = leaves.agg((F.sum("available") * budget_share).alias("total")).first()[0] or 0.0
    plan = (share_budget(leaves.withColumn("capacity", F.col("available") * epochs), names, weights, F.lit(total))
            .withColumn("budget", F.floor("budget"))
            .withColumn("passes", F.coalesce(F.floor(F.col("budget") / F.nullif("available", F.lit(0))), F.lit(0)))
            .withColumn("left", F.col("budget") - F.col("passes") * F.col("available"))
            .drop("capacity").checkpoint())
    keyed = (rows.join(_small(plan.where("left > 0").select(*names, "passes", "left")), names)
             .withColumn("key", _order_key(seed, F.col("passes")))
             .withColumn("block", F.pmod(F.shiftright("key", 40), F.lit(BLOCKS))))
    in_order = Window.partitionBy(*names).orderBy("block")
    last_block = (keyed.groupBy(*names, "left", "block").agg(F.sum("tokens").alias("tokens"))
                  .withColumn("until", F.sum("tokens").over(in_order))
                  .where("until > left")
                  .groupBy(*names).agg(F.min(F.struct("block", F.expr("until - tokens").alias("before"))).alias("end"))
                  .select(*names, "end.block", "end.before").checkpoint())
    by_key = Window.partitionBy(*names).orderBy("key")
    cut = (keyed.join(_small(last_block), [*names, "block"])
           .withColumn("until", F.col("before") + F.sum("tokens").over(by_key))
           .where("until <= left").groupBy(*names).agg(F.max("key").alias("last_key")))
    return (plan.join(last_block.select(*names, F.col("block").alias("last_block")), names, "left")
            .join(cut, names, "left").checkpoint())


def draw(docs: DataFrame, plan: DataFrame, levels: Mapping[str, Column], seed: int = 1) -> DataFrame:
    """`docs` with the struct column `mix`: the levels and `copies`, how many passes hold the document."""
    names = list(levels)
    sources = plan.select(F.struct(*names).alias("mix_leaf"), F.struct("passes", "last_block", "last_key").alias("mix_end"))
    key = _order_key(seed, F.col("mix_end.passes"))
    block = F.pmod(F.shiftright(key, 40), F.lit(BLOCKS))
    # A source whose budget ends with a whole pass has no last block.
    in_last = (block < F.col("mix_end.last_block")) | (
        (block == F.col("mix_end.last_block")) & (key <= F.col("mix_end.last_key")))
    copies = F.col("mix_end.passes") + F.coalesce(in_last, F.lit(False)).cast("int")
    return (docs.withColumn("mix_leaf", F.struct(*[c.alias(n) for n, c in levels.items()]))
            .join(_small(sources), "mix_leaf")
            .withColumn("mix", F.struct("mix_leaf.*", copies.cast("int").alias("copies")))
            .drop("mix_leaf", "mix_end"))
