"""Running totals over a sorted column without sending a group to one task.

Rows are range-partitioned on (keys, order) into blocks. Each block sums its
own rows in order, a small table of block totals (one row per block and key)
turns into offsets, and every row adds its block's offset. The offsets table
has at most blocks + keys rows, a bound fixed before the job runs, so it is
broadcast. This is how exact AUC and exact best splits sort millions of
distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, order_col: str, sum_cols, keys=(), num_blocks: int | None = None,
                   with_next: bool = False) -> DataFrame:
    """Add <c>_before (sum over rows with a smaller order value) and <c>_total per key.

    (keys, order_col) must be unique in `df`; aggregate by them first. With
    with_next the next larger order value within the key is added as
    next_<order_col> (null on the last row). `keys` should take few values
    (features, say): range partitioning keeps each key's values contiguous,
    so the broadcast offsets table has at most blocks + key values rows.
    """
    keys = list(keys)
    sum_cols = list(sum_cols)
    spark = df.sparkSession
    n = num_blocks or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Both branches below must see the same blocks. Range bounds are sampled anew for every
    # exchange, so the rows are written once with the block they fell into.
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *keys, order_col).withColumn("_block", F.spark_partition_id()).checkpoint()

    local_w = Window.partitionBy("_block", *keys).orderBy(order_col)
    before_w = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = [F.coalesce(F.sum(c).over(before_w), F.lit(0)).alias(f"_local_{c}") for c in sum_cols]
    if with_next:
        local_cols.append(F.lead(order_col).over(local_w).alias("_local_next"))
    local = ranged.select("*", *local_cols)

    block_aggs = [F.sum(c).alias(f"_block_{c}") for c in sum_cols]
    if with_next:
        block_aggs.append(F.min(order_col).alias("_block_min"))
    blocks = ranged.groupBy("_block", *keys).agg(*block_aggs)
    order_w = Window.partitionBy(*keys).orderBy("_block")
    prior_w = order_w.rowsBetween(Window.unboundedPreceding, -1)
    all_w = Window.partitionBy(*keys)
    offset_cols = []
    for c in sum_cols:
        offset_cols.append(F.coalesce(F.sum(f"_block_{c}").over(prior_w), F.lit(0)).alias(f"_off_{c}"))
        offset_cols.append(F.sum(f"_block_{c}").over(all_w).alias(f"{c}_total"))
    if with_next:
        offset_cols.append(F.lead("_block_min").over(order_w).alias("_next_block_min"))
    offsets = blocks.select("_block", *keys, *offset_cols)

    out = local.join(F.broadcast(offsets), ["_block", *keys])
    result = [F.col(c) for c in df.columns]
    result += [(F.col(f"_off_{c}") + F.col(f"_local_{c}")).alias(f"{c}_before") for c in sum_cols]
    result += [F.col(f"{c}_total") for c in sum_cols]
    if with_next:
        result.append(F.coalesce("_local_next", "_next_block_min").alias(f"next_{order_col}"))
    return out.select(*result)
