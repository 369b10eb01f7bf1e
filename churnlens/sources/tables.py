"""Scan the raw marketplace tables with their declared schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table as Parquet with its declared schema.

    Declaring the schema skips footer inference on wide folders and makes a
    drifted file fail loudly instead of changing column types downstream.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class ShopTables:
    """The four tables the churn features read, plus the status feed."""

    orders: DataFrame
    items: DataFrame
    sellers: DataFrame
    products: DataFrame
    updates: DataFrame | None = None


def load_shop_tables(spark: SparkSession, data_dir: str, with_feed: bool = False) -> ShopTables:
    """Lazily bind the marketplace tables found in `data_dir`."""
    return ShopTables(
        orders=read_table(spark, data_dir, "shop_orders"),
        items=read_table(spark, data_dir, "order_items"),
        sellers=read_table(spark, data_dir, "sellers"),
        products=read_table(spark, data_dir, "products"),
        updates=read_table(spark, data_dir, "order_updates") if with_feed else None,
    )


def table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the tables in a folder: its entries that end in .parquet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    entries = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [entry.getPath().getName() for entry in entries]
    return sorted(name.removesuffix(".parquet") for name in names if name.endswith(".parquet"))


def scan_query(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Run a parameterised Spark SQL query as a source, binding `:name` markers."""
    return spark.sql(sql, args=args or None)


def dated_query(spark: SparkSession, data_dir: str, sql: str, dates) -> DataFrame:
    """Run SQL text written for one date `:d` for every date, and stack the results behind ref_date.

    The text may name any table that `data_dir` holds. Those it names are bound in a session
    of their own, so views of the caller stay as they are. Each date is a query of its own,
    because a text may use its date in any way.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for name in table_names(spark, data_dir):
        if re.search(rf"\b{re.escape(name)}\b", sql, re.IGNORECASE):
            read_table(session, data_dir, name).createOrReplaceTempView(name)
    return reduce(DataFrame.unionAll, [scan_query(session, sql, d=d).select(F.lit(d).alias("ref_date"), "*")
                                       for d in dates])
