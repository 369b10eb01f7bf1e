"""Sinks and saved tables: snapshots, panels, scores and CSV exports.

Tables are Parquet folders below a store root inside the cluster's shared
folder (see churnlens.session.store_root), and catalog tables that SQL reads by
name. Names last as long as the session's catalog; paths work without one. Each sink states its overwrite
rule: stage snapshots, panels and CSV exports are replaced, a single panel
date can be replaced on its own, and the score table is created once and a
second create fails.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.dates import parse_date
from churnlens.schema import PANEL, PANEL_COLUMNS, SCORES, SNAPSHOT, SNAPSHOT_COLUMNS
from churnlens.session import ensure_checkpoint_dir, store_root

STAGES = ("train", "predict")
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
CORRUPT = "_corrupt_record"


def default_store(spark: SparkSession) -> str:
    return store_root(spark)


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/tables/{name}"


def _compact(d) -> str:
    return parse_date(d).strftime("%Y%m%d")


def panel_table_name(start, end) -> str:
    """Saved panels are named for their date range: churn_panel_<start>_<end>."""
    return f"churn_panel_{_compact(start)}_{_compact(end)}"


def panel_table_path(store: str, start, end) -> str:
    return table_path(store, panel_table_name(start, end))


def panel_csv_path(store: str, start, end) -> str:
    return f"{store.rstrip('/')}/csv/{panel_table_name(start, end)}.csv"


def scores_csv_path(store: str) -> str:
    return f"{store.rstrip('/')}/csv/churn_scores.csv"


def score_table_path(store: str) -> str:
    return table_path(store, "churn_scores")


def snapshot_table_path(store: str, stage: str) -> str:
    return table_path(store, snapshot_table_name(stage))


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType,
                       missing_as_empty: bool = False) -> DataFrame:
    """Read a saved table by column name in schema order.

    A missing column is an error that names it. So is a missing table, unless
    `missing_as_empty` says that it may not have been written yet.
    """
    try:
        stored = spark.read.parquet(path).columns
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):  # saved without a single row
            return spark.createDataFrame([], schema)
        if missing_as_empty and ("PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)):
            return spark.createDataFrame([], schema)
        raise
    _require_fields(stored, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _require_fields(stored: list[str], schema: T.StructType, path: str) -> None:
    lacking = [name for name in schema.fieldNames() if name not in stored]
    if lacking:
        raise ValueError(f"{path} lacks the columns {', '.join(lacking)}")


def save_named_table(rows: DataFrame, name: str, store: str, partition_by=(), mode: str = "overwrite") -> str:
    """Save rows below `store` as the catalog table `name`, by default replacing an earlier one; returns the path."""
    path = table_path(store, name)
    (rows.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*partition_by)
     .option("path", path).saveAsTable(name))
    return path


def snapshot_table_name(stage: str) -> str:
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {STAGES}, not {stage!r}")
    return f"seller_snapshot_{stage}"


def save_snapshot(snapshot: DataFrame, store: str, stage: str) -> str:
    """Replace the stage's snapshot table (train or predict) and return its path."""
    return save_named_table(snapshot.select(*SNAPSHOT_COLUMNS), snapshot_table_name(stage), store)


def read_snapshot(spark: SparkSession, store: str, stage: str) -> DataFrame:
    return read_parquet_table(spark, snapshot_table_path(store, stage), SNAPSHOT)


def save_panel_table(panel: DataFrame, store: str, start, end) -> str:
    """Replace the whole panel table of the range, partitioned by ref_date, and return its path."""
    return save_named_table(panel.select(*PANEL_COLUMNS), panel_table_name(start, end), store, ["ref_date"])


def write_panel(panel: DataFrame, path: str) -> str:
    """Replace the panel at `path`, partitioned by ref_date."""
    (panel.select(*PANEL_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("ref_date").parquet(path))
    return path


def replace_panel_dates(panel: DataFrame, path: str, dates) -> None:
    """Replace the ref_date partitions of `dates` by their rows in `panel`; other dates stay as they are.

    A date without rows any more is left with an empty partition.

    Spark writes the new files to a staging folder and swaps the partitions in
    at commit, so an interrupted write leaves the previous state visible and a
    rerun replaces whatever a failed attempt left.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    rows = panel.select(*PANEL_COLUMNS).checkpoint()
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ref_date").parquet(path)
    present = {row.ref_date for row in rows.select("ref_date").distinct().collect()}
    for d in dates:
        if d not in present:
            (rows.where("false").drop("ref_date").write.mode("overwrite")
             .option("partitionOverwriteMode", "static").parquet(f"{path}/ref_date={d:%Y-%m-%d}"))
    name = path.rstrip("/").rsplit("/", 1)[-1]
    catalog = panel.sparkSession.catalog
    # The catalog remembers the files and partitions of a panel saved by name.
    if catalog.tableExists(name) and [c.name for c in catalog.listColumns(name) if c.isPartition] == ["ref_date"]:
        catalog.recoverPartitions(name)
        catalog.refreshTable(name)


def refresh_panel_dates(panel: DataFrame, path: str) -> list:
    """Make the saved panel at `path` equal to `panel`, and return the dates that had to be rewritten.

    `panel` should be materialised, as it is read twice. Dates with the same rows are left alone.
    """
    saved = read_panel_table(panel.sparkSession, path).withColumn("_n", F.lit(1))
    surplus = (saved.unionByName(panel.select(*PANEL_COLUMNS).withColumn("_n", F.lit(-1)))
               .groupBy(*PANEL_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0"))
    dates = sorted(row.ref_date for row in surplus.select("ref_date").distinct().collect())
    if dates:
        replace_panel_dates(panel.where(F.col("ref_date").isin(dates)), path, dates)
    return dates


def read_panel_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_table(spark, path, PANEL)


def write_panel_csv(panel: DataFrame, path: str) -> str:
    """Replace a CSV export of the panel: header row, no index, empty fields for nulls."""
    (panel.select(*PANEL_COLUMNS).write.mode("overwrite")
     .option("header", True)
     .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))
    return path


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read a CSV folder with a declared schema; return (accepted rows, rejected rows).

    Columns are matched by the names in the header; a missing one is an error.

    Fields that do not parse as their declared type, and lines with a wrong
    number of fields, are rejected with the raw line and a reason.
    """
    if not path:
        raise ValueError("a CSV path is required")
    header = spark.read.option("header", True).csv(path).columns
    _require_fields(header, schema, path)
    fields = [schema[name] if name in schema.fieldNames() else T.StructField(name, T.StringType()) for name in header]
    with_corrupt = T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(with_corrupt)
           .option("header", True)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT)
           .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
           .option("dateFormat", "yyyy-MM-dd")
           .csv(path))
    # Spark refuses a plan over raw CSV that needs only the corrupt-record
    # column (a count of rejected rows, say), so the parsed rows are
    # checkpointed to the shared folder once and both sides read that copy.
    ensure_checkpoint_dir(spark)
    parsed = raw.checkpoint(eager=True)
    ok = F.col(CORRUPT).isNull()
    accepted = parsed.where(ok).select(*schema.fieldNames())
    rejected = parsed.where(~ok).select(F.col(CORRUPT).alias("line"), *schema.fieldNames(),
                                        F.lit("malformed row").alias("reason"))
    return accepted, rejected


def all_accepted(accepted: DataFrame, rejected: DataFrame, path: str) -> DataFrame:
    """The accepted rows of a CSV of which no row may be lost; rejected rows are an error."""
    count = rejected.count()
    if count:
        raise ValueError(f"{path} has {count} malformed rows; load it with a quarantine or export it again")
    return accepted


def read_panel_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return read_csv_checked(spark, path, PANEL)


def create_score_table(scores: DataFrame, path: str, name: str | None = None) -> str:
    """Create the score table at `path`, and as catalog table `name` if given.

    If the table or its name already exists, the write fails and the table is kept.
    """
    writer = scores.select(*SCORES.fieldNames()).write.mode("errorifexists")
    if name:
        writer.option("path", path).saveAsTable(name)
    else:
        writer.parquet(path)
    return path


def write_scores_csv(scores: DataFrame, path: str) -> str:
    """Replace the score CSV: header seller_id,churn_prob and no index column."""
    scores.select(*SCORES.fieldNames()).write.mode("overwrite").option("header", True).csv(path)
    return path


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    return all_accepted(*read_csv_checked(spark, path, SCORES), path)
