"""A Parquet table updated by key, for upserts without a transactional table format.

Each upsert lands as a new numbered batch partition. Readers take, for every
key, the row of the newest batch that holds it, so an upsert updates existing
keys and inserts new ones. Rewriting a batch number replaces only that
partition, which makes a replayed streaming micro-batch idempotent.

Compaction writes the current rows as one new batch and then moves a small
base marker to it; readers skip older batches by partition pruning, so reads
stop growing with the number of upserts and nothing is deleted. A crash
between the two steps leaves the old marker, which still reads correctly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"
BASE_MARKER = "_base"


class KeyedTable:
    def __init__(self, path: str, keys, schema: T.StructType):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.values = [f for f in schema.fieldNames() if f not in self.keys]

    def _raw(self, spark: SparkSession) -> DataFrame | None:
        stored = T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())])
        try:
            return spark.read.schema(stored).parquet(self.path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def base_batch(self, spark: SparkSession) -> int:
        """First batch readers need (0 until the table is compacted)."""
        try:
            row = spark.read.schema("base long").parquet(f"{self.path}/{BASE_MARKER}").agg(F.max("base")).head()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return 0
            raise
        return 0 if row is None or row[0] is None else int(row[0])

    def compact(self, spark: SparkSession, batch_id: int | None = None) -> int:
        """Write the current rows as batch `batch_id` (default: the next number) and make it the base."""
        from churnlens.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(spark)
        current = self.read(spark).checkpoint(eager=True)
        if batch_id is None:
            batch_id = self.next_batch_id(spark)
        self.upsert(current, batch_id)
        spark.createDataFrame([(batch_id,)], "base long").write.mode("overwrite").parquet(
            f"{self.path}/{BASE_MARKER}")
        return batch_id

    def next_batch_id(self, spark: SparkSession) -> int:
        """One more than the newest batch number (0 for a new table)."""
        raw = self._raw(spark)
        if raw is None:
            return 0
        newest = raw.agg(F.max(BATCH)).head()[0]
        return 0 if newest is None else int(newest) + 1

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write rows as batch `batch_id`, replacing that batch if it was written before."""
        (rows.select(*self.schema.fieldNames()).withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows: each key's row from the newest batch holding it."""
        raw = self._raw(spark)
        if raw is None:
            return spark.createDataFrame([], self.schema)
        raw = raw.where(F.col(BATCH) >= F.lit(self.base_batch(spark)))
        latest = raw.groupBy(*self.keys).agg(
            F.max_by(F.struct(*self.values), F.col(BATCH)).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{v}").alias(v) for v in self.values])
