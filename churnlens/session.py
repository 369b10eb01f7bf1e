"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every churnlens session wants: adaptive execution (runtime
# broadcast of small join sides, partition coalescing, skew-join splitting),
# UTC so that timestamps without a zone never shift, and Arrow for the few
# pandas hand-offs.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (seen event ids, per-order winners) lives in RocksDB off
    # the JVM heap; a stream's checkpoint records its provider, so restarts of
    # older streams keep theirs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "churnlens", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the churnlens settings applied.

    On a cluster `master` stays None so spark-submit decides; `conf` adds or
    overrides settings (for example spark.sql.shuffle.partitions).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL settings the jobs rely on in an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set(key, SESSION_CONF[key])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Saved tables, models and checkpoints live below it so that every executor
    and any restarted run can see them. A job never falls back to a
    machine-local folder: an unset setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the shared folder, and return it."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base + "/rdd-checkpoints")
    return base


def store_root(spark: SparkSession) -> str:
    """Default root of the churnlens table store inside the shared folder."""
    return spark.conf.get("churnlens.store.dir", None) or shared_dir(spark) + "/churnlens"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` below the store root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{store_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in this block when it ends.

    Otherwise they stay until the driver happens to collect its garbage, so that a job of many
    small steps fills the disk. Use it where every step is checkpointed or read once: an action
    repeated on the same DataFrame has to shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
