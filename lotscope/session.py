"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "lotscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or return) a session configured the way the library expects.

    The session time zone is pinned to UTC: readings carry zone-less
    timestamps and all bucketing is done on the epoch.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used
    as given; it must be set, since intermediate tables written there are
    read back by other executors.  Only a local session (tests, a laptop)
    without it gets a fresh temporary folder.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        current = _local_folder()
    return current


@lru_cache(maxsize=1)
def _local_folder() -> str:
    """Folder for the tables of local sessions without a checkpoint folder, one per process."""
    return tempfile.mkdtemp(prefix="lotscope-ckpt-")


# Scratch folders made by this process, removable once results are consumed.
_MADE: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    _MADE.append(path)
    return path


def remove_scratch(spark: SparkSession) -> int:
    """Delete the scratch folders this process made (and only those), once
    every DataFrame reading them has been consumed.  Returns their number."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _MADE:
        path = jvm.org.apache.hadoop.fs.Path(_MADE.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    read it back.

    This cuts the lineage: later uses read the same rows, also after a lost
    executor, and nothing upstream is recomputed.  The folder is left for the
    cluster's retention of its checkpoint folder, since the returned frame
    reads from it lazily.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
