"""Session settings and the shared scratch folder.

Jobs that store intermediate tables (hourly partials, streaming checkpoints,
cut lineage) write below the session's ``spark.checkpoint.dir``, which on a
cluster names shared storage that survives the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_BROADCAST_ROWS = 500_000

# Settings every job in this library expects; callers building their own
# session should carry them over.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of post-shuffle partitions; AQE merges smaller ones. Start
    # with shuffle partitions sized for the largest stage (about 1 per 128 MB
    # of shuffle data) and let AQE coalesce.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    # Runtime switch to a broadcast join only once the small side has been
    # materialised and measured.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "sitepulse", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one in local mode.

    On a cluster the folder must be set by the caller (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``) because only shared storage survives
    executor loss. A session running in local mode without one gets a fresh
    temporary folder, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running sitepulse jobs")
    local = tempfile.mkdtemp(prefix="sitepulse-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint root and read it back.

    The rows outlive any executor and are computed once. They are removed when
    the application ends, since DataFrames built on them may be used until then.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_few(table: DataFrame) -> DataFrame:
    """A stored table of a few numbers a row, to be broadcast in joins unless it has too many rows."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST_ROWS else table


def stored_to_join(df: DataFrame, name: str) -> DataFrame:
    """Store a table for ``broadcast_if_few``."""
    return broadcast_if_few(stored(df, name))
