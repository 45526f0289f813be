"""Key-value delivery of dashboard results where an older version never wins.

Each entry carries a version, here the start of the result's window followed
by the batch id. A store applies an entry only if its version is newer than
the stored one, so replays and out-of-order batches are harmless.

``VersionedFileStore`` keeps entries as per-batch Parquet folders on the
checkpoint storage; its contents are the newest entry per key.
``RedisStore`` sets keys in Redis with a compare-and-set script and needs the
``redis`` client package on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.sinks.batches import latest_per_key, read_batches, write_batch


def entries(df: DataFrame, key: Column, value: Column, version: Column) -> DataFrame:
    """Collapse a batch to one entry per key, its newest version."""
    rows = df.select(key.alias("key"), value.alias("value"), version.alias("version"))
    newest = rows.groupBy("key").agg(F.max_by(F.struct("value", "version"), "version").alias("e"))
    return newest.select("key", "e.value", "e.version")


class VersionedFileStore:
    """A key-value store on shared files: per-batch entries, newest version wins."""

    def __init__(self, root: str):
        self.root = root

    def put(self, batch_entries: DataFrame, batch_id: int) -> None:
        write_batch(batch_entries.withColumn("version", F.struct("version", F.lit(batch_id)
                                                                 .alias("batch"))),
                    self.root, batch_id)

    def contents(self, spark: SparkSession) -> DataFrame:
        stored = read_batches(spark, self.root).drop("batch_id")
        return latest_per_key(stored, ["key"], "version").select("key", "value")


_CAS_SCRIPT = """
local cur = redis.call('HGET', KEYS[1] .. ':version', 'v')
if (not cur) or cur < ARGV[2] then
  redis.call('SET', KEYS[1], ARGV[1])
  redis.call('HSET', KEYS[1] .. ':version', 'v', ARGV[2])
end
return 1
"""


class RedisStore:
    """Write entries to Redis from the executors, newest version winning.

    ``connect`` makes the client there; by default it is one of the ``redis`` package.
    """

    def __init__(self, host: str, port: int = 6379, db: int = 0, connect: Callable | None = None):
        self.host, self.port, self.db, self.connect = host, port, db, connect

    def put(self, batch_entries: DataFrame, batch_id: int) -> None:
        host, port, db, connect = self.host, self.port, self.db, self.connect

        def write_partition(rows):
            if connect is None:
                from redis import Redis  # resolved on the executors
            else:
                Redis = connect
            client = Redis(host=host, port=port, db=db)
            cas = client.register_script(_CAS_SCRIPT)
            pipe = client.pipeline(transaction=False)
            for row in rows:
                version = f"{row.version.isoformat()}#{batch_id:012d}"
                cas(keys=[row.key], args=[row.value, version], client=pipe)
            pipe.execute()

        batch_entries.foreachPartition(write_partition)
