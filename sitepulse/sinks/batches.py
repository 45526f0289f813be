"""Per-batch output folders: the replay-safe way to land micro-batch results.

A streaming query may run the same batch id again after a failure, with the
same input. Writing each batch to its own folder in overwrite mode makes the
repeat replace, not add to, the first attempt. Readers see the union of the
folders, or only the newest version of each key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COL}={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows; a repeated batch id overwrites its own folder only."""
    df.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All rows written so far, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", root).parquet(os.path.join(root, f"{BATCH_COL}=*"))


class FoldedBatches:
    """A table that every micro-batch adds rows to, and that ``fold`` makes smaller without changing what it says.

    A batch writes only its own rows. After every ``after`` batches the rows since the
    last fold are folded with its result, so a reader opens few folders however long
    the stream has run. Batches must be numbered without gaps, as Spark's are; one
    that runs again replaces its rows.
    """

    def __init__(self, root: str, fold: Callable[[DataFrame], DataFrame], after: int = 64):
        self.root, self.fold, self.after = root, fold, after

    def add(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, f"{self.root}/new", batch_id)
        if (batch_id + 1) % self.after == 0:
            since = self._read(rows.sparkSession, batch_id + 1 - self.after, batch_id)
            write_batch(self.fold(since), f"{self.root}/folded", batch_id)

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of all batches up to this one, folded in part."""
        return self._read(spark, (batch_id + 1) // self.after * self.after, batch_id)

    def _read(self, spark: SparkSession, begin: int, batch_id: int) -> DataFrame:
        paths = [batch_path(f"{self.root}/new", i) for i in range(begin, batch_id + 1)]
        return spark.read.parquet(*paths, *([batch_path(f"{self.root}/folded", begin - 1)] if begin else []))


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = BATCH_COL) -> DataFrame:
    """The row with the highest version for each key (for update-mode outputs)."""
    payload = [c for c in df.columns if c not in keys]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), version).alias("_r"))
    return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])
