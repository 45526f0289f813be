"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    This cuts the lineage: later jobs read files that outlive any executor,
    and see the same rows however often they are run.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fits_memory(df: DataFrame, size: Column, limit: int) -> bool:
    """Whether the sum of ``size`` over all rows is at most ``limit`` bytes."""
    return (df.agg(F.sum(size)).first()[0] or 0) <= limit


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part's texts hold about ``most_bytes``; no text is cut."""
    sizes = batch.column(column)
    total, begin = 0, 0
    for i, text in enumerate(pa.compute.binary_length(sizes).fill_null(0).to_pylist()):
        if total and total + text > most_bytes:
            yield batch.slice(begin, i - begin)
            total, begin = 0, i
        total += text
    if begin < batch.num_rows:
        yield batch.slice(begin)


def per_slice(function: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text"):
    """Make a ``mapInArrow`` function of one that maps a part of a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield function(part)
    return run


def broadcast_if_small(df: DataFrame, size: Column, limit: int = 32 << 20) -> DataFrame:
    """Ask for a broadcast of a stored table if its rows' sizes sum to at most ``limit`` bytes.

    Beyond that the join is left to Spark, which shuffles both sides.
    """
    return F.broadcast(df) if fits_memory(df, size, limit) else df
