"""Batch readers for tables stored as Parquet files in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.schemas import MESSAGE_SCHEMA, STUDENT_SCHEMA, TEXT_LINE_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread_by_record(messages: DataFrame) -> DataFrame:
    """Hash-partition a small batch input by record key when it has few splits.

    Decoding is the expensive per-row step. A table stored in fewer splits
    than the cluster has cores would decode on a few tasks only; partitioning
    it by (msg_partition, msg_offset) spreads that work, and the later
    removal of records landed twice reuses this partitioning instead of
    shuffling again. Inputs with enough splits are left as they are.
    """
    if messages.isStreaming:
        return messages
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() >= cores:
        return messages
    return messages.repartition(cores, "msg_partition", "msg_offset")


def read_messages(spark: SparkSession, base_dir: str, topic_table: str) -> DataFrame:
    """A landed topic: msg_partition, msg_offset, ingest_ts, payload."""
    return spread_by_record(_conform(read_table(spark, base_dir, topic_table), MESSAGE_SCHEMA))


def read_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bounded student batch: seq, id, name, age."""
    return _conform(read_table(spark, base_dir, "students"), STUDENT_SCHEMA)


def read_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received text lines: line_id, received_at, line_text."""
    return _conform(read_table(spark, base_dir, "text_lines"), TEXT_LINE_SCHEMA)
