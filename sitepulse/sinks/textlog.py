"""Append-only text logs written per micro-batch (safe to repeat)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from sitepulse.sinks.batches import batch_path


def write_log(df: DataFrame, line: Column, root: str, batch_id: int) -> None:
    """Write one batch's log lines as text; a repeated batch replaces its own file set."""
    df.select(line.alias("value")).write.mode("overwrite").text(batch_path(root, batch_id))
