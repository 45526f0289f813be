"""A check that a stream's watermark has dropped no rows, for jobs that must count them all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter


def fail_if_rows_dropped(query: StreamingQuery) -> None:
    """Raise an error if a recent batch of the query had rows older than its watermark."""
    dropped = sum(state.numRowsDroppedByWatermark for progress in query.recentProgress
                  for state in progress.stateOperators)
    if dropped:
        raise RuntimeError(f"{dropped} rows came later than the watermark allows; start again with a longer delay")


def start_complete(writer: DataStreamWriter, handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Start a query that fails at the next batch once its watermark has dropped rows.

    After a query that ends by itself, call ``fail_if_rows_dropped`` for its last batch.
    """
    started: list[StreamingQuery] = []

    def checked(batch: DataFrame, batch_id: int) -> None:
        for query in started:
            fail_if_rows_dropped(query)
        handle(batch, batch_id)

    started.append(writer.foreachBatch(checked).start())
    return started[0]
