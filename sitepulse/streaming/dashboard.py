"""The two sales dashboards as Structured Streaming jobs.

Event-time dashboard: UTC days of event time under a watermark, refreshed
every few seconds; every refreshed result is logged with the refresh time
and set in a key-value store where a newer day always wins.

Wall-clock dashboard: calendar days in UTC+8 of the processing clock,
refreshed every second; refreshed results are printed (here: stored) as JSON.

Both read topic records, decode them with the batch decoder, set rejected
records aside in a second query, and aggregate in update mode. Records landed
twice are removed by a streaming deduplication keyed on the record and its
window, whose state is dropped when the window closes, so state stays bounded
by the open days. Results go through ``foreachBatch`` into per-batch folders,
which makes a replayed batch overwrite its own output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitepulse.sinks.console import print_rows as print_lines
from sitepulse.functions.timefmt import DAY_US, duration_us, format_utc, interval_literal
from sitepulse.operators import decode
from sitepulse.operators.publish import result_key, site_result_value
from sitepulse.operators.site_metrics import finish_metrics, metric_aggregates
from sitepulse.sinks.batches import write_batch
from sitepulse.sinks.kv import RedisStore, VersionedFileStore, entries
from sitepulse.sinks.textlog import write_log
from sitepulse.streaming.guards import start_complete
from sitepulse.streaming.landing import LandedOffsets, land_batch

RESULT_COLUMNS = ("window_start", "window_end", "site_id", "site_name", "order_ids",
                  "total_order_count", "sub_order_count", "total_quantity", "gmv", "date_times")


def result_schema():
    """Schema of the stored refresh results (the columns above plus ``refresh_id``)."""
    return T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
        T.StructField("site_id", T.LongType()), T.StructField("site_name", T.StringType()),
        T.StructField("order_ids", T.ArrayType(T.LongType())),
        T.StructField("total_order_count", T.LongType()), T.StructField("sub_order_count", T.LongType()),
        T.StructField("total_quantity", T.LongType()), T.StructField("gmv", T.DoubleType()),
        T.StructField("date_times", T.ArrayType(T.StringType())),
        T.StructField("refresh_id", T.LongType()),
    ])


def windowed_site_metrics(messages: DataFrame, time_col: str, width: str | int = DAY_US,
                          offset: str | int = 0, delay: str | int = "3 seconds",
                          with_date_times: bool = True) -> DataFrame:
    """Streaming (or batch) site metrics per tumbling window of ``time_col``.

    ``delay`` sets the watermark on ``time_col``; a line is dropped only when
    its window has closed under the watermark.
    """
    width_us, offset_us = duration_us(width), duration_us(offset)
    columns = decode.ORDER_LINE_COLUMNS
    if time_col not in columns:
        columns = (*columns, time_col)
    lines = decode.order_lines(messages, dedupe=False, columns=columns)
    lines = lines.withWatermark(time_col, interval_literal(duration_us(delay)))
    lines = lines.withColumn("window", F.window(time_col, interval_literal(width_us),
                                                interval_literal(width_us),
                                                interval_literal(offset_us)))
    # From here on the window column carries the watermark (one event-time
    # column per stream), so the deduplication state expires with the window.
    lines = lines.select(*[F.col(c).alias(c, metadata={}) if c == time_col else F.col(c)
                           for c in lines.columns])
    lines = lines.dropDuplicates(["msg_partition", "msg_offset", "window"])
    grouped = lines.groupBy("window", "site_id").agg(
        *metric_aggregates(with_order_ids=True, with_date_times=with_date_times))
    grouped = grouped.withColumn("window_start", F.col("window.start")).withColumn(
        "window_end", F.col("window.end"))
    return finish_metrics(grouped, with_order_ids=True, with_date_times=with_date_times)


@dataclass
class DashboardOutputs:
    """Where a dashboard delivers: result updates, log lines, key-value entries, console."""

    updates: str
    log: str | None = None
    kv: VersionedFileStore | RedisStore | None = None
    console: bool = False


def deliver(outputs: DashboardOutputs):
    """foreachBatch function fanning one batch of refreshed results out to every sink."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            audit = "date_times" in batch.columns
            # The refresh number orders a group's results for downstream readers.
            write_batch(batch.withColumn("refresh_id", F.lit(batch_id).cast("bigint")),
                        outputs.updates, batch_id)
            if outputs.console:
                print_lines(batch.select(site_result_value(audit).alias("result")))
            if outputs.log:
                refreshed_at = F.current_timestamp()
                line = F.concat_ws(" ", format_utc(refreshed_at), site_result_value(audit))
                write_log(batch, line, outputs.log, batch_id)
            if outputs.kv:
                outputs.kv.put(entries(batch, result_key(), site_result_value(audit),
                                       F.col("window_start")), batch_id)
        finally:
            batch.unpersist()

    return handle


def start_dashboard(results: DataFrame, outputs: DashboardOutputs, checkpoint: str,
                    refresh: str | None = "5 seconds", available_now: bool = False,
                    name: str | None = None, complete: bool = False) -> StreamingQuery:
    """Run a streaming site-metrics query in update mode into the given outputs.

    With ``complete`` the job fails once its watermark has dropped lines.
    """
    writer = results.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif refresh:
        writer = writer.trigger(processingTime=refresh)
    return start_complete(writer, deliver(outputs)) if complete else writer.foreachBatch(deliver(outputs)).start()


def start_quarantine(messages: DataFrame, root: str, checkpoint: str, fields: str = "orders",
                     available_now: bool = False) -> StreamingQuery:
    """Set rejected records aside, one folder per batch, each record once."""
    records = decode.order_records(messages) if fields == "orders" else decode.student_records(messages)
    rejected = decode.quarantine(records, dedupe=False)
    marks = LandedOffsets(checkpoint + "-offsets")
    writer = (rejected.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: land_batch(df, batch_id, marks, lambda rows, i:
                                                             write_batch(rows, root, i))))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def event_time_results(messages: DataFrame, delay: str = "3 seconds",
                       audit: bool = True) -> DataFrame:
    """The event-time dashboard's aggregation: UTC days of event time.

    ``audit`` keeps the per-line list of event times in each result. That list
    lives in the aggregation state and grows with every line of the day, so
    busy deployments should turn it off.
    """
    return windowed_site_metrics(messages, "event_ts", DAY_US, 0, delay, with_date_times=audit)


def wall_clock_results(messages: DataFrame, clock: str = "ingest_ts",
                       offset: str = "16 hours", audit: bool = True, delay: str = "1 day") -> DataFrame:
    """The wall-clock dashboard's aggregation: UTC+8 days of the processing clock.

    The watermark only serves to free the state of days that have ended.
    ``delay`` is the longest time that one source's clock may lag behind another's;
    start the job with ``complete`` to have it fail rather than lose a line.
    """
    return windowed_site_metrics(messages, clock, DAY_US, offset, delay, with_date_times=audit)
