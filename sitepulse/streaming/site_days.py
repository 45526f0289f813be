"""The event-time dashboard with exact late lines and its original refresh, on a stream.

Every micro-batch adds partial results of its own lines per site, day and bucket of
orders; nothing that earlier batches wrote is read or written again, so no task ever
holds a whole site day. Results are merged from the partial results when they are shown.

A line is dropped when, by arrival order, an earlier line has moved the watermark past
the end of its day. For that the job keeps the first arrival that closes each day: one
row a day, carried from batch to batch. Results therefore equal those of the batch
query, however the stream is cut into batches.

A refresh shows every open day, changed or not, at ticks of arrival time. A day is
shown until the tick that holds its closing line; lines of that tick or later ones are
counted but not shown.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.config import broadcast_if_few
from sitepulse.functions.timefmt import DAY_US, duration_us, shift, tick_end
from sitepulse.operators import decode, lateness
from sitepulse.operators.site_metrics import ORDER_BUCKETS, arrival, date_time_text, finish_metrics, gmv_sums
from sitepulse.schemas import ARRIVAL_ORDER
from sitepulse.sinks.batches import FoldedBatches, batch_path, write_batch
from sitepulse.streaming.landing import LandedOffsets, land_batch

SITE_DAY = ("window_start", "window_end", "site_id")
PART_KEY = (*SITE_DAY, "bucket", "shown", "tick")


def merged_parts(parts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Partial results merged per ``keys``; merging in any steps gives the same."""
    return parts.groupBy(*keys).agg(
        F.min("first").alias("first"), F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"),
        F.sum("gmv_exact").cast("decimal(38,14)").alias("gmv_exact"), F.sum("gmv_rest").alias("gmv_rest"),
        F.array_distinct(F.flatten(F.collect_list("order_ids"))).alias("order_ids"),
        F.flatten(F.collect_list("times")).alias("times"))


class SiteDays:
    """Partial results and closing lines of all batches, stored below ``root``."""

    def __init__(self, root: str, delay: str = "3 seconds", tick: str = "5 seconds", fold_after: int = 64):
        self.root, self.delay_us, self.tick_us = root, duration_us(delay), duration_us(tick)
        self.parts = FoldedBatches(f"{root}/parts", lambda parts: merged_parts(parts, PART_KEY), fold_after)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Store what one batch of accepted lines, each new and in arrival order between batches, adds."""
        spark = lines.sparkSession
        marks = lateness.boundary_marks(lines, DAY_US, 0, self.delay_us)
        if batch_id > 0:
            marks = lateness.merge_marks(marks.unionByName(self.marks(spark, batch_id - 1)))
        write_batch(marks, f"{self.root}/marks", batch_id)
        judged = lateness.with_closing(lines, self.closing(spark, batch_id), DAY_US, 0).where("not is_late")
        self.parts.add(self._parts(judged, lines), batch_id)

    def _parts(self, kept: DataFrame, lines: DataFrame) -> DataFrame:
        """Partial results per site day, bucket of orders, and whether the lines are shown.

        That is open (null) for lines in the newest tick of a day that has not
        closed, as a closing line may still come in it. Their tick is kept.
        """
        tick = tick_end(F.col("ingest_ts"), self.tick_us)
        newest = lines.agg(F.max(F.unix_micros(tick))).first()[0] or 0
        closed = tick_end(F.col("closed_by.ingest_ts"), self.tick_us)
        shown = F.when(closed.isNotNull(), tick < closed).when(F.unix_micros(tick) < newest, True)
        times = F.collect_list(F.struct(*ARRIVAL_ORDER, date_time_text().alias("text")))
        return (kept.withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(ORDER_BUCKETS)).cast("int"))
                .withColumn("shown", shown).withColumn("tick", F.when(shown.isNull(), tick))
                .groupBy(*PART_KEY)
                .agg(F.min(F.struct(arrival().alias("at"), "site_name")).alias("first"),
                     F.count("*").alias("lines"), F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
                     *gmv_sums(), F.collect_set("order_id").alias("order_ids"), times.alias("times"))
                .withColumn("gmv_exact", F.col("gmv_exact").cast("decimal(38,14)")))

    def marks(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(batch_path(f"{self.root}/marks", batch_id))

    def closing(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The line that closes each day, as far as it has come by this batch."""
        return broadcast_if_few(lateness.closing_arrivals(self.marks(spark, batch_id)))

    def judged_parts(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All partial results with their day's closing line, and ``shown`` decided by it."""
        closed = tick_end(F.col("closed_by.ingest_ts"), self.tick_us)
        return (self.parts.read(spark, batch_id).join(self.closing(spark, batch_id), "window_end", "left")
                .withColumn("shown", F.coalesce("shown", F.col("tick") < closed, F.lit(True))))

    def results(self, spark: SparkSession, batch_id: int, only: Column | None = None) -> DataFrame:
        """Site days from the kept lines up to a batch, ``only`` those parts that it holds for."""
        parts = self.judged_parts(spark, batch_id)
        return site_day_rows(parts if only is None else parts.where(only))

    def open_days(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What a refresh shows after a batch: every day that no line has closed."""
        return self.results(spark, batch_id, F.col("closed_by").isNull())

    def refresh_summary(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """For each site day: how often and when it was shown, what was shown last, and the lines that never were."""
        parts = self.judged_parts(spark, batch_id)
        newest = self.marks(spark, batch_id).agg(F.max(F.unix_micros("last_ingest_ts"))).first()[0]
        last_tick = tick_end(F.timestamp_micros(F.lit(newest).cast("bigint")), self.tick_us)
        days = (merged_parts(parts, (*SITE_DAY, "bucket")).groupBy(*SITE_DAY)
                .agg(F.min("first.at.ingest_ts").alias("first_line"), F.sum("lines").alias("lines"))
                .join(self.closing(spark, batch_id), "window_end", "left")
                .withColumn("first_shown_at", tick_end(F.col("first_line"), self.tick_us))
                .withColumn("last_shown_at", F.coalesce(
                    shift(tick_end(F.col("closed_by.ingest_ts"), self.tick_us), -self.tick_us), last_tick)))
        ever = F.col("first_shown_at") <= F.col("last_shown_at")
        ticks = (F.unix_micros("last_shown_at") - F.unix_micros("first_shown_at")) / self.tick_us
        shown = site_day_rows(parts.where("shown")).drop("order_ids", "date_times")
        totals = [F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in shown.dtypes[4:]]
        return days.join(shown, list(SITE_DAY), "left").select(
            *SITE_DAY, F.when(ever, ticks + 1).otherwise(0).cast("bigint").alias("refresh_count"),
            F.when(ever, F.col("first_shown_at")).alias("first_shown_at"),
            F.when(ever, F.col("last_shown_at")).alias("last_shown_at"), "site_name", *totals,
            (F.col("lines") - F.coalesce("sub_order_count", F.lit(0))).alias("unshown_count"))


def site_day_rows(parts: DataFrame) -> DataFrame:
    """Published rows from partial results: first per bucket of orders, whose ids are disjoint, then per site day."""
    days = merged_parts(parts, (*SITE_DAY, "bucket")).groupBy(*SITE_DAY).agg(
        F.min("first").getField("site_name").alias("site_name"), F.sum("lines").alias("sub_order_count"),
        F.sum("quantity").alias("total_quantity"), F.sum("gmv_exact").alias("gmv_exact"),
        F.sum("gmv_rest").alias("gmv_rest"), F.sort_array(F.flatten(F.collect_list("order_ids"))).alias("order_ids"),
        F.transform(F.sort_array(F.flatten(F.collect_list("times"))), lambda t: t["text"]).alias("date_times"))
    return finish_metrics(days, with_date_times=True)


def start_site_days(messages: DataFrame, days: SiteDays, checkpoint: str,
                    show: Callable[[DataFrame, int], None] | None = None, refresh: str = "5 seconds",
                    available_now: bool = False) -> StreamingQuery:
    """Run the dashboard; after every batch ``show`` gets all open days, changed or not.

    Batches run only when records arrive. Add ``topics.heartbeat`` to the messages
    to have a quiet topic refreshed as well.
    """
    landed = LandedOffsets(checkpoint + "-offsets")
    columns = [*ARRIVAL_ORDER, "site_id", "site_name", "order_id", "price", "quantity", "event_ts"]
    lines = decode.order_lines(messages, dedupe=False, columns=columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, landed, days.add)
        if show:
            show(days.open_days(batch.sparkSession, batch_id), batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=refresh)
    return writer.start()
