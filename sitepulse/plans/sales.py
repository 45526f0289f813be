"""Named batch queries of the sales dashboard over a folder of landed tables.

Each function takes a session and the folder holding ``order_messages`` and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import stored
from sitepulse.functions.timefmt import DAY_US
from sitepulse.operators import (buyer_reports, decode, lateness, publish, sales_reports, site_metrics, site_reports,
                                 snapshots)
from sitepulse.schemas import RECORD_KEY
from sitepulse.sources.tables import read_messages

ORDER_TOPIC = "order_messages"
UTC8_OFFSET = "16 hours"  # UTC+8 midnight is 16:00 UTC
WATERMARK_DELAY = "3 seconds"


def order_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_messages(spark, base_dir, ORDER_TOPIC)


# Landed columns the metric jobs read.
METRIC_INPUT = ("msg_partition", "msg_offset", "ingest_ts", "site_id", "site_name", "order_id",
                "price", "quantity", "event_ts")


def landed_lines(spark: SparkSession, base_dir: str,
                 columns: tuple[str, ...] = decode.ORDER_LINE_COLUMNS) -> DataFrame:
    """Accepted order lines, one per distinct record."""
    return decode.order_lines(order_messages(spark, base_dir), columns=columns)


def metric_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lines with just the columns the metric jobs need."""
    return landed_lines(spark, base_dir, METRIC_INPUT)


def stored_metric_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode once into a table in the checkpoint folder and read it back.

    Jobs that read the lines in several branches (the late-line rule, the
    refresh snapshots) would otherwise decode every payload once per branch.
    The stored table is columnar, so each branch scans only what it uses,
    and it survives the loss of an executor.
    """
    return stored(metric_lines(spark, base_dir), "order-lines")


def order_feed_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed order-line table: decoded, validated, each record once."""
    return landed_lines(spark, base_dir)


def order_json_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines without business validation."""
    return decode.decoded_orders(order_messages(spark, base_dir))


def order_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the landing rejects, with the first reason that applies."""
    return decode.order_quarantine(order_messages(spark, base_dir))


def order_quarantine_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines from rejected records whose only fault is the letter case of field names."""
    return decode.recovered_orders(order_messages(spark, base_dir))


def append_recovered(spark: SparkSession, base_dir: str, lines_path: str) -> None:
    """Add the recovered lines to a table written by ``land_orders``; lines that it holds are not added again."""
    landed = spark.read.parquet(lines_path).select(*RECORD_KEY)
    recovered = stored(order_quarantine_recovery(spark, base_dir), "recovered-lines")
    recovered.join(landed, list(RECORD_KEY), "left_anti").select(recovered.columns).write.mode("append").parquet(lines_path)


def land_orders(spark: SparkSession, base_dir: str, lines_path: str, quarantine_path: str) -> None:
    """Write accepted lines and rejected records; reruns overwrite, never duplicate.

    Records are decoded once and kept (memory, spilling to disk) for the two
    writes; a lost block is recomputed from the source.
    """
    records = decode.order_records(order_messages(spark, base_dir)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        lines = decode.dedupe_records(records.where(F.col("reason").isNull())
                                      .select(*decode.ORDER_LINE_COLUMNS))
        lines.write.mode("overwrite").parquet(lines_path)
        decode.quarantine(records).write.mode("overwrite").parquet(quarantine_path)
    finally:
        records.unpersist()


def site_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics per site and UTC day of event time, every accepted line counted."""
    return site_metrics.site_daily_metrics(metric_lines(spark, base_dir))


def site_daily_metrics_utc8(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics per site and UTC+8 calendar day of event time."""
    return site_metrics.site_daily_metrics(metric_lines(spark, base_dir), offset=UTC8_OFFSET)


def site_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and UTC day, every line's event time in arrival order."""
    return site_metrics.audit_trail(metric_lines(spark, base_dir))


def site_daily_distinct_orders_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders per site and UTC day from a fixed-size sketch."""
    return site_metrics.approx_distinct_orders(metric_lines(spark, base_dir))


def site_metrics_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store hourly partials, then merge the stored partials into daily rows."""
    return site_metrics.merge_partials(
        stored(site_metrics.hourly_partials(metric_lines(spark, base_dir)), "hourly-partials"))


def site_daily_metrics_late_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily metrics over the lines the 3-second watermark keeps."""
    kept = lateness.kept_lines(stored_metric_lines(spark, base_dir), DAY_US, 0, WATERMARK_DELAY)
    return site_metrics.site_window_metrics(kept)


def late_rows_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the event-time dashboard drops, with the watermark that dropped them."""
    late = lateness.late_lines(stored_metric_lines(spark, base_dir), DAY_US, 0, WATERMARK_DELAY)
    return late.select("msg_partition", "msg_offset", "ingest_ts", "site_id", "order_id",
                       "event_ts", "window_end", "watermark")


def site_metrics_15_second_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics per site over 15-second event-time windows after the late-line rule."""
    kept = lateness.kept_lines(stored_metric_lines(spark, base_dir), "15 seconds", 0, WATERMARK_DELAY)
    return site_metrics.site_window_metrics(kept)


def site_daily_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site day's true sales beside what the event-time dashboard showed."""
    return sales_reports.daily_settlement(stored(landed_lines(spark, base_dir), "order-lines"), WATERMARK_DELAY)


def site_daily_top_merchandise(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-selling items per site and UTC day."""
    columns = ("site_id", "merchandise_id", "price", "quantity", "event_ts")
    return sales_reports.daily_top_merchandise(landed_lines(spark, base_dir, columns))


def site_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each name a site has had and when it was valid."""
    columns = ("site_id", "site_name", "event_ms", "event_ts", "ingest_ts", "msg_partition", "msg_offset")
    return site_reports.name_history(landed_lines(spark, base_dir, columns))


def site_sales_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's orders and GMV so far, hour by hour of the UTC+8 day, beside the day before."""
    columns = ("site_id", "order_id", "price", "quantity", "event_ts")
    return site_reports.sales_pace(landed_lines(spark, base_dir, columns), UTC8_OFFSET)


def merchandise_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of merchandise in the same orders, with their lift."""
    items = buyer_reports.baskets(landed_lines(spark, base_dir, ("order_id", "merchandise_id")))
    return buyer_reports.bought_together(stored(items, "baskets"))


def buyer_weekly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many buyers of each UTC+8 week's newcomers ordered again in later weeks."""
    columns = ("user_id", "order_id", "event_ms", "event_ts")
    return buyer_reports.weekly_retention(landed_lines(spark, base_dir, columns), "8 hours")


def order_json_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lines encoded back to the producer's JSON message values."""
    return publish.order_json(landed_lines(spark, base_dir))


def _kept_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.kept_lines(stored_metric_lines(spark, base_dir), DAY_US, 0, WATERMARK_DELAY)


def site_metric_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 5 s of arrival time, the cumulative metrics of each site day that changed."""
    return snapshots.refresh_snapshots(_kept_daily(spark, base_dir), "5 seconds")


def site_metric_snapshots_utc8(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every second, cumulative metrics per site and UTC+8 day of arrival that changed."""
    lines = site_metrics.add_window(stored_metric_lines(spark, base_dir), "ingest_ts", DAY_US, UTC8_OFFSET)
    return snapshots.refresh_snapshots(lines, "1 second")


def site_metrics_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timestamped JSON log line per refreshed result."""
    snaps = snapshots.refresh_snapshots(_kept_daily(spark, base_dir), "5 seconds", with_date_times=True)
    return snapshots.log_lines(snaps)


def site_metrics_kv_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final key-value entries: per site, its newest day's result as JSON."""
    newest = site_metrics.newest_window_lines(_kept_daily(spark, base_dir))
    return publish.site_entries(site_metrics.site_window_metrics(newest, with_date_times=True))


def site_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """A JSON change record whenever an open site day's line count changes."""
    lines = stored_metric_lines(spark, base_dir)
    kept = lateness.kept_lines(lines, DAY_US, 0, WATERMARK_DELAY)
    snaps = snapshots.refresh_snapshots(kept, "5 seconds", with_order_ids=False)
    marks = snapshots.tick_watermarks(lines, "5 seconds", WATERMARK_DELAY)
    return snapshots.change_records(snaps, marks)


def site_metric_ticks_all_open(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 5 s, the cumulative result of every open site day, changed or not."""
    lines = stored_metric_lines(spark, base_dir)
    kept = lateness.kept_lines(lines, DAY_US, 0, WATERMARK_DELAY)
    ticks = stored(snapshots.refresh_ticks(kept, "5 seconds"), "ticks")
    marks = snapshots.tick_watermarks(lines, "5 seconds", WATERMARK_DELAY)
    return snapshots.all_open_ticks(ticks, marks, "5 seconds", DAY_US)


def site_daily_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily site metrics with an exact distinct-order count but no id list.

    Counting distinct orders without keeping them lets Spark aggregate by
    (site, day, order) first, which spreads even the busiest site's day over
    many tasks; use it for days too large to list every order id.
    """
    return site_metrics.site_window_metrics(metric_lines(spark, base_dir), with_order_ids=False)


def quarantine_reasons_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected order records per UTC day of arrival and reason, for landing monitoring."""
    rejected = site_metrics.add_window(order_quarantine(spark, base_dir), "ingest_ts", DAY_US)
    return (rejected.groupBy("window_start", "window_end", "reason")
            .agg(F.count(F.lit(1)).alias("record_count")))
