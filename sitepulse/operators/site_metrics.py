"""Sales metrics per site and tumbling window of time.

For each (site, window): the distinct order ids and their number, the number
of order lines, the total quantity and the gross merchandise value (GMV, the
sum of price x quantity computed exactly in decimal). The site name is the one
on the group's first line by arrival (ingest_ts, msg_partition, msg_offset).

All metrics are ordinary aggregates in one ``groupBy``, so Spark combines them
map-side before the shuffle on (window, site); only the order-id set and the
optional audit list grow with the group, and both are part of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import stored_to_join
from sitepulse.functions.timefmt import DAY_US, duration_us, format_utc, shift, window_start
from sitepulse.schemas import ARRIVAL_ORDER, SITE_METRIC_COLUMNS

# Exact decimal types for GMV. Prices that do not fit (from 1e13 up, or with
# more than 14 decimals) are summed as doubles beside them.
PRICE_DECIMAL = "decimal(27,14)"
QUANTITY_DECIMAL = "decimal(10,0)"


def arrival() -> Column:
    """Arrival position of a record; structs compare field by field."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def gmv_sums(price: str = "price", quantity: str = "quantity") -> list[Column]:
    """Aggregates of price x quantity: gmv_exact over prices that fit the decimal, gmv_rest over others."""
    exact = F.col(price).try_cast(PRICE_DECIMAL)
    fits = F.coalesce(exact.cast("double") == F.col(price), F.lit(False))
    return [F.sum(F.when(fits, exact * F.col(quantity).cast(QUANTITY_DECIMAL))).alias("gmv_exact"),
            F.sum(F.when(~fits, F.col(price) * F.col(quantity))).alias("gmv_rest")]


def total_gmv(exact: Column, rest: Column) -> Column:
    """The published GMV of both sums."""
    exact = exact.cast("double")
    return F.coalesce(exact + rest, exact, rest)


def add_window(lines: DataFrame, time_col: str = "event_ts", width: str | int = DAY_US,
               offset: str | int = 0) -> DataFrame:
    """Attach window_start/window_end of the tumbling window holding ``time_col``."""
    width_us, offset_us = duration_us(width), duration_us(offset)
    start = window_start(F.col(time_col), width_us, offset_us)
    return lines.withColumn("window_start", start).withColumn(
        "window_end", shift(F.col("window_start"), width_us))


def date_time_text(col: str = "event_ts") -> Column:
    """An audit entry: the line's time in UTC to the second."""
    return format_utc(F.col(col), "yyyy-MM-dd HH:mm:ss")


def in_arrival_order(value: Column) -> Column:
    """Aggregate: all values of the group as an array ordered by arrival."""
    entries = F.collect_list(F.struct(*[F.col(c) for c in ARRIVAL_ORDER], value.alias("v")))
    return F.transform(F.sort_array(entries), lambda e: e.getField("v"))


def metric_aggregates(with_order_ids: bool = True, with_date_times: bool = False) -> list[Column]:
    """The aggregate columns of a site-metrics row."""
    aggs = [
        F.min_by("site_name", arrival()).alias("site_name"),
        F.count(F.lit(1)).alias("sub_order_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        *gmv_sums(),
    ]
    if with_order_ids:
        aggs.append(F.sort_array(F.collect_set("order_id")).alias("order_ids"))
    else:
        aggs.append(F.count_distinct("order_id").alias("total_order_count"))
    if with_date_times:
        aggs.append(in_arrival_order(date_time_text()).alias("date_times"))
    return aggs


def finish_metrics(grouped: DataFrame, with_order_ids: bool = True,
                   with_date_times: bool = False) -> DataFrame:
    """Turn aggregate buffers into the published columns and order."""
    out = grouped.withColumn("gmv", total_gmv(F.col("gmv_exact"), F.col("gmv_rest")))
    if with_order_ids:
        out = out.withColumn("total_order_count", F.size("order_ids").cast("bigint"))
    cols = [c for c in SITE_METRIC_COLUMNS if with_order_ids or c != "order_ids"]
    if with_date_times:
        cols.append("date_times")
    return out.select(*cols)


# Buckets a site day's orders are split into before the final merge.
ORDER_BUCKETS = 16


def site_window_metrics(lines: DataFrame, time_col: str = "event_ts",
                        width: str | int = DAY_US, offset: str | int = 0,
                        with_order_ids: bool = True, with_date_times: bool = False,
                        buckets: int = ORDER_BUCKETS) -> DataFrame:
    """Metrics per site and tumbling window of ``time_col``.

    The aggregation runs in two steps so that a hot site day is not built by
    one task: lines are first aggregated per (site, window, bucket of
    order_id hash), which spreads the set building over ``buckets`` tasks and
    yields disjoint order-id sets, then the bucket rows of each group are
    merged. ``with_order_ids=False`` drops the id array and counts distinct
    orders instead.
    """
    windowed = lines if "window_start" in lines.columns else add_window(lines, time_col, width, offset)
    keys = ["window_start", "window_end", "site_id"]
    salted = windowed.withColumn("_bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets)))
    first = F.min(F.struct(arrival().alias("a"), F.col("site_name").alias("n")))
    step1 = [first.alias("_first"), F.count(F.lit(1)).alias("_n"),
             F.sum(F.col("quantity").cast("bigint")).alias("_q"), *gmv_sums()]
    if with_order_ids:
        step1.append(F.collect_set("order_id").alias("_ids"))
    else:
        step1.append(F.count_distinct("order_id").alias("_orders"))
    if with_date_times:
        step1.append(F.collect_list(F.struct(*[F.col(c) for c in ARRIVAL_ORDER],
                                             date_time_text().alias("v"))).alias("_dt"))
    per_bucket = salted.groupBy(*keys, "_bucket").agg(*step1)
    step2 = [F.min("_first").getField("n").alias("site_name"),
             F.sum("_n").alias("sub_order_count"), F.sum("_q").alias("total_quantity"),
             F.sum("gmv_exact").alias("gmv_exact"), F.sum("gmv_rest").alias("gmv_rest")]
    if with_order_ids:
        # Buckets hold disjoint orders, so concatenating them needs no deduplication.
        step2.append(F.sort_array(F.flatten(F.collect_list("_ids"))).alias("order_ids"))
    else:
        step2.append(F.sum("_orders").alias("total_order_count"))
    if with_date_times:
        step2.append(F.transform(F.sort_array(F.flatten(F.collect_list("_dt"))),
                                 lambda e: e.getField("v")).alias("date_times"))
    grouped = per_bucket.groupBy(*keys).agg(*step2)
    return finish_metrics(grouped, with_order_ids, with_date_times)


def newest_window_lines(lines: DataFrame) -> DataFrame:
    """The lines of each site's newest window."""
    newest = lines.groupBy("site_id").agg(F.max("window_start").alias("window_start"))
    return lines.join(stored_to_join(newest, "newest-windows"), ["site_id", "window_start"], "left_semi")


def site_daily_metrics(lines: DataFrame, offset: str | int = 0) -> DataFrame:
    """Daily metrics over event-time calendar days (UTC unless offset)."""
    return site_window_metrics(lines, "event_ts", DAY_US, offset)


def audit_trail(lines: DataFrame, width: str | int = DAY_US, offset: str | int = 0,
                buckets: int = ORDER_BUCKETS) -> DataFrame:
    """Per site and day, every line's event time in arrival order.

    Entries are gathered per (site, day, bucket of the record key) first, so a
    hot site day's list is assembled by many tasks, then merged and ordered.
    """
    windowed = add_window(lines, "event_ts", width, offset)
    keys = ["window_start", "window_end", "site_id"]
    salted = windowed.withColumn(
        "_bucket", F.pmod(F.xxhash64("msg_partition", "msg_offset"), F.lit(buckets)))
    entry = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], date_time_text().alias("v"))
    per_bucket = salted.groupBy(*keys, "_bucket").agg(
        F.collect_list(entry).alias("_dt"), F.count(F.lit(1)).alias("_n"))
    return per_bucket.groupBy(*keys).agg(
        F.transform(F.sort_array(F.flatten(F.collect_list("_dt"))), lambda e: e.getField("v"))
        .alias("date_times"),
        F.sum("_n").alias("sub_order_count"))


def approx_distinct_orders(lines: DataFrame, sketch_size: int = 14,
                           width: str | int = DAY_US, offset: str | int = 0) -> DataFrame:
    """Distinct orders per site and day estimated with HyperLogLog sketches.

    Each group keeps a fixed-size sketch (2^14 registers: under 1 %
    relative standard error), so memory does not grow with the number of orders; a
    5 % deviation is a five-sigma event, and small groups are counted almost exactly.
    """
    windowed = add_window(lines, "event_ts", width, offset)
    return (windowed.groupBy("window_start", "window_end", "site_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", sketch_size))
                 .alias("approx_order_count"),
                 F.count(F.lit(1)).alias("sub_order_count")))


# ---------------------------------------------------------------------------
# Partial results and their merge

def hourly_partials(lines: DataFrame, part: str | int = "1 hour",
                    width: str | int = DAY_US, offset: str | int = 0) -> DataFrame:
    """Partial metrics per site, day and hour, ready to be stored and merged.

    Each partial keeps the exact GMV as a decimal and the arrival position of
    its first line, so merging gives the same result as aggregating lines.
    """
    windowed = add_window(lines, "event_ts", width, offset)
    windowed = windowed.withColumn("part_start", window_start(F.col("event_ts"), duration_us(part)))
    first = F.min(F.struct(arrival().alias("a"), F.col("site_name").alias("n")))
    grouped = windowed.groupBy("site_id", "window_start", "window_end", "part_start").agg(
        first.alias("_first"),
        F.sort_array(F.collect_set("order_id")).alias("order_ids"),
        F.count(F.lit(1)).alias("sub_order_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        *gmv_sums(),
    )
    return grouped.select(
        "site_id", "window_start", "window_end", "part_start",
        F.col("_first.a").alias("first_arrival"), F.col("_first.n").alias("site_name"),
        "order_ids", "sub_order_count", "total_quantity", "gmv_exact", "gmv_rest")


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge stored partials into one row per site and window.

    Counts, quantities and exact GMV add; order-id sets are unioned; the site
    name comes from the partial whose first line arrived first. Every step is
    associative and commutative, so any grouping of partials merges the same.
    """
    merged = partials.groupBy("window_start", "window_end", "site_id").agg(
        F.min_by("site_name", "first_arrival").alias("site_name"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("order_ids")))).alias("order_ids"),
        F.sum("sub_order_count").alias("sub_order_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("gmv_exact").alias("gmv_exact"),
        F.sum("gmv_rest").alias("gmv_rest"),
    )
    return finish_metrics(merged)
