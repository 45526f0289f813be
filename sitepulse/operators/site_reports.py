"""Reports per site: the names it has had, and how its sales of a day build up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.timefmt import DAY_US, shift
from sitepulse.operators.running import DEFAULT_BLOCK
from sitepulse.operators.site_metrics import add_window, gmv_sums, total_gmv
from sitepulse.operators.students import number_rows

HOUR_US = DAY_US // 24


def name_history(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Each name a site has had, in order of event time, with its most frequent spelling.

    Outer spaces and letter case do not make another name. Lines without a name
    or a sending time say nothing. All lines are numbered by site and time and
    cut into blocks of that order. Only a block's first and last name and its
    number of changes are carried on to the site's next block, so a busy site
    spreads over many tasks.
    """
    named = lines.select("site_id", "event_ts", "ingest_ts", "msg_partition", "msg_offset",
                         F.trim("site_name").alias("spelling")).where("spelling != '' and event_ms != 0")
    order = ["site_id", "event_ts", "ingest_ts", "msg_partition", "msg_offset"]
    block = F.expr(f"position div {block_size}").alias("block")
    rows = number_rows(named, [F.col(c) for c in order]).select(
        "site_id", "position", "event_ts", "spelling", F.upper("spelling").alias("name"), block)

    inside = Window.partitionBy("site_id", "block").orderBy("position")
    changed = F.coalesce(F.lag("name").over(inside) != F.col("name"), F.lit(False)).cast("int")
    runs = (rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(inside))
            .groupBy("site_id", "block", "run", "name", "spelling")
            .agg(F.count("*").alias("n"), F.min("position").alias("position"), F.min("event_ts").alias("event_ts")))

    ends = runs.groupBy("site_id", "block").agg(
        F.min_by("name", "run").alias("first"), F.max_by("name", "run").alias("last"), F.max("run").alias("changes"))
    blocks = Window.partitionBy("site_id").orderBy("block")
    begins = F.coalesce(F.lag("last").over(blocks) != F.col("first"), F.lit(True)).cast("int")
    before = (ends.withColumn("begins", begins)
              .select("site_id", "block", (F.sum(F.col("begins") + F.col("changes")).over(blocks)
                                           - F.col("changes")).alias("version")))

    spellings = (runs.join(before, ["site_id", "block"])
                 .groupBy("site_id", (F.col("version") + F.col("run")).cast("int").alias("version"), "spelling")
                 .agg(F.sum("n").alias("n"), F.min("position").alias("position"), F.min("event_ts").alias("event_ts")))
    periods = spellings.groupBy("site_id", "version").agg(
        F.max_by("spelling", F.struct("n", -F.col("position"))).alias("site_name"),
        F.min("event_ts").alias("valid_from"), F.sum("n").alias("line_count"))
    following = periods.select("site_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["site_id", "version"], "left").select(
        "site_id", "version", "site_name", "valid_from", "valid_to", "line_count")


def sales_pace(lines: DataFrame, offset: str | int = 0) -> DataFrame:
    """Orders and GMV of each site day up to every full hour, beside the day before at the same time.

    An order counts from the hour of its first line. Lines are added up per
    order and hour first, so a busy site day spreads over many tasks; what
    follows has at most 24 rows per site day.
    """
    hour = F.expr(f"int((unix_micros(event_ts) - unix_micros(window_start)) div {HOUR_US})")
    per_order = (add_window(lines, offset=offset).withColumn("hour", hour)
                 .groupBy("window_start", "site_id", "order_id", "hour").agg(*gmv_sums()))
    first = F.min("hour").over(Window.partitionBy("window_start", "site_id", "order_id"))
    hours = (per_order.withColumn("is_first", F.col("hour") == first).groupBy("window_start", "site_id", "hour")
             .agg(F.count_if("is_first").alias("orders"), F.sum("gmv_exact").alias("exact"), F.sum("gmv_rest").alias("rest")))

    day = Window.partitionBy("window_start", "site_id").orderBy("hour")
    begin = F.when(F.lag("hour").over(day).isNull(), 0).otherwise(F.col("hour"))
    end = F.coalesce(F.lead("hour").over(day), F.lit(24)) - 1
    totals = hours.select(
        "window_start", "site_id", F.col("hour").alias("sale_hour"), F.sequence(begin, end).alias("hours"),
        F.sum("orders").over(day).alias("orders"),
        total_gmv(F.sum("exact").over(day), F.sum("rest").over(day)).alias("sales"))
    started = F.col("hour") >= F.col("sale_hour")
    filled = totals.withColumn("hour", F.explode("hours")).select(
        "window_start", "site_id", "hour", shift(F.col("window_start"), (F.col("hour") + 1) * HOUR_US).alias("as_of"),
        F.when(started, F.col("orders")).otherwise(0).alias("order_count"),
        F.when(started, F.col("sales")).otherwise(0.0).alias("gmv"))

    days = Window.partitionBy("site_id", "hour").orderBy("window_start")
    follows = F.lag("window_start").over(days) == shift(F.col("window_start"), -DAY_US)
    return filled.select("*", *[F.when(follows, F.lag(c).over(days)).otherwise(0).alias(f"previous_{c}")
                                for c in ("order_count", "gmv")])
