"""Reports on what buyers do: merchandise bought together, and weekly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.timefmt import DAY_US, duration_us

WEEK_US = 7 * DAY_US
MONDAY_US = 4 * DAY_US  # the first Monday after the epoch


def baskets(lines: DataFrame) -> DataFrame:
    """The different merchandise of each order, one row per order and item."""
    return lines.where("merchandise_id is not null").select("order_id", "merchandise_id").distinct()


def bought_together(items: DataFrame) -> DataFrame:
    """How many orders hold both items of a pair, and how that compares with chance.

    ``items`` are stored ``baskets``, which are read several times. A lift above
    1 means together more often than chance. Each basket of n items has
    n(n-1)/2 pairs, which are counted within each task before they are shuffled.
    """
    orders = items.agg(F.count_distinct("order_id")).first()[0]
    a = items.withColumnRenamed("merchandise_id", "merchandise_a")
    b = items.withColumnRenamed("merchandise_id", "merchandise_b")
    pairs = (a.join(b, "order_id").where("merchandise_a < merchandise_b")
             .groupBy("merchandise_a", "merchandise_b").agg(F.count("*").alias("pair_orders")))
    for side in ("a", "b"):
        sold = items.groupBy(F.col("merchandise_id").alias(f"merchandise_{side}")).agg(F.count("*").alias(f"{side}_orders"))
        pairs = pairs.join(sold, f"merchandise_{side}")
    lift = F.col("pair_orders") * F.lit(float(orders)) / (F.col("a_orders").cast("double") * F.col("b_orders"))
    return pairs.select("merchandise_a", "merchandise_b", "pair_orders", "a_orders", "b_orders", lift.alias("lift"))


def weekly_retention(lines: DataFrame, utc_offset: str | int = 0) -> DataFrame:
    """Of the buyers who first ordered in a week, how many ordered again in each later week.

    Weeks start on Monday, in the time zone ``utc_offset`` ahead of UTC. Lines
    without a buyer or a sending time are left out; resent lines change nothing.
    """
    local = F.unix_micros("event_ts") + F.lit(duration_us(utc_offset) - MONDAY_US)
    purchases = (lines.where("user_id is not null and event_ms != 0")
                 .select("user_id", "order_id", F.floor(local / WEEK_US).cast("int").alias("week")).distinct())
    cohorts = purchases.groupBy("user_id").agg(F.min("week").alias("cohort"))
    weeks = (purchases.join(cohorts, "user_id").groupBy("cohort", "week")
             .agg(F.count_distinct("user_id").alias("active_buyers"), F.count_distinct("order_id").alias("order_count")))
    first = F.first("active_buyers").over(Window.partitionBy("cohort").orderBy("week"))
    return weeks.select(
        F.date_add(F.lit("1970-01-05").cast("date"), F.col("cohort") * 7).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).alias("weeks_later"), first.alias("cohort_buyers"), "active_buyers", "order_count")
