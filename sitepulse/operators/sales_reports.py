"""Day-end reports on sales: settlement against the dashboard, and best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.timefmt import DAY_US
from sitepulse.operators.lateness import mark_late
from sitepulse.operators.site_metrics import add_window, gmv_sums, total_gmv
from sitepulse.schemas import ORDER_FIELDS

SITE_DAY = ["window_start", "window_end", "site_id"]


def daily_settlement(lines: DataFrame, delay: str = "3 seconds") -> DataFrame:
    """Each site day's sales with resent lines counted once, beside what the dashboard showed.

    Lines that agree in every payload field are one sale that was sent several
    times; nulls agree. The dashboard counts resent lines and drops late ones.
    Sales are added up per order first, so a busy site day spreads over many tasks.
    ``lines`` must be stored or cheap to read, as the rule for late lines reads them twice.
    """
    shown = F.when(~F.col("is_late"), F.col("quantity")).alias("shown_quantity")
    sent = (mark_late(lines, DAY_US, 0, delay).select("*", shown)
            .groupBy("window_start", "window_end", *[f.column for f in ORDER_FIELDS])
            .agg(F.count("*").alias("sent"), F.count_if("is_late").alias("late"), *gmv_sums(quantity="shown_quantity"))
            .withColumnsRenamed({"gmv_exact": "shown_exact", "gmv_rest": "shown_rest"}))
    sums = ["sub_order_count", "total_quantity", "gmv_exact", "gmv_rest", "sent", "late", "shown_exact", "shown_rest"]
    per_order = sent.groupBy(*SITE_DAY, "order_id").agg(
        F.count("*").alias("sub_order_count"), F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        *gmv_sums(), *[F.sum(c).alias(c) for c in sums[4:]])
    days = per_order.groupBy(*SITE_DAY).agg(F.count("*").alias("total_order_count"), *[F.sum(c).alias(c) for c in sums])
    return days.select(
        *SITE_DAY, "total_order_count", "sub_order_count", "total_quantity",
        total_gmv(F.col("gmv_exact"), F.col("gmv_rest")).alias("gmv"),
        (F.col("sent") - F.col("sub_order_count")).alias("resend_count"), F.col("late").alias("late_count"),
        (F.col("sent") - F.col("late")).alias("dashboard_sub_order_count"),
        F.coalesce(total_gmv(F.col("shown_exact"), F.col("shown_rest")), F.lit(0.0)).alias("dashboard_gmv"))


def daily_top_merchandise(lines: DataFrame, most: int = 10) -> DataFrame:
    """The merchandise with the largest quantity sold per site and UTC day, equal ones by id.

    Each task ranks its own items before the shuffle and sends on only the first
    ``most`` of a site day, so a busy one does not gather all its items in one task.
    """
    sold = (add_window(lines.where("merchandise_id is not null")).groupBy(*SITE_DAY, "merchandise_id")
            .agg(F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"), *gmv_sums()))
    order = Window.partitionBy(*SITE_DAY).orderBy(F.desc("total_quantity"), "merchandise_id")
    return (sold.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
            .select(*SITE_DAY, "position", "merchandise_id", "total_quantity",
                    total_gmv(F.col("gmv_exact"), F.col("gmv_rest")).alias("gmv")))
