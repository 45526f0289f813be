"""Shapes of physical plans that matter at scale: pruning, shuffles, no funnelling."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from sitepulse.operators import decode
from sitepulse.plans import sales


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+)", plan)


def test_daily_metrics_shuffles(spark, sf001):
    plan = _final_plan(sales.site_daily_metrics(spark, sf001))
    assert "SinglePartition" not in plan
    # By record key (decode spread + deduplication), by (window, site, order
    # bucket) to split hot site days, and by (window, site) for the merge.
    assert _exchanges(plan).count("hashpartitioning") == 3
    assert "_bucket" in plan


def test_decoding_compiles_to_methods_that_the_jvm_optimises(spark):
    messages = spark.range(1).select(
        F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"),
        F.timestamp_seconds("id").alias("ingest_ts"), F.lit("{}").alias("payload"))
    stages = decode.order_records(messages)._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and 0 < max(sizes) < 8000  # bytes; longer methods are interpreted
