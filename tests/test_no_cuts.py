"""No line, digit, name or batch is cut: odd prices, long names, restarted loads, lagging sources.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from sitepulse.streaming import guards, words

DAY = dt.datetime(2024, 1, 1)
LINES = ("msg_partition int, msg_offset bigint, ingest_ts timestamp, site_id bigint, site_name string, "
         "order_id bigint, price double, quantity int, event_ts timestamp")


def _lines(spark, prices, quantity=10):
    return spark.createDataFrame(
        [(0, i, DAY + dt.timedelta(seconds=7 * i), 1, "s", i // 2, p, quantity, DAY) for i, p in enumerate(prices)],
        LINES)


def test_word_count_keeps_lines_of_a_lagging_source(spark, tmp_path):
    from sitepulse.sinks.batches import latest_per_key, read_batches
    source, out = str(tmp_path / "lines"), str(tmp_path / "counts")
    schema = "line_text string, received_at timestamp"
    for minute in (5, 4, 6):  # the second file comes from a source a minute behind
        spark.createDataFrame([("a b", DAY + dt.timedelta(minutes=minute))], schema).coalesce(1).write.mode(
            "append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        words.start_word_count(stream, out, os.path.join(tmp_path, "checkpoint"), available_now=True).awaitTermination()
    counts = latest_per_key(read_batches(spark, out), ["window_start", "word"])
    assert counts.agg(F.sum("count")).first()[0] == 6


def test_word_count_keeps_lines_however_late(spark, tmp_path):
    from sitepulse.sinks.batches import latest_per_key, read_batches
    source, out, schema = str(tmp_path / "lines"), str(tmp_path / "counts"), "line_text string, received_at timestamp"
    for day in (20, 0, 21, 0):
        spark.createDataFrame([("a b", DAY + dt.timedelta(days=day))], schema).coalesce(1).write.mode("append").parquet(source)
        query = words.start_word_count(spark.readStream.schema(schema).parquet(source), out,
                                       str(tmp_path / "checkpoint"), available_now=True)
        query.awaitTermination()
        guards.fail_if_rows_dropped(query)
    counts = latest_per_key(read_batches(spark, out), ["window_start", "word"])
    assert sorted(r["count"] for r in counts.collect()) == [1, 1, 1, 1, 2, 2]


def test_word_count_fails_rather_than_lose_a_line(spark, tmp_path):
    source, schema = str(tmp_path / "lines"), "line_text string, received_at timestamp"
    for minute in (5, 1):  # later than the delay allows
        spark.createDataFrame([("a b", DAY + dt.timedelta(minutes=minute))], schema).coalesce(1).write.mode(
            "append").parquet(source)
        query = words.start_word_count(spark.readStream.schema(schema).parquet(source), str(tmp_path / "counts"),
                                       str(tmp_path / "checkpoint"), available_now=True, delay="1 minute")
        query.awaitTermination()
    with pytest.raises(RuntimeError, match="rows came later"):
        guards.fail_if_rows_dropped(query)
