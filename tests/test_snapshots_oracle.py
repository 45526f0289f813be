"""Dashboard refresh queries against their reference SQL."""

from __future__ import annotations

import json

import pytest

from sitepulse.plans import sales, sales_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for

# name -> (query, sql, {column index: length of text before the JSON part})
CASES = {
    "site_metric_snapshots": (sales.site_metric_snapshots, sales_sql.SITE_METRIC_SNAPSHOTS, {}),
    "site_metric_snapshots_utc8": (sales.site_metric_snapshots_utc8,
                                   sales_sql.SITE_METRIC_SNAPSHOTS_UTC8, {}),
    "site_metrics_log_lines": (sales.site_metrics_log_lines, sales_sql.SITE_METRICS_LOG_LINES,
                               {3: 20}),
    "site_metrics_kv_latest": (sales.site_metrics_kv_latest, sales_sql.SITE_METRICS_KV_LATEST,
                               {1: 0}),
    "site_change_feed": (sales.site_change_feed, sales_sql.SITE_CHANGE_FEED, {3: 0}),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    query, sql, json_cols = CASES[name]
    assert_same_rows(spark_rows(query(spark, base)), duck_rows(duck_for(base), sql),
                     json_cols=json_cols)


def test_order_json_round_trip(spark, sf001):
    from sitepulse.operators import decode
    values = sales.order_json_publish(spark, sf001)
    landed = sales.order_feed_landing(spark, sf001)
    # Decoding the published values must give back every landed field.
    as_topic = values.join(landed.select("msg_partition", "msg_offset", "ingest_ts"),
                           ["msg_partition", "msg_offset"]).withColumnRenamed("value", "payload")
    again = decode.decoded_orders(as_topic)
    assert_same_rows(spark_rows(again), spark_rows(landed))
    for (value,) in values.select("value").limit(2000).collect():
        obj = json.loads(value)
        assert list(obj) == sorted(obj)
        assert ": " not in value and ", " not in value.replace('", "', "")
        price = obj["price"]
        assert f'"price":{price!r},' in value
