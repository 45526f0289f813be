"""Sales queries against their reference SQL, on a regular and a dirty table folder."""

from __future__ import annotations

import pytest

from sitepulse.plans import sales, sales_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for

CASES = {
    "order_feed_landing": (sales.order_feed_landing, sales_sql.ORDER_FEED_LANDING),
    "order_json_decode": (sales.order_json_decode, sales_sql.ORDER_JSON_DECODE),
    "order_quarantine": (sales.order_quarantine, sales_sql.ORDER_QUARANTINE),
    "site_daily_metrics": (sales.site_daily_metrics, sales_sql.SITE_DAILY_METRICS),
    "site_daily_metrics_utc8": (sales.site_daily_metrics_utc8, sales_sql.SITE_DAILY_METRICS_UTC8),
    "site_audit_trail": (sales.site_audit_trail, sales_sql.SITE_AUDIT_TRAIL),
    "site_metrics_merge": (sales.site_metrics_merge, sales_sql.SITE_METRICS_MERGE),
    "site_daily_metrics_late_dropped": (sales.site_daily_metrics_late_dropped,
                                        sales_sql.SITE_DAILY_METRICS_LATE_DROPPED),
    "late_rows_dropped": (sales.late_rows_dropped, sales_sql.LATE_ROWS_DROPPED),
    "site_metrics_15_second_windows": (sales.site_metrics_15_second_windows,
                                       sales_sql.SITE_METRICS_15_SECOND_WINDOWS),
    "site_daily_order_counts": (sales.site_daily_order_counts, sales_sql.SITE_DAILY_ORDER_COUNTS),
    "site_daily_settlement": (sales.site_daily_settlement, sales_sql.SITE_DAILY_SETTLEMENT),
    "site_daily_top_merchandise": (sales.site_daily_top_merchandise, sales_sql.SITE_DAILY_TOP_MERCHANDISE),
    "site_name_history": (sales.site_name_history, sales_sql.SITE_NAME_HISTORY),
    "site_sales_pace": (sales.site_sales_pace, sales_sql.SITE_SALES_PACE),
    "merchandise_bought_together": (sales.merchandise_bought_together, sales_sql.MERCHANDISE_BOUGHT_TOGETHER),
    "buyer_weekly_retention": (sales.buyer_weekly_retention, sales_sql.BUYER_WEEKLY_RETENTION),
    "quarantine_reasons_daily": (sales.quarantine_reasons_daily,
                                 sales_sql.QUARANTINE_REASONS_DAILY),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    query, sql = CASES[name]
    assert_same_rows(spark_rows(query(spark, base)), duck_rows(duck_for(base), sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_bound(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    approx = sales.site_daily_distinct_orders_approx(spark, sf001)
    exact = sales.site_daily_metrics(spark, sf001)
    joined = approx.join(exact, ["window_start", "site_id"]).select(
        "approx_order_count", "total_order_count", approx.sub_order_count, exact.sub_order_count)
    rows = joined.collect()
    assert len(rows) == exact.count() == approx.count()
    for a, e, s1, s2 in rows:
        assert a >= 1 and abs(a - e) <= max(2, 0.05 * e)
        assert s1 == s2
