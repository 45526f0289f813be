"""Site and buyer reports on small rows that the tests build."""

from __future__ import annotations

import datetime as dt

import pytest

from sitepulse.operators import buyer_reports, site_reports

T0 = dt.datetime(2024, 1, 1, 12)
HOUR = dt.timedelta(hours=1)


def _named(spark, names, site=1):
    rows = [(site, n, i + 1, T0 + i * HOUR, T0, 0, i) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "site_id long, site_name string, event_ms long, event_ts timestamp, "
                                       "ingest_ts timestamp, msg_partition int, msg_offset long")


@pytest.mark.parametrize("block_size", [1, 2, 3, 1 << 20])
def test_names_are_found_whatever_the_blocks(spark, block_size):
    names = ["Straße", " STRASSE", "strasse ", "STRASSE", None, "", "  ", "Café", "Cafe", "Cafe", "Straße", "a b", "a  b"]
    lines = _named(spark, names).unionByName(_named(spark, ["x"] * 5 + ["y"], site=2))
    found = sorted(map(tuple, site_reports.name_history(lines, block_size).collect()))
    begins = [0, 7, 8, 10, 11, 12, None]
    expected = [(1, v + 1, name, T0 + begins[v] * HOUR, None if begins[v + 1] is None else T0 + begins[v + 1] * HOUR, n)
                for v, (name, n) in enumerate([("STRASSE", 4), ("Café", 1), ("Cafe", 2), ("Straße", 1), ("a b", 1), ("a  b", 1)])]
    assert found == [*expected, (2, 1, "x", T0, T0 + 5 * HOUR, 5), (2, 2, "y", T0 + 5 * HOUR, None, 1)]


def test_names_sent_without_a_time_are_left_out(spark):
    assert site_reports.name_history(_named(spark, ["a"]).selectExpr("* except (event_ms)", "0L event_ms")).count() == 0


def test_pace_of_a_day_after_one_with_sales_and_after_a_gap(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, 7, 2.5, 2, day + 3 * HOUR), (1, 7, 1.0, 1, day + 5 * HOUR), (1, 8, 1.0, 1, day + 5 * HOUR),
            (1, 7, 4.0, 1, day + 24 * HOUR), (1, 9, 4.0, 1, day + 72 * HOUR + 23 * HOUR)]
    lines = spark.createDataFrame(rows, "site_id long, order_id long, price double, quantity int, event_ts timestamp")
    found = {(r.window_start.day, r.hour): (r.order_count, r.gmv, r.previous_order_count, r.previous_gmv)
             for r in site_reports.sales_pace(lines).collect()}
    assert len(found) == 3 * 24
    assert [found[1, h] for h in (2, 3, 4, 5, 23)] == [(0, 0, 0, 0), (1, 5, 0, 0), (1, 5, 0, 0), (2, 7, 0, 0), (2, 7, 0, 0)]
    assert [found[2, h] for h in (0, 3, 23)] == [(1, 4, 0, 0), (1, 4, 1, 5), (1, 4, 2, 7)]
    assert [found[4, h] for h in (22, 23)] == [(0, 0, 0, 0), (1, 4, 0, 0)]


def test_pairs_count_each_basket_once(spark):
    lines = spark.createDataFrame([(1, 5), (1, 5), (1, 3), (2, 3), (2, 5), (3, 5), (4, 9), (4, None), (5, None)],
                                  "order_id long, merchandise_id long")
    found = buyer_reports.bought_together(buyer_reports.baskets(lines)).collect()
    assert [tuple(r) for r in found] == [(3, 5, 2, 2, 3, 2 * 4 / 6)]
    assert buyer_reports.bought_together(buyer_reports.baskets(lines.limit(0))).count() == 0


def test_weeks_start_on_monday_in_the_given_zone(spark):
    sunday = dt.datetime(2024, 1, 7, 16)  # Monday 00:00 eight hours ahead of UTC
    second = dt.timedelta(seconds=1)
    rows = [(1, 1, 1, sunday - second), (1, 2, 1, sunday), (2, 2, 1, sunday), (2, 3, 1, sunday + 15 * 24 * HOUR),
            (None, 4, 1, sunday), (3, 5, 0, sunday), (4, 6, 1, dt.datetime(1969, 12, 28, 16))]
    lines = spark.createDataFrame(rows, "user_id long, order_id long, event_ms long, event_ts timestamp")
    found = sorted(map(tuple, buyer_reports.weekly_retention(lines, "8 hours").collect()))
    assert found == [(dt.date(1969, 12, 29), 0, 1, 1, 1), (dt.date(2024, 1, 1), 0, 1, 1, 1), (dt.date(2024, 1, 1), 1, 1, 1, 1),
                     (dt.date(2024, 1, 8), 0, 1, 1, 1), (dt.date(2024, 1, 8), 2, 1, 1, 1)]
