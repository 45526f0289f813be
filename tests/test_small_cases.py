"""Small hand-made inputs with known answers: edges of days, bands, JSON and order.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sitepulse.operators import decode, site_metrics, students
from sitepulse.schemas import MESSAGE_SCHEMA

BASE = dt.datetime(2024, 1, 2, 0, 0, 0)

# seq, siteId, siteName, orderId, price, quantity, event time (epoch ms)
SUB_ORDERS = [
    (1, 97, "site-97", 1000, 0.1, 3, 1704103200000),   # 0.1 x 3 must give 0.3
    (2, 97, "renamed", 1000, 0.2, 1, 1704124799999),   # last ms of the UTC+8 day
    (3, 98, "site-98", 1000, 4.0, 2, 1704110400000),   # same order at another site
    (4, 97, "site-97", 1001, 2.0, 5, 1704124800000),   # first ms of the next UTC+8 day
    (5, 97, "site-97", 1002, 3.0, 1, 1704153602000),   # watermark stops 1 s short of midnight
    (6, 97, "old-name", 1003, 1.0, 1, 1704099600000),  # behind the watermark, window open
    (7, 98, "site-98", 1004, 1.0, 9, 1704153603000),   # closes 1 January for every site
    (8, 97, "site-97", 1005, 4.0, 1, 1704153599000),   # its window has closed: dropped
]


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.fixture()
def sub_order_lines(spark):
    rows = []
    for seq, site, name, order, price, qty, ts in SUB_ORDERS:
        payload = json.dumps({"orderId": order, "price": price, "quantity": qty, "siteId": site,
                              "siteName": name, "timestamp": ts}, separators=(",", ":"))
        rows.append((0, seq, BASE + dt.timedelta(seconds=seq), payload))
    return decode.order_lines(_messages(spark, rows))


def _by_key(df):
    return {(r.window_start, r.site_id): r for r in df.collect()}


def test_daily_metrics_all_lines(spark, sub_order_lines):
    got = _by_key(site_metrics.site_daily_metrics(sub_order_lines))
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    assert got[(d1, 97)].order_ids == [1000, 1001, 1003, 1005]
    assert (got[(d1, 97)].sub_order_count, got[(d1, 97)].total_quantity, got[(d1, 97)].gmv) == (5, 11, 15.5)
    assert got[(d1, 97)].site_name == "site-97"
    assert (got[(d1, 98)].order_ids, got[(d1, 98)].gmv) == ([1000], 8.0)
    assert (got[(d2, 97)].order_ids, got[(d2, 97)].gmv) == ([1002], 3.0)
    assert (got[(d2, 98)].order_ids, got[(d2, 98)].total_quantity) == ([1004], 9)


def test_exact_decimal_gmv(spark, sub_order_lines):
    one = sub_order_lines.where("msg_offset = 1")
    (row,) = site_metrics.site_daily_metrics(one).collect()
    assert row.gmv == 0.3


def test_utc8_days(spark, sub_order_lines):
    got = _by_key(site_metrics.site_daily_metrics(sub_order_lines, offset="16 hours"))
    first, second = dt.datetime(2023, 12, 31, 16), dt.datetime(2024, 1, 1, 16)
    assert got[(first, 97)].order_ids == [1000, 1003]
    assert (got[(first, 97)].sub_order_count, got[(first, 97)].gmv) == (3, 1.5)
    assert got[(second, 97)].order_ids == [1001, 1002, 1005]
    assert (got[(second, 97)].total_quantity, got[(second, 97)].gmv) == (7, 17.0)
    assert got[(first, 98)].gmv == 8.0 and got[(second, 98)].gmv == 9.0


STUDENTS = [(1, "ann", 12), (2, "bob", 20), (3, "cy", 15), (4, "di", 28), (5, "ed", 16),
            (6, "flo", 10), (7, "gus", 9), (8, "hal", 25), (9, "ivy", 21), (10, "jo", 20)]


@pytest.fixture()
def students_small(spark):
    return spark.createDataFrame([(i, i, n, a) for i, n, a in STUDENTS],
                                 "seq bigint, id bigint, name string, age int")


def test_running_aggregates_small(spark, students_small):
    counts = {r.seq: r.running_count for r in students.running_count_per_age(students_small).collect()}
    assert counts == {i: (2 if i == 10 else 1) for i in range(1, 11)}
    sums = {r.seq: (r.id, r.name, r.age_sum)
            for r in students.running_age_sum_per_band(students_small).collect()}
    assert sums[3] == (1, "ann", 27) and sums[7] == (4, "di", 37) and sums[10] == (2, "bob", 102)
    folds = {r.seq: (r.id, r.name, r.age)
             for r in students.running_reduce_per_band(students_small).collect()}
    assert folds[6] == (4, "ann,cy,flo", 15)
    assert folds[7] == (5, "di,gus", 28)
    assert folds[10] == (8, "bob,ed,hal,ivy,jo", 25)
    final = {r.band: (r.id, r.name, r.age, r.row_count)
             for r in students.running_reduce_final_per_band(students_small).collect()}
    assert final["age from 16 to 25"] == (8, "bob,ed,hal,ivy,jo", 25, 5)


def test_band_edges(spark):
    df = spark.createDataFrame([(i, a) for i, a in enumerate([9, 10, 15, 16, 25, 26, 30, 31, -1, None])],
                               "seq bigint, age int")
    got = [r.band for r in students.with_band(df).orderBy("seq").collect()]
    other, low, mid = "age from 26 to 30", "age from 10 to 15", "age from 16 to 25"
    assert got == [other, low, low, mid, mid, other, other, other, other, None]


def test_multi_key_sort_order(spark):
    rows = [(1, 2, "MAY", 13), (2, 5, "DAY", 15), (3, 2, "CAY", None), (4, 1, "JAY", 10),
            (5, 2, "kAY", 12), (6, 2, "CAY", 13), (7, None, "ZED", 1)]
    df = spark.createDataFrame(rows, "seq bigint, id bigint, name string, age int")
    got = [(r.id, r.name, r.age) for r in students.multi_key_sort(df).orderBy("position").collect()]
    assert got == [(1, "JAY", 10), (2, "CAY", 13), (2, "MAY", 13), (2, "kAY", 12), (2, "CAY", None),
                   (5, "DAY", 15), (None, "ZED", 1)]


# payload -> (reason for the t_student load, decoded id, name, age)
STUDENT_PAYLOADS = {
    '{"id":1,"name":"a","age":3,"z":1}': (None, 1, "a", 3),
    '{"id":"2","name":"b","age":"4"}': (None, 2, "b", 4),
    '{"ID":3,"name":"c"}': ("missing_field", None, "c", None),
    '{"id":4,"name":null,"age":5}': (None, 4, None, 5),
    '{"id":1.5,"age":3}': ("bad_value", None, None, 3),
    '{"id":"0x10","age":3}': ("bad_value", None, None, 3),
    '{"id":7,"age":" 12"}': ("bad_value", 7, None, None),
    '{"id":99999999999999999999,"age":1}': ("bad_value", None, None, 1),
    '{"id":8,"age":true}': ("bad_value", 8, None, None),
    '{"id":9,"age":20,"name":"\\u00e9\\t"}': (None, 9, "é\t", 20),
    '{"id":10} trailing': ("unparseable", None, None, None),
    '[{"id":5}]': ("unparseable", None, None, None),
    '{bad': ("unparseable", None, None, None),
    "null": ("unparseable", None, None, None),
    "": ("unparseable", None, None, None),
    "  ": ("unparseable", None, None, None),
    '"text"': ("unparseable", None, None, None),
}


def test_student_payload_rules(spark):
    rows = [(0, i, BASE, p) for i, p in enumerate(STUDENT_PAYLOADS)] + [(0, 999, BASE, None)]
    records = decode.student_records(_messages(spark, rows)).collect()
    by_offset = {r.msg_offset: r for r in records}
    for i, (payload, (reason, rid, name, age)) in enumerate(STUDENT_PAYLOADS.items()):
        r = by_offset[i]
        assert r.reason == reason, payload
        if reason in (None, "missing_field"):
            assert (r.id, r.name, r.age) == (rid, name, age), payload
    assert by_offset[999].reason == "unparseable"


def test_records_landed_twice_count_once(spark):
    payload = '{"orderId":1,"price":1.5,"quantity":2,"siteId":7,"timestamp":1704103200000}'
    rows = [(0, 1, BASE, payload), (0, 1, BASE, payload), (0, 2, BASE, payload)]
    lines = decode.order_lines(_messages(spark, rows))
    assert lines.count() == 2
    (row,) = site_metrics.site_daily_metrics(lines).collect()
    assert (row.sub_order_count, row.total_order_count, row.gmv) == (2, 1, 6.0)


def test_text_after_the_object_is_rejected(spark):
    from sitepulse.functions import json_fields
    from sitepulse.schemas import STUDENT_FIELDS
    payloads = ['{"id":1,"age":2}', ' {"id":1} ', '{"id":1,"age":2}}', '{"id":1}{"id":2}', '{"id":1} junk }',
                '{"id":1},{"id":2}', '{"id":1}]', "null", "", "5", None]
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    parsed = json_fields.with_field_texts(rows, STUDENT_FIELDS)
    found = {r[0]: r[1] for r in parsed.select("payload", json_fields.is_json_object(parsed["payload"])).collect()}
    assert [p for p in payloads if found[p]] == payloads[:2]


def test_every_row_is_printed(spark, tmp_path):
    from sitepulse.sinks.console import print_rows
    path = str(tmp_path / "lines")

    def write(line):
        with open(path, "a") as file:
            file.write(line + "\n")

    print_rows(spark.range(100), write)
    with open(path) as file:
        assert sorted(file.read().split()) == sorted(f"id={i}" for i in range(100))


def test_utc_text_in_a_zone_with_a_repeated_hour(spark):
    from sitepulse.functions.timefmt import format_utc
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_seconds(1730615400) t")
        assert row.select(format_utc(row["t"])).first()[0] == "2024-11-03 06:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _payloads(spark, *payloads):
    return _messages(spark, [(0, i, BASE, p) for i, p in enumerate(payloads)])


@pytest.mark.parametrize("ms,fits", [(9_300_000_000_000_000, False), (-9_300_000_000_000_000, False),
                                     (2**63 - 1, False), (253_370_764_800_000, True), (-1, True)])
def test_a_timestamp_out_of_range_rejects_its_record_alone(spark, ms, fits):
    good = '{"orderId":1,"price":2.5,"quantity":2,"siteId":3,"timestamp":1704103200000}'
    messages = _payloads(spark, good, good.replace("1704103200000", str(ms)))
    assert site_metrics.site_daily_metrics(decode.order_lines(messages)).selectExpr("sum(sub_order_count)").first()[0] == 1 + fits
    assert [r.reason for r in decode.order_quarantine(messages).collect()] == ([] if fits else ["bad_value"])


def test_recovery_reads_field_names_in_any_letter_case(spark):
    messages = _payloads(
        spark,
        '{"ORDERID":1,"price":2.5,"quantity":2,"SiteId":"3","sitename":"a","TimeStamp":5}',  # recovered
        '{"orderId":1,"price":2.5,"quantity":2,"siteid":3,"SITEID":3}',                      # two other spellings
        '{"orderId":1,"price":2.5,"quantity":2,"siteid":3,"siteId":null,"PRICE":9}',         # the exact price wins
        '{"orderId":1,"price":2.5,"quantity":2,"SiteId":"x"}',                               # does not convert
        '{"orderId":1,"price":2.5,"quantity":2}',                                            # truly missing
        '{"orderId":1,"price":2.5,"quantity":2,"siteId":3}',                                 # landed already
        '{"orderId":"y","price":2.5,"quantity":2,"siteId":3}', "broken", None)
    found = {r.msg_offset: (r.order_id, r.site_id, r.site_name, r.price, r.event_ms) for r in
             decode.recovered_orders(messages).collect()}
    assert found == {0: (1, 3, "a", 2.5, 5), 2: (1, 3, None, 2.5, 0)}


def test_recovered_lines_are_appended_once(spark, tmp_path):
    from sitepulse.plans import sales
    tables, lines = str(tmp_path / "tables"), str(tmp_path / "lines")
    _payloads(spark, '{"orderId":1,"price":2.5,"quantity":2,"siteId":3}', '{"orderId":1,"price":2.5,"quantity":2,"SiteId":4}'
              ).write.parquet(f"{tables}/order_messages.parquet")
    sales.land_orders(spark, tables, lines, str(tmp_path / "rejected"))
    for _ in range(2):
        sales.append_recovered(spark, tables, lines)
        assert sorted(r.site_id for r in spark.read.parquet(lines).collect()) == [3, 4]
