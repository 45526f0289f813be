"""Reference SQL (DuckDB dialect) for the sales queries, used to test them.

Each statement restates a query's definition in the most literal form, over
views named after the tables (``order_messages``); for instance the watermark
is a running maximum over the whole arrival order rather than the distributed
form the Spark operators use. Timestamps are computed from epoch microseconds
so that no time zone setting enters.
"""

from __future__ import annotations

_INT = r"'-?[0-9]+'"
_DEC = r"'-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _field(name: str) -> str:
    return f"""CASE WHEN is_obj THEN json_extract_string(payload, '$."{name}"') END AS t_{name}"""


def _conv(name: str, sql_type: str) -> str:
    t = f"t_{name}"
    if sql_type in ("BIGINT", "INTEGER"):
        return f"CASE WHEN regexp_full_match({t}, {_INT}) THEN TRY_CAST({t} AS {sql_type}) END"
    if sql_type == "DOUBLE":
        return f"CASE WHEN regexp_full_match({t}, {_DEC}) THEN TRY_CAST({t} AS DOUBLE) END"
    if sql_type == "BOOLEAN":
        return f"CASE {t} WHEN 'true' THEN true WHEN 'false' THEN false END"
    return t


_ORDER_FIELDS = [
    ("cityId", "city_id", "BIGINT"), ("cityName", "city_name", "VARCHAR"),
    ("isNewOrder", "is_new_order", "BOOLEAN"), ("merchandiseId", "merchandise_id", "BIGINT"),
    ("orderId", "order_id", "BIGINT"), ("orderStatus", "order_status", "INTEGER"),
    ("price", "price", "DOUBLE"), ("quantity", "quantity", "INTEGER"),
    ("siteId", "site_id", "BIGINT"), ("siteName", "site_name", "VARCHAR"),
    ("subOrderId", "sub_order_id", "BIGINT"), ("timestamp", "event_ms", "BIGINT"),
    ("userId", "user_id", "BIGINT"), ("warehouseId", "warehouse_id", "BIGINT"),
]


def records_cte(table: str, fields: list[tuple[str, str, str]], required: list[str]) -> str:
    texts = ",\n    ".join(_field(j) for j, _, _ in fields)
    typed = ",\n    ".join(f"{_conv(j, t)} AS {c}" for j, c, t in fields)
    bad = " OR ".join(f"(t_{j} IS NOT NULL AND {_conv(j, t)} IS NULL)"
                      for j, _, t in fields if t != "VARCHAR")
    missing = " OR ".join(f"{c} IS NULL" for c in required)
    return f"""
rec AS (
  SELECT DISTINCT msg_partition, msg_offset, timezone('UTC', ingest_ts) AS ingest_ts, payload
  FROM {table}
),
obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT',
                     false) AS is_obj
  FROM rec
),
txt AS (
  SELECT *,
    {texts}
  FROM obj
),
typed AS (
  SELECT msg_partition, msg_offset, ingest_ts, payload,
    CASE WHEN NOT is_obj THEN 'unparseable' WHEN {bad} THEN 'bad_value' END AS decode_error,
    {typed}
  FROM txt
),
records AS (
  SELECT *, coalesce(decode_error, CASE WHEN {missing} THEN 'missing_field' END) AS reason
  FROM typed
)"""


ORDER_RECORDS_CTE = records_cte("order_messages", _ORDER_FIELDS,
                                 ["site_id", "order_id", "price", "quantity"])

_LINE_COLUMNS = """msg_partition, msg_offset, ingest_ts, user_id, order_id, sub_order_id,
  site_id, site_name, city_id, city_name, warehouse_id, merchandise_id, price, quantity,
  order_status, is_new_order, coalesce(event_ms, 0) AS event_ms,
  make_timestamp(coalesce(event_ms, 0) * 1000) AS event_ts"""

# Accepted lines with epoch microseconds of event and arrival time.
LINES_CTE = f"""WITH {ORDER_RECORDS_CTE},
lines AS (
  SELECT {_LINE_COLUMNS}, coalesce(event_ms, 0) * 1000 AS ev_us,
         epoch_us(ingest_ts) AS in_us
  FROM records WHERE reason IS NULL
)"""


def _window(us: str, width_us: int, offset_us: int = 0) -> str:
    return f"({us} - ((({us} - {offset_us}) % {width_us}) + {width_us}) % {width_us})"


DAY = 86_400_000_000

ORDER_FEED_LANDING = f"""WITH {ORDER_RECORDS_CTE}
SELECT {_LINE_COLUMNS} FROM records WHERE reason IS NULL"""

ORDER_JSON_DECODE = f"""WITH {ORDER_RECORDS_CTE}
SELECT {_LINE_COLUMNS} FROM records WHERE decode_error IS NULL"""

ORDER_QUARANTINE = f"""WITH {ORDER_RECORDS_CTE}
SELECT msg_partition, msg_offset, ingest_ts, payload, reason FROM records WHERE reason IS NOT NULL"""


def _metrics(source: str, width_us: int, offset_us: int = 0, extra: str = "") -> str:
    ws = _window("ev_us", width_us, offset_us)
    return f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {width_us}) AS window_end, site_id,
  first(site_name ORDER BY ingest_ts, msg_partition, msg_offset) AS site_name,
  list_sort(list(DISTINCT order_id)) AS order_ids,
  count(DISTINCT order_id)::BIGINT AS total_order_count,
  count(*)::BIGINT AS sub_order_count,
  sum(quantity)::BIGINT AS total_quantity,
  sum(price::DECIMAL(20,8) * quantity::DECIMAL(10,0))::DOUBLE AS gmv{extra}
FROM (SELECT *, {ws} AS ws FROM {source})
GROUP BY ws, site_id"""


SITE_DAILY_METRICS = LINES_CTE + _metrics("lines", DAY)

SITE_DAILY_METRICS_UTC8 = LINES_CTE + _metrics("lines", DAY, 16 * 3_600_000_000)

SITE_AUDIT_TRAIL = LINES_CTE + f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {DAY}) AS window_end, site_id,
  list(strftime(make_timestamp(ev_us), '%Y-%m-%d %H:%M:%S')
       ORDER BY ingest_ts, msg_partition, msg_offset) AS date_times,
  count(*)::BIGINT AS sub_order_count
FROM (SELECT *, {_window("ev_us", DAY)} AS ws FROM lines)
GROUP BY ws, site_id"""

SITE_METRICS_MERGE = SITE_DAILY_METRICS


def _watermarked(width_us: int) -> str:
    return f"""{LINES_CTE},
wm AS (
  SELECT *, {_window("ev_us", width_us)} + {width_us} AS we_us,
    max(ev_us) OVER (ORDER BY ingest_ts, msg_partition, msg_offset
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000000 AS wm_us
  FROM lines
),
kept AS (SELECT * FROM wm WHERE wm_us IS NULL OR wm_us < we_us)"""


SITE_DAILY_METRICS_LATE_DROPPED = _watermarked(DAY) + _metrics("kept", DAY)

SITE_METRICS_15_SECOND_WINDOWS = _watermarked(15_000_000) + _metrics("kept", 15_000_000)

LATE_ROWS_DROPPED = _watermarked(DAY) + """
SELECT msg_partition, msg_offset, ingest_ts, site_id, order_id, event_ts,
  make_timestamp(we_us) AS window_end, make_timestamp(wm_us) AS watermark
FROM wm WHERE wm_us >= we_us"""


def _snapshot_rows(kept: str, group_us: str, width_us: int, offset_us: int, tick_us: int,
                   extra: str = "") -> str:
    """Cumulative metrics per tick and group that gained lines in the tick."""
    return f""",
g AS (
  SELECT *, {_window(group_us, width_us, offset_us)} AS gws,
         {_window("in_us", tick_us)} + {tick_us} AS tick
  FROM {kept}
),
ticks AS (SELECT DISTINCT site_id, gws, tick FROM g),
snap AS (
  SELECT t.tick, t.gws, t.site_id,
    first(k.site_name ORDER BY k.ingest_ts, k.msg_partition, k.msg_offset) AS site_name,
    list_sort(list(DISTINCT k.order_id)) AS order_ids,
    count(DISTINCT k.order_id)::BIGINT AS total_order_count,
    count(*)::BIGINT AS sub_order_count,
    sum(k.quantity)::BIGINT AS total_quantity,
    sum(k.price::DECIMAL(20,8) * k.quantity::DECIMAL(10,0))::DOUBLE AS gmv{extra}
  FROM ticks t JOIN g k ON k.site_id = t.site_id AND k.gws = t.gws AND k.in_us < t.tick
  GROUP BY t.tick, t.gws, t.site_id
)"""


_SNAP_SELECT = f"""
SELECT make_timestamp(tick) AS snapshot_at, make_timestamp(gws) AS window_start,
  make_timestamp(gws + {{width}}) AS window_end, site_id, site_name, order_ids,
  total_order_count, sub_order_count, total_quantity, gmv
FROM snap"""

SITE_METRIC_SNAPSHOTS = (_watermarked(DAY) + _snapshot_rows("kept", "ev_us", DAY, 0, 5_000_000)
                         + _SNAP_SELECT.format(width=DAY))

SITE_METRIC_SNAPSHOTS_UTC8 = (LINES_CTE + _snapshot_rows("lines", "in_us", DAY, 16 * 3_600_000_000,
                                                         1_000_000)
                              + _SNAP_SELECT.format(width=DAY))

_DATE_TIMES = """,
    list(strftime(make_timestamp(k.ev_us), '%Y-%m-%d %H:%M:%S')
         ORDER BY k.ingest_ts, k.msg_partition, k.msg_offset) AS date_times"""

# The result JSON with every key present; tests drop null-valued keys before comparing.
_RESULT_JSON = """json_object('dateTimes', date_times, 'gmv', gmv, 'orderIds', order_ids,
  'siteId', site_id, 'siteName', site_name, 'subOrderCount', sub_order_count,
  'totalOrderCount', total_order_count, 'totalQuantity', total_quantity)"""

SITE_METRICS_LOG_LINES = (_watermarked(DAY) + _snapshot_rows("kept", "ev_us", DAY, 0, 5_000_000,
                                                             _DATE_TIMES) + f"""
SELECT make_timestamp(tick) AS snapshot_at, make_timestamp(gws) AS window_start, site_id,
  strftime(make_timestamp(tick), '%Y-%m-%d %H:%M:%S') || ' ' || {_RESULT_JSON} AS line
FROM snap""")

SITE_METRICS_KV_LATEST = _watermarked(DAY) + f""",
res AS (
  SELECT {_window("ev_us", DAY)} AS ws, site_id,
    first(site_name ORDER BY ingest_ts, msg_partition, msg_offset) AS site_name,
    list_sort(list(DISTINCT order_id)) AS order_ids,
    count(DISTINCT order_id)::BIGINT AS total_order_count,
    count(*)::BIGINT AS sub_order_count,
    sum(quantity)::BIGINT AS total_quantity,
    sum(price::DECIMAL(20,8) * quantity::DECIMAL(10,0))::DOUBLE AS gmv,
    list(strftime(make_timestamp(ev_us), '%Y-%m-%d %H:%M:%S')
         ORDER BY ingest_ts, msg_partition, msg_offset) AS date_times
  FROM kept GROUP BY 1, 2
)
SELECT 'ORDER_AGGREGATION_RESULT:' || site_id AS key, {_RESULT_JSON} AS value
FROM res QUALIFY ws = max(ws) OVER (PARTITION BY site_id)"""

SITE_CHANGE_FEED = (_watermarked(DAY) + _snapshot_rows("kept", "ev_us", DAY, 0, 5_000_000) + f""",
tick_max AS (
  SELECT {_window("in_us", 5_000_000)} + 5000000 AS tick, max(ev_us) AS m FROM lines GROUP BY 1
),
tick_wm AS (
  SELECT tick, max(m) OVER (ORDER BY tick) - 3000000 AS wm FROM tick_max
)
SELECT site_id, make_timestamp(gws) AS window_start, make_timestamp(s.tick) AS snapshot_at,
  json_object('siteId', site_id, 'siteName', site_name, 'totalQuantity', total_quantity,
              'totalOrderCount', total_order_count, 'subOrderCount', sub_order_count,
              'gmv', gmv) AS payload
FROM snap s JOIN tick_wm w ON w.tick = s.tick
WHERE w.wm < gws + {DAY}""")

SITE_DAILY_ORDER_COUNTS = LINES_CTE + f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {DAY}) AS window_end, site_id,
  first(site_name ORDER BY ingest_ts, msg_partition, msg_offset) AS site_name,
  count(DISTINCT order_id)::BIGINT AS total_order_count,
  count(*)::BIGINT AS sub_order_count,
  sum(quantity)::BIGINT AS total_quantity,
  sum(price::DECIMAL(20,8) * quantity::DECIMAL(10,0))::DOUBLE AS gmv
FROM (SELECT *, {_window("ev_us", DAY)} AS ws FROM lines)
GROUP BY ws, site_id"""

QUARANTINE_REASONS_DAILY = f"""WITH {ORDER_RECORDS_CTE}
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {DAY}) AS window_end, reason,
  count(*)::BIGINT AS record_count
FROM (SELECT *, {_window("epoch_us(ingest_ts)", DAY)} AS ws FROM records WHERE reason IS NOT NULL)
GROUP BY ws, reason"""

_SALE = "price::DECIMAL(20,8) * quantity::DECIMAL(10,0)"

SITE_DAILY_SETTLEMENT = _watermarked(DAY) + f""",
sent AS (
  SELECT {_window("ev_us", DAY)} AS ws, {", ".join(c for _, c, _ in _ORDER_FIELDS)},
    count(*) AS n, count(*) FILTER (wm_us >= we_us) AS late,
    sum({_SALE}) FILTER (wm_us IS NULL OR wm_us < we_us) AS shown
  FROM wm GROUP BY ws, {", ".join(c for _, c, _ in _ORDER_FIELDS)}
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {DAY}) AS window_end, site_id,
  count(DISTINCT order_id)::BIGINT AS total_order_count, count(*)::BIGINT AS sub_order_count,
  sum(quantity)::BIGINT AS total_quantity, sum({_SALE})::DOUBLE AS gmv,
  (sum(n) - count(*))::BIGINT AS resend_count, sum(late)::BIGINT AS late_count,
  sum(n - late)::BIGINT AS dashboard_sub_order_count, coalesce(sum(shown), 0)::DOUBLE AS dashboard_gmv
FROM sent GROUP BY ws, site_id"""

SITE_DAILY_TOP_MERCHANDISE = LINES_CTE + f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {DAY}) AS window_end, site_id,
  (row_number() OVER best)::INTEGER AS position, merchandise_id, total_quantity, gmv
FROM (
  SELECT {_window("ev_us", DAY)} AS ws, site_id, merchandise_id, sum(quantity)::BIGINT AS total_quantity,
    sum({_SALE})::DOUBLE AS gmv
  FROM lines WHERE merchandise_id IS NOT NULL GROUP BY ws, site_id, merchandise_id
)
WINDOW best AS (PARTITION BY ws, site_id ORDER BY total_quantity DESC, merchandise_id)
QUALIFY position <= 10"""

SITE_NAME_HISTORY = LINES_CTE + """,
named AS (
  SELECT *, trim(site_name, ' ') AS spelling, row_number() OVER arrived AS place,
    upper(trim(site_name, ' ')) IS DISTINCT FROM lag(upper(trim(site_name, ' '))) OVER arrived AS changed
  FROM lines WHERE trim(site_name, ' ') != '' AND event_ms != 0
  WINDOW arrived AS (PARTITION BY site_id ORDER BY ev_us, in_us, msg_partition, msg_offset)
),
versions AS (
  SELECT *, sum(changed::INTEGER) OVER (PARTITION BY site_id ORDER BY place) AS version FROM named
),
spellings AS (
  SELECT site_id, version, spelling, count(*) AS n, min(place) AS place, min(event_ts) AS event_ts
  FROM versions GROUP BY ALL
)
SELECT site_id, version::INTEGER AS version, first(spelling ORDER BY n DESC, place) AS site_name,
  min(event_ts) AS valid_from, lead(min(event_ts)) OVER (PARTITION BY site_id ORDER BY version) AS valid_to,
  sum(n)::BIGINT AS line_count
FROM spellings GROUP BY site_id, version"""

_UTC8_DAY = _window("ev_us", DAY, 16 * 3_600_000_000)

SITE_SALES_PACE = LINES_CTE + f""",
days AS (SELECT DISTINCT site_id, {_UTC8_DAY} AS ws FROM lines),
hours AS (
  SELECT site_id, ws, hour::INTEGER AS hour, ws + (hour + 1) * 3600000000 AS until FROM days, range(24) h(hour)
),
so_far AS (
  SELECT h.site_id, h.ws, h.hour, h.until,
    count(DISTINCT order_id) FILTER (ev_us >= h.ws) AS orders,
    coalesce(sum({_SALE}) FILTER (ev_us >= h.ws), 0)::DOUBLE AS gmv,
    count(DISTINCT order_id) FILTER (ev_us < h.until - {DAY}) AS earlier_orders,
    coalesce(sum({_SALE}) FILTER (ev_us < h.until - {DAY}), 0)::DOUBLE AS earlier_gmv
  FROM hours h LEFT JOIN lines l ON l.site_id = h.site_id AND ev_us >= h.ws - {DAY} AND ev_us < h.until
  GROUP BY ALL
)
SELECT make_timestamp(ws) AS window_start, site_id, hour, make_timestamp(until) AS as_of, orders AS order_count, gmv,
  earlier_orders AS previous_order_count, earlier_gmv AS previous_gmv
FROM so_far"""

MERCHANDISE_BOUGHT_TOGETHER = LINES_CTE + """,
items AS (SELECT DISTINCT order_id, merchandise_id AS item FROM lines WHERE merchandise_id IS NOT NULL),
sold AS (SELECT item, count(*) AS n FROM items GROUP BY item),
pairs AS (
  SELECT a.item AS a, b.item AS b, count(*) AS n
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.item < b.item GROUP BY ALL
)
SELECT a AS merchandise_a, b AS merchandise_b, pairs.n AS pair_orders, x.n AS a_orders, y.n AS b_orders,
  pairs.n * (SELECT count(DISTINCT order_id) FROM items)::DOUBLE / (x.n * y.n) AS lift
FROM pairs JOIN sold x ON x.item = a JOIN sold y ON y.item = b"""

BUYER_WEEKLY_RETENTION = LINES_CTE + """,
purchases AS (
  SELECT user_id, order_id, date_trunc('week', event_ts + INTERVAL 8 HOUR)::DATE AS week
  FROM lines WHERE user_id IS NOT NULL AND event_ms != 0
),
cohorts AS (SELECT user_id, min(week) AS cohort FROM purchases GROUP BY user_id),
buyers AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort)
SELECT cohort AS cohort_week, ((week - cohort) // 7)::INTEGER AS weeks_later, any_value(n) AS cohort_buyers,
  count(DISTINCT user_id) AS active_buyers, count(DISTINCT order_id) AS order_count
FROM purchases JOIN cohorts USING (user_id) JOIN buyers USING (cohort) GROUP BY cohort, week"""
