"""Schemas of the topic records and the typed tables built from them.

A message field is described by its JSON name (exact, case-sensitive), the
column it lands in, and its SQL type. The JSON names below are the producer's
wire names and must stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    json_name: str
    column: str
    sql_type: str  # one of: bigint, int, double, boolean, string, epoch_ms


# Fields of one order line ("sub-order") as the order producer writes them,
# in the producer's alphabetical key order.
ORDER_FIELDS: tuple[Field, ...] = (
    Field("cityId", "city_id", "bigint"),
    Field("cityName", "city_name", "string"),
    Field("isNewOrder", "is_new_order", "boolean"),
    Field("merchandiseId", "merchandise_id", "bigint"),
    Field("orderId", "order_id", "bigint"),
    Field("orderStatus", "order_status", "int"),
    Field("price", "price", "double"),
    Field("quantity", "quantity", "int"),
    Field("siteId", "site_id", "bigint"),
    Field("siteName", "site_name", "string"),
    Field("subOrderId", "sub_order_id", "bigint"),
    Field("timestamp", "event_ms", "epoch_ms"),
    Field("userId", "user_id", "bigint"),
    Field("warehouseId", "warehouse_id", "bigint"),
)

# A line is usable for sales metrics only with these fields present.
ORDER_REQUIRED = ("site_id", "order_id", "price", "quantity")

# Fields of one student message, alphabetical.
STUDENT_FIELDS: tuple[Field, ...] = (
    Field("age", "age", "int"),
    Field("id", "id", "bigint"),
    Field("name", "name", "string"),
)

# A student row can be inserted into t_student only with these present.
STUDENT_REQUIRED = ("id", "age")

# Identity and arrival position of a topic record.
RECORD_KEY = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("ingest_ts", "msg_partition", "msg_offset")

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Column order of a landed order line.
ORDER_LINE_COLUMNS = (
    "msg_partition", "msg_offset", "ingest_ts", "user_id", "order_id", "sub_order_id",
    "site_id", "site_name", "city_id", "city_name", "warehouse_id", "merchandise_id",
    "price", "quantity", "order_status", "is_new_order", "event_ms", "event_ts",
)

QUARANTINE_COLUMNS = ("msg_partition", "msg_offset", "ingest_ts", "payload", "reason")

STUDENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_text", T.StringType()),
])

# Columns of a site-metrics result row.
SITE_METRIC_COLUMNS = (
    "window_start", "window_end", "site_id", "site_name", "order_ids",
    "total_order_count", "sub_order_count", "total_quantity", "gmv",
)

# Quarantine reasons, in the order they are tested.
UNPARSEABLE = "unparseable"
BAD_VALUE = "bad_value"
MISSING_FIELD = "missing_field"
