"""Decode topic records into typed rows and sort out the ones to set aside.

Every record gets a ``reason``: null when it is accepted, otherwise the first
of ``unparseable`` (not one JSON object), ``bad_value`` (a present field does
not convert to its type) and ``missing_field`` (a required field is absent or
null). Decoding is a per-row projection; the only shuffle is the removal of
records landed twice, keyed by (msg_partition, msg_offset).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions import json_fields as J
from sitepulse.schemas import (
    BAD_VALUE, MISSING_FIELD, ORDER_FIELDS, ORDER_LINE_COLUMNS, ORDER_REQUIRED,
    QUARANTINE_COLUMNS, RECORD_KEY, STUDENT_FIELDS, STUDENT_REQUIRED, UNPARSEABLE, Field,
)

def classify_records(messages: DataFrame, fields: Sequence[Field],
                     required: Sequence[str]) -> DataFrame:
    """Add typed field columns, ``decode_error`` and ``reason`` to each record.

    ``decode_error`` covers only the JSON rules (unparseable, bad_value);
    ``reason`` adds the required-field check on top of it. The conversions
    are evaluated once per record, inside a generator, so the checks and
    filters built on them only reference plain columns.
    """
    return classify_texts(J.with_field_texts(messages, fields), messages.columns, fields, required)


def classify_texts(texts: DataFrame, columns: Sequence[str], fields: Sequence[Field],
                   required: Sequence[str]) -> DataFrame:
    """The typed fields and reasons of records whose field texts have been read, with ``columns`` of theirs."""
    typed = texts.select(*texts.columns, F.inline(J.decoded_fields(fields)))
    bad = F.lit(False)
    for f in fields:
        if f.sql_type != "string":
            bad = bad | (F.col(J.text_column(f)).isNotNull() & F.col(f.column).isNull())
    decode_error = (F.when(~J.is_json_object(F.col("payload")), F.lit(UNPARSEABLE))
                    .when(bad, F.lit(BAD_VALUE)))
    missing = F.lit(False)
    for name in required:
        missing = missing | F.col(name).isNull()
    out = typed.select(*columns, *[f.column for f in fields],
                       decode_error.alias("decode_error"))
    reason = F.coalesce(F.col("decode_error"), F.when(missing, F.lit(MISSING_FIELD)))
    return out.withColumn("reason", reason)


def dedupe_records(df: DataFrame) -> DataFrame:
    """Keep one row per (msg_partition, msg_offset).

    Copies of a record agree in every column, and every column here is
    derived from the record, so a distinct over the row (which must include
    the record key) keeps exactly one row per record. It runs as a hash
    aggregation, combined map-side before the shuffle.
    """
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"deduplication needs the record key, missing {missing}")
    return df.distinct()


def _with_event_time(df: DataFrame) -> DataFrame:
    # A line without a timestamp counts at the epoch, as the producer's
    # default of 0 implies.
    event_ms = F.coalesce(F.col("event_ms"), F.lit(0).cast("bigint"))
    return df.withColumn("event_ms", event_ms).withColumn("event_ts", F.timestamp_millis(event_ms))


def order_records(messages: DataFrame) -> DataFrame:
    """Order-topic records with typed fields, event time and reason."""
    return _with_event_time(classify_records(messages, ORDER_FIELDS, ORDER_REQUIRED))


def order_lines(messages: DataFrame, dedupe: bool = True,
                columns: Sequence[str] = ORDER_LINE_COLUMNS) -> DataFrame:
    """Accepted order lines, one per distinct record.

    ``columns`` picks the landed columns to keep (the record key is always
    kept), so that only what a job needs crosses the deduplication shuffle.
    """
    keep = [*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY]]
    lines = order_records(messages).where(F.col("reason").isNull()).select(*keep)
    return dedupe_records(lines) if dedupe else lines


def decoded_orders(messages: DataFrame) -> DataFrame:
    """Every record whose payload decodes, required fields or not."""
    rows = order_records(messages).where(F.col("decode_error").isNull())
    return dedupe_records(rows.select(*ORDER_LINE_COLUMNS))


def quarantine(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Rejected records with their reason and untouched payload."""
    rows = records.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return dedupe_records(rows) if dedupe else rows


def order_quarantine(messages: DataFrame) -> DataFrame:
    return quarantine(order_records(messages))


def recovered_orders(messages: DataFrame) -> DataFrame:
    """Order lines from rejected records that lack a field only because its name has other letter case."""
    rejected = order_quarantine(messages).where(F.col("reason") == MISSING_FIELD).drop("reason")
    texts = J.with_any_case_texts(rejected, ORDER_FIELDS)
    read = classify_texts(texts, [*rejected.columns, "ambiguous"], ORDER_FIELDS, ORDER_REQUIRED)
    return _with_event_time(read).where("reason is null and not ambiguous").select(*ORDER_LINE_COLUMNS)


def student_records(messages: DataFrame) -> DataFrame:
    """Student-topic records with typed id, name, age and reason."""
    return classify_records(messages, STUDENT_FIELDS, STUDENT_REQUIRED)


STUDENT_DECODED_COLUMNS = ("msg_partition", "msg_offset", "id", "name", "age")


def decoded_students(messages: DataFrame) -> DataFrame:
    """Every student record that decodes, one per distinct record."""
    rows = student_records(messages).where(F.col("decode_error").isNull())
    return dedupe_records(rows.select(*STUDENT_DECODED_COLUMNS))


def accepted_students(messages: DataFrame) -> DataFrame:
    """Student rows fit for t_student: decoded, with id and age present."""
    rows = student_records(messages).where(F.col("reason").isNull())
    return dedupe_records(rows.select(*STUDENT_DECODED_COLUMNS))


def student_quarantine(messages: DataFrame) -> DataFrame:
    return quarantine(student_records(messages))

