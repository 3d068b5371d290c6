"""Declared schemas of the inbox tables.

Times are UTC wall time without a zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("read_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("source", T.StringType()),
])

CONTACTS = T.StructType([
    T.StructField("phone_number", T.StringType()),
    T.StructField("name", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("user_approved", T.BooleanType()),
])

RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("responded_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DELIVERY_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("event", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

MARK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("phone", T.StringType()),
])

THREAD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("phone", T.StringType()),
    T.StructField("max_rows", T.DoubleType()),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]

# Table name -> declared schema, for readers and stream sources.
TABLES = {
    "sms_messages": MESSAGES,
    "contacts": CONTACTS,
    "outbox": OUTBOX,
    "responses": RESPONSES,
    "delivery_events": DELIVERY_EVENTS,
    "mark_requests": MARK_REQUESTS,
    "thread_requests": THREAD_REQUESTS,
}
