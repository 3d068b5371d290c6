"""Send requests, the approval gate and gateway responses.

Nothing is sent from Spark: a per-message network call inside a task would be
repeated by task retries. Instead the operators export the gateway bodies of
approved requests, reconcile the gateway's responses, append accepted sends
to the log and report an outcome per request. Replayed responses (rows equal
in ``request_id`` are copies) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.gateway import (
    body_message_id, is_approved, payload_json, send_outcome,
)
from inboxlens.functions.text import preview
from inboxlens.functions.timecols import (
    max_seconds, mean_seconds, micros_between, seconds_between, ts_literal, utc_day,
)
from inboxlens.operators.inbox import with_contact_name
from inboxlens.operators.sequence import last_at_or_before
from inboxlens.sources.schemas import MESSAGE_COLUMNS

RESUBMISSION_WINDOW_SECONDS = 3600


def _approved() -> F.Column:
    return is_approved(F.col("user_approved"), F.col("phone_number"), F.col("message"))


def gate_outbox(outbox: DataFrame) -> DataFrame:
    """``approved`` or ``blocked`` for every request."""
    return outbox.select("request_id",
                         F.when(_approved(), "approved").otherwise("blocked").alias("decision"))


def gateway_payloads(outbox: DataFrame) -> DataFrame:
    """The JSON body the gateway would receive, for every approved request."""
    return outbox.where(_approved()).select(
        "request_id", payload_json(F.col("phone_number"), F.col("message")).alias("payload"))


def unique_responses(responses: DataFrame) -> DataFrame:
    """One response per request (replayed rows are exact copies)."""
    return responses.dropDuplicates(["request_id"])


def send_outcomes(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """Every request with its outcome and, for sent ones, the gateway's message id."""
    resp = unique_responses(responses).select(
        "request_id", "responded_at", "http_status", "body", F.lit(True).alias("_answered"))
    joined = outbox.join(resp, "request_id", "left")
    outcome = send_outcome(_approved(), F.col("_answered").isNotNull(),
                           F.col("http_status"), F.col("body"))
    return (joined.withColumn("outcome", outcome)
            .withColumn("message_id", F.when(F.col("outcome") == "sent",
                                             body_message_id(F.col("body"))))
            .drop("_answered"))


def outgoing_rows(outcomes: DataFrame, received_at) -> DataFrame:
    """Log rows for sent requests: outgoing, unread, from the phone."""
    return (outcomes.where(F.col("outcome") == "sent")
            .select(F.col("message_id"),
                    F.lit("outgoing").alias("direction"),
                    "phone_number", "message",
                    received_at.alias("received_at"),
                    F.lit(None).cast("timestamp_ntz").alias("read_at"),
                    F.lit(None).cast("string").alias("status"),
                    F.lit("phone").alias("source")))


def record_outgoing(messages: DataFrame, outbox: DataFrame, responses: DataFrame,
                    at) -> DataFrame:
    """The log plus one outgoing row (received at ``at``) per accepted request."""
    new_rows = outgoing_rows(send_outcomes(outbox, responses), ts_literal(at))
    return messages.select(*MESSAGE_COLUMNS).unionByName(new_rows)


def send_receipts(outbox: DataFrame, responses: DataFrame, contacts: DataFrame) -> DataFrame:
    """The outcome of every request, a 50-character preview and, for sent
    requests, the receipt text."""
    outcomes = with_contact_name(send_outcomes(outbox, responses), contacts, by="request_id")
    receipt = F.concat(F.lit("Sent to "), F.col("contact_name"), F.lit(': "'),
                       F.col("preview"), F.lit('"\nMessage ID: '), F.col("message_id"))
    return (outcomes.withColumn("preview", preview(F.col("message")))
            .select("request_id", "outcome", "contact_name", "preview", "message_id",
                    F.when(F.col("outcome") == "sent", receipt).alias("receipt")))


def send_outcome_summary(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests per UTC day of request and outcome."""
    return (send_outcomes(outbox, responses)
            .groupBy(utc_day(F.col("requested_at")).alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("requests")))


def outbox_resubmissions(outbox: DataFrame) -> DataFrame:
    """Requests that repeat an earlier request's number and text within an hour.

    The previous request is found with an as-of lookup on (number, text): the
    latest strictly earlier request (ties to the larger id), kept when it is
    at most an hour older.
    """
    candidates = outbox.where(F.col("phone_number").isNotNull() & F.col("message").isNotNull())
    probe = candidates.select(
        "request_id", "phone_number", "message", "requested_at",
        F.timestamp_add("MICROSECOND", F.lit(-1), F.col("requested_at")).alias("_before"))
    previous = F.struct(F.col("requested_at").alias("at"), F.col("request_id").alias("id"),
                        F.col("user_approved").alias("approved"))
    found = last_at_or_before(probe, candidates, ["phone_number", "message"], "_before",
                              "requested_at", previous, "_prev")
    gap = seconds_between(F.col("_prev.at"), F.col("requested_at"))
    return (found.where(F.col("_prev").isNotNull())
            .withColumn("gap_s", gap)
            .where(F.col("gap_s") <= RESUBMISSION_WINDOW_SECONDS)
            .select("request_id", F.col("_prev.id").alias("previous_request_id"), "gap_s",
                    F.col("_prev.approved").alias("previous_approved")))


def gateway_latency_profile(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """Gateway answer times by status class (``2xx`` ... ``5xx``, ``timeout``, ``other``)."""
    status = F.col("http_status")
    klass = (F.when(status.isNull(), "timeout")
             .when(status.between(200, 299), "2xx")
             .when(status.between(300, 399), "3xx")
             .when(status.between(400, 499), "4xx")
             .when(status.between(500, 599), "5xx")
             .otherwise("other"))
    answered = (unique_responses(responses)
                .join(outbox.select("request_id", "requested_at"), "request_id")
                .withColumn("_latency", micros_between(F.col("requested_at"),
                                                       F.col("responded_at"))))
    return (answered.groupBy(klass.alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 mean_seconds(F.col("_latency")).alias("mean_latency_s"),
                 max_seconds(F.col("_latency")).alias("max_latency_s")))
