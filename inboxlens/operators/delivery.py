"""What became of accepted texts: delivery reports joined to the requests that they are about.

A report names the message id that the gateway gave a text. Requests that share an id share its
reports, and texts without an id have none. Replayed reports and responses change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.gateway import UNKNOWN_ID
from inboxlens.functions.timecols import seconds_between
from inboxlens.operators.common import join_spread
from inboxlens.operators.outbox import send_outcomes

# State of a text -> the report that proves it, strongest first.
REPORTS = {"delivered": "sms:delivered", "failed": "sms:failed", "sent": "sms:sent"}


def report_times(events: DataFrame) -> DataFrame:
    """Per message id, the earliest time of each kind of report."""
    return events.groupBy("message_id").agg(*[
        F.min(F.when(F.col("event") == event, F.col("occurred_at"))).alias(state)
        for state, event in REPORTS.items()])


def _join_by_message_id(rows: DataFrame, facts: DataFrame, row_id: str, how: str) -> DataFrame:
    """Join by known message ids. Rows without one match nothing, and are spread by ``row_id``."""
    known = F.col("message_id") != UNKNOWN_ID
    rows = rows.withColumn("_own", F.when(known, F.lit(0)).otherwise(F.col(row_id)))
    facts = facts.where(known).withColumn("_own", F.lit(0).cast("long"))
    return rows.join(facts, ["message_id", "_own"], how).drop("_own")


def delivery_outcomes(outbox: DataFrame, responses: DataFrame, events: DataFrame) -> DataFrame:
    """The last known state of every sent request, since when, and how long that took.

    ``delivered`` outranks ``failed``, then ``sent``; ``accepted`` has no report yet.
    """
    sent = send_outcomes(outbox, responses).where(F.col("outcome") == "sent")
    state = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in REPORTS], F.lit("accepted"))
    return (_join_by_message_id(sent, report_times(events), "request_id", "left")
            .withColumn("state_at", F.coalesce(*REPORTS, "responded_at"))
            .select("request_id", "message_id", state.alias("state"), "state_at",
                    seconds_between(F.col("requested_at"), F.col("state_at")).alias("wait_s")))


def stray_events(outbox: DataFrame, responses: DataFrame, events: DataFrame) -> DataFrame:
    """Reports about texts (``sms:`` events) whose message id belongs to no sent request."""
    sent = send_outcomes(outbox, responses).where(F.col("outcome") == "sent").select("message_id").distinct()
    about_texts = events.where(F.col("event").startswith("sms:")).dropDuplicates(["event_id"])
    return _join_by_message_id(about_texts, sent, "event_id", "left_anti").select(*events.columns)


def send_attempts(outbox: DataFrame, responses: DataFrame, events: DataFrame) -> DataFrame:
    """Every approved request with the ``cause`` of its failure; null if it has not failed."""
    approved = send_outcomes(outbox, responses).where(F.col("outcome") != "blocked")
    refused = F.col("outcome") == "failed"
    cause = (F.when(refused & F.col("http_status").isNull(), "timeout").when(refused, "gateway")
             .when(F.col("failed").isNotNull() & F.col("delivered").isNull(), "delivery"))
    return (_join_by_message_id(approved, report_times(events), "request_id", "left")
            .select("request_id", "requested_at", "phone_number", "message", cause.alias("cause")))


def resend_queue(outbox: DataFrame, responses: DataFrame, events: DataFrame) -> DataFrame:
    """Texts (equal number and message) whose latest attempt failed, one row each.

    ``failures`` counts the unbroken run of failures up to that attempt, and ``failing_since``
    is the time of the first of them.
    """
    attempts = send_attempts(outbox, responses, events)
    text = ["phone_number", "message"]
    place = F.struct("requested_at", "request_id")
    failing = attempts.groupBy(*text).agg(
        F.max(F.struct("requested_at", "request_id", "cause")).alias("last"),
        F.max(F.when(F.col("cause").isNull(), place)).alias("last_good")).where("last.cause IS NOT NULL")
    run = (join_spread(attempts.where("cause IS NOT NULL"), failing, text, "request_id", "inner")
           .where(F.col("last_good").isNull() | (place > F.col("last_good"))))
    return (run.groupBy(*text)
            .agg(F.max("last").alias("last"), F.count("*").alias("failures"),
                 F.min("requested_at").alias("failing_since"))
            .select("last.request_id", *text, "last.cause", "failures", "failing_since"))
