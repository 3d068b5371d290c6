"""Data-quality checks over the message log and the contact book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.text import is_blank
from inboxlens.operators.common import is_incoming, is_outgoing
from inboxlens.sources.schemas import MESSAGE_COLUMNS

ISSUES = ["null_phone_number", "null_received_at", "unknown_direction", "read_before_received",
          "status_mismatch", "unknown_message_id", "blank_message", "replayed_row"]


def _with_text_digest(messages: DataFrame) -> DataFrame:
    """The log with a 256-bit digest in place of each text, so that comparing rows moves no texts."""
    return messages.withColumn("message", F.sha2("message", 256))


def validate_message_log(messages: DataFrame) -> DataFrame:
    """Rows breaking each data-quality rule; all eight issues are always listed.

    One pass: rows are grouped by all eight columns, the text as a digest (exact replays
    collapse, partially on the map side), every issue is a function of the row, so each
    distinct row counts with its number of copies, and replays are the copies
    beyond the first.
    """
    read_at, status = F.col("read_at"), F.col("status")
    known = F.coalesce(is_incoming() | is_outgoing(), F.lit(False))
    issues = {
        "null_phone_number": F.col("phone_number").isNull(),
        "null_received_at": F.col("received_at").isNull(),
        "unknown_direction": ~known,
        "read_before_received": F.coalesce(read_at < F.col("received_at"), F.lit(False)),
        "status_mismatch": (read_at.isNull() & (F.coalesce(status, F.lit("")) == "read"))
        | (read_at.isNotNull() & ~F.coalesce(status == "read", F.lit(False))),
        "unknown_message_id": F.coalesce(F.col("message_id") == "unknown", F.lit(False)),
        "blank_message": F.col("blank"),
    }
    copies = (_with_text_digest(messages.withColumn("blank", is_blank(F.col("message"))))
              .groupBy(*MESSAGE_COLUMNS, "blank").agg(F.count(F.lit(1)).alias("copies")))
    counts = copies.agg(
        *[F.sum(F.when(test, F.col("copies")).otherwise(0)).alias(name)
          for name, test in issues.items()],
        F.sum(F.col("copies") - 1).alias("replayed_row"))
    return (counts.unpivot([], ISSUES, "issue", "row_count")
            .select("issue", F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
                    .alias("row_count")))


def dedupe_message_log(messages: DataFrame) -> DataFrame:
    """One row per distinct combination of all eight columns, with its copies.

    Nulls compare equal and text compares exactly; a repeated id alone is not
    a duplicate.
    """
    return messages.groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def message_id_collisions(messages: DataFrame) -> DataFrame:
    """Message ids that label more than one distinct message."""
    distinct = dedupe_message_log(_with_text_digest(messages))
    return (distinct.groupBy("message_id")
            .agg(F.sum("copies").cast("long").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("phone_number").alias("numbers"))
            .where(F.col("distinct_rows") >= 2))


def duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Numbers saved more than once, with their distinct names and the chosen one."""
    return (contacts.groupBy("phone_number")
            .agg(F.count(F.lit(1)).alias("contact_rows"),
                 F.count_distinct("name").alias("distinct_names"),
                 F.min("name").alias("chosen_name"))
            .where(F.col("contact_rows") >= 2))


def unnamed_conversations(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Numbers of the log with no contact entry at all (a null name still counts as one)."""
    per_number = (messages.where(F.col("phone_number").isNotNull())
                  .groupBy("phone_number")
                  .agg(F.count(F.lit(1)).alias("messages"),
                       F.count_if(is_incoming()).alias("incoming"),
                       F.max("received_at").alias("last_received_at")))
    return per_number.join(contacts.select("phone_number"), "phone_number", "left_anti")


# Number formats of saved contacts: "+1" plus ten digits, a bare 5-6 digit
# short code, "+1" plus a short code, or anything else.
NUMBER_FORMATS = [
    ("e164", r"^\+1[0-9]{10}\z"),
    ("short_code", r"^[0-9]{5,6}\z"),
    ("prefixed_short_code", r"^\+1[0-9]{5,6}\z"),
]


def contact_book_health(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per saved number: its format, how often it is saved, how many log rows
    carry it exactly, and whether its short-code twin (bare or with ``+1``) is
    saved too, so the contact book can be matched to the log."""
    saved = contacts.groupBy("phone_number").agg(F.count(F.lit(1)).alias("saved_rows"))
    number = F.col("phone_number")
    fmt = F.lit("other")
    for name, pattern in reversed(NUMBER_FORMATS):
        fmt = F.when(number.rlike(pattern), F.lit(name)).otherwise(fmt)
    twin = (F.when(number.rlike(r"^[0-9]{5,6}\z"), F.concat(F.lit("+1"), number))
            .when(number.rlike(r"^\+1[0-9]{5,6}\z"), F.substring(number, 3, 6)))
    log_rows = (messages.where(number.isNotNull()).groupBy("phone_number")
                .agg(F.count(F.lit(1)).alias("log_rows")))
    twins = saved.select(F.col("phone_number").alias("_twin"), F.lit(True).alias("_twin_saved"))
    return (saved.withColumn("number_format", fmt).withColumn("_twin", twin)
            .join(log_rows, "phone_number", "left")
            .join(twins, "_twin", "left")
            .select("phone_number", "number_format", "saved_rows",
                    F.coalesce(F.col("log_rows"), F.lit(0)).alias("log_rows"),
                    F.coalesce(F.col("_twin_saved"), F.lit(False)).alias("twin_saved")))
