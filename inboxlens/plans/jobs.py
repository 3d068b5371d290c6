"""Durable jobs: ingest, snapshots, exports and idempotent appends.

Every job writes to a path it is given and never over a table it reads.
Appends of sent messages carry their ``request_id``; a rerun first removes
requests already recorded (an anti join with the appended rows), so a request
is recorded at most once however often the job runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.gateway import payload_json
from inboxlens.functions.timecols import ts_literal
from inboxlens.operators.delivery import resend_queue, stray_events
from inboxlens.operators.history import conversation_history
from inboxlens.operators.inbox import conversation_stats, named_active
from inboxlens.operators.marking import mark_read_replay
from inboxlens.operators.numbers import number_formats, with_unified_numbers
from inboxlens.operators.outbox import gateway_payloads, send_outcomes
from inboxlens.operators.quality import dedupe_message_log
from inboxlens.operators.retention import with_stays
from inboxlens.operators.threads import DEFAULT_THREAD_LIMIT
from inboxlens.operators.words import word_index
from inboxlens.sources import schemas
from inboxlens.sources.tables import Tables, read_contacts, read_messages
from inboxlens.sources.writers import export_text, write_snapshot

APPENDED_SCHEMA = "request_id bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in schemas.MESSAGES.fields)


def ingest_message_log(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Read raw log files under the declared schema and write the typed log table."""
    write_snapshot(read_messages(spark, source), dest)
    return spark.read.parquet(dest)


def ingest_contacts(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Read the raw contact book under the declared schema and write the typed table."""
    write_snapshot(read_contacts(spark, source), dest)
    return spark.read.parquet(dest)


def write_deduplicated_log(messages: DataFrame, dest: str) -> DataFrame:
    """Write the log without exact replays (with a ``copies`` column) as a new table."""
    write_snapshot(dedupe_message_log(messages), dest)
    return messages.sparkSession.read.parquet(dest)


def write_log_snapshot(log: DataFrame, dest: str) -> DataFrame:
    """Write an updated log as a new snapshot and return it read back."""
    write_snapshot(log.select(*schemas.MESSAGE_COLUMNS), dest)
    return log.sparkSession.read.parquet(dest)


def export_payloads(outbox: DataFrame, dest: str) -> DataFrame:
    """Write the gateway body of every approved request as text lines; return them."""
    payloads = gateway_payloads(outbox)
    export_text(payloads, "payload", dest)
    return payloads


def read_appended(spark: SparkSession, appends: str) -> DataFrame:
    """One row per request recorded so far under ``appends`` (empty when none).

    Runs that were at work at the same time may both have recorded a request: the earliest row counts.
    """
    try:
        rows = (spark.read.schema(APPENDED_SCHEMA).option("recursiveFileLookup", "true")
                .parquet(appends))
        row = F.struct("received_at", *(name for name in rows.columns if name != "received_at"))
        return rows.groupBy("request_id").agg(F.min(row).alias("row")).select(*(f"row.{name}" for name in rows.columns))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], APPENDED_SCHEMA)
        raise


def append_sent_messages(outbox: DataFrame, responses: DataFrame, appends: str,
                         at=None) -> DataFrame:
    """Append one outgoing log row per accepted request not recorded before.

    ``at`` is the recorded time (the response time when omitted). Each run
    writes its rows to its own new folder under ``appends`` and returns them
    read back from there.
    """
    spark = outbox.sparkSession
    when = ts_literal(at) if at is not None else F.col("responded_at")
    sent = (send_outcomes(outbox, responses).where(F.col("outcome") == "sent")
            .withColumn("_when", when))
    recorded = read_appended(spark, appends).select("request_id")
    todo = sent_rows_with_ids(sent).join(recorded, "request_id", "left_anti")
    run_path = f"{appends.rstrip('/')}/run-{uuid.uuid4().hex}"
    todo.write.mode("errorifexists").parquet(run_path)
    return spark.read.schema(APPENDED_SCHEMA).parquet(run_path)


def sent_rows_with_ids(sent: DataFrame) -> DataFrame:
    """Log rows of sent requests, keyed by request id, received at ``_when``."""
    return sent.select(
        "request_id",
        F.col("message_id"),
        F.lit("outgoing").alias("direction"),
        "phone_number", "message",
        F.col("_when").alias("received_at"),
        F.lit(None).cast("timestamp_ntz").alias("read_at"),
        F.lit(None).cast("string").alias("status"),
        F.lit("phone").alias("source"))


def log_with_appends(messages: DataFrame, appends: str) -> DataFrame:
    """The log as the base table plus every appended row."""
    extra = read_appended(messages.sparkSession, appends).select(*schemas.MESSAGE_COLUMNS)
    return messages.select(*schemas.MESSAGE_COLUMNS).unionByName(extra)


def refresh_inbox(tables: Tables, appends: str, dest: str) -> DataFrame:
    """Write the log with all accepted sends and mark-read requests applied; return its conversation list.

    Sends are recorded at their response time under ``appends``, once however often the job
    runs. ``tables.messages`` is the log without them; the new log goes to ``dest``.
    """
    append_sent_messages(tables.outbox, tables.responses, appends)
    log = log_with_appends(tables.messages, appends)
    log = write_log_snapshot(mark_read_replay(log, tables.mark_requests), dest)
    return named_active(conversation_stats(log), tables.contacts)


def write_stray_events(outbox: DataFrame, responses: DataFrame, events: DataFrame, dest: str) -> DataFrame:
    """Write the delivery reports that belong to no sent request to a table of their own."""
    write_snapshot(stray_events(outbox, responses, events), dest)
    return events.sparkSession.read.parquet(dest)


def write_resend_queue(outbox: DataFrame, responses: DataFrame, events: DataFrame, dest: str) -> DataFrame:
    """Write the texts to send again (``queue``) and their gateway bodies (``payloads``)."""
    write_snapshot(resend_queue(outbox, responses, events), f"{dest}/queue")
    queue = outbox.sparkSession.read.parquet(f"{dest}/queue")
    export_text(queue.select(payload_json(F.col("phone_number"), F.col("message")).alias("payload")),
                "payload", f"{dest}/payloads")
    return queue


def unify_numbers(messages: DataFrame, contacts: DataFrame, dest: str) -> DataFrame:
    """Write both tables with unified numbers, and a list of the numbers to review.

    ``Tables(spark, dest)`` reads the new tables. Returns every stored number with its kind,
    unified form and rows.
    """
    write_snapshot(with_unified_numbers(messages), f"{dest}/sms_messages.parquet")
    write_snapshot(with_unified_numbers(contacts), f"{dest}/contacts.parquet")
    write_snapshot(number_formats(messages, contacts), f"{dest}/numbers.parquet")
    numbers = messages.sparkSession.read.parquet(f"{dest}/numbers.parquet")
    write_snapshot(numbers.where("kind = 'other'"), f"{dest}/review.parquet")
    return numbers


def write_word_index(messages: DataFrame, dest: str) -> DataFrame:
    """Write the word index in word order, so that a filter on ``word`` skips nearly all of it."""
    index = word_index(messages)
    write_snapshot(index.repartitionByRange("word", "phone_number")
                   .sortWithinPartitions("word", "phone_number"), dest)
    return messages.sparkSession.read.parquet(dest)


def _row_sum(rows: DataFrame) -> tuple:
    """The number of log rows and the sum of their hashes, whatever their order."""
    values = [F.col(name) for name in schemas.MESSAGE_COLUMNS]
    row_hash = F.xxhash64(*values, *(value.isNull() for value in values)).cast("decimal(20,0)")
    return tuple(rows.agg(F.count("*"), F.sum(row_hash)).first())


def archive_log(messages: DataFrame, dest: str, newest: int = DEFAULT_THREAD_LIMIT) -> DataFrame:
    """Split the log into a smaller one, ``dest/log``, and an archive by month, ``dest/archive``.

    Conversation list, unread feed and threads of up to ``newest`` messages are the same from the
    smaller log. Fails unless both tables together hold the rows of the old log; the old log is
    not changed. Returns the smaller log.
    """
    spark = messages.sparkSession
    rows = with_stays(messages, newest)
    log = write_log_snapshot(rows.where("stays"), f"{dest}/log")
    old = rows.where("NOT stays").select(*schemas.MESSAGE_COLUMNS, F.date_format("received_at", "yyyy-MM").alias("month"))
    old.repartitionByRange("received_at").write.partitionBy("month").parquet(f"{dest}/archive")
    archive = spark.read.schema(schemas.MESSAGES).parquet(f"{dest}/archive")
    if _row_sum(log.unionByName(archive.select(*schemas.MESSAGE_COLUMNS))) != _row_sum(messages):
        raise RuntimeError(f"the tables in {dest} do not hold the rows of the old log")
    return log


def write_conversation_history(messages: DataFrame, dest: str) -> DataFrame:
    """Write the history of all unread counts, ordered by time so that a look-up can skip files."""
    write_snapshot(conversation_history(messages).repartitionByRange("valid_from").sortWithinPartitions("valid_from"), dest)
    return messages.sparkSession.read.parquet(dest)
