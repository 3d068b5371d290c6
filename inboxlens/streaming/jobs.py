"""Streaming jobs that keep inbox results current as files land.

Every job follows one pattern. Each micro-batch is reduced to a mergeable
partial result (per-(number, time) counts, per-(day, direction, number)
counts, raw requests, answers) and written with ``foreachBatch`` into a
partition named after the batch id. A batch that is replayed after a stop
overwrites its own partition, and the file source's checkpoint never hands
out a processed file again, so nothing is lost or counted twice. The current
result merges the stored partials with the same operators as the batch jobs.

Inbox state is not windowed: a late reply lowers earlier counts and unread
messages never expire, so no watermark drops or evicts anything.

Each job function starts a query and returns it; ``run_until_caught_up``
runs one to the end of the available input (``availableNow``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from inboxlens.functions.timecols import utc_day
from inboxlens.operators import inbox, marking, outbox, threads
from inboxlens.sources import schemas
from inboxlens.sources.tables import conform
from inboxlens.sources.writers import append_batch, append_merged, read_batches, read_merged

STATS_PARTIALS = "phone_number string, received_at timestamp_ntz, unread_incoming long, " \
                 "unread_rows long, outgoing_rows long"
CANDIDATES = "phone_number string, message string, received_at timestamp_ntz, message_id string"
VOLUME_PARTIALS = "day date, direction string, phone_number string, messages long"
REQUESTED = "request_id long, phone_number string, status string, most long, name string, answered_in long"
LINES = "phone_number string, rank long, line string, answered_in long"
RECORDED = "request_id long, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in schemas.MESSAGES.fields)


def _start(stream: DataFrame, on_batch, state: str, name: str,
           available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", f"{state}/checkpoints/{name}"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()


def run_until_caught_up(*started: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` to finish; re-raise failures."""
    for query in started:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _schema_of(ddl: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(ddl)


# Message log ---------------------------------------------------------------

def ingest_message_log(log_stream: DataFrame, table: str, state: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append landing log files to the typed log table at ``table``."""
    def on_batch(df: DataFrame, batch_id: int) -> None:
        append_batch(conform(df, schemas.MESSAGES, "sms_messages"), table, batch_id)
    return _start(log_stream, on_batch, state, "ingest", available_now)


def typed_log(spark: SparkSession, table: str) -> DataFrame:
    """The typed log table written by ``ingest_message_log``."""
    return read_batches(spark, table, schemas.MESSAGES)


def conversation_stats(log_stream: DataFrame, state: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep per-(number, time) partial counts of the log as it streams in."""
    def on_batch(df: DataFrame, batch_id: int) -> None:
        append_merged(inbox.stats_partials(df), f"{state}/stats", batch_id, _schema_of(STATS_PARTIALS), inbox.merge_partials)
    return _start(log_stream, on_batch, state, "stats", available_now)


def current_conversation_stats(spark: SparkSession, state: str) -> DataFrame:
    """Conversation statistics over every row streamed so far."""
    return inbox.stats_from_partials(read_merged(spark, f"{state}/stats", _schema_of(STATS_PARTIALS)))


def current_active_conversations(spark: SparkSession, state: str,
                                 contacts: DataFrame) -> DataFrame:
    """The named conversation list over every row streamed so far (no positions)."""
    return inbox.named_active(current_conversation_stats(spark, state), contacts)


def unread_messages(log_stream: DataFrame, state: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep horizon partials and unread incoming rows as the log streams in.

    Candidates are filtered against the horizon only when the feed is read,
    because a later reply can remove them.
    """
    def on_batch(df: DataFrame, batch_id: int) -> None:
        append_merged(inbox.stats_partials(df.where(F.col("direction") == "outgoing")), f"{state}/unread_horizon",
                      batch_id, _schema_of(STATS_PARTIALS), inbox.merge_partials)
        unread_in = (df.where((F.col("direction") == "incoming") & F.col("read_at").isNull())
                     .select("phone_number", "message", "received_at", "message_id"))
        append_batch(unread_in, f"{state}/candidates", batch_id)
    return _start(log_stream, on_batch, state, "unread", available_now)


def current_unread_messages(spark: SparkSession, state: str, contacts: DataFrame,
                            limit: int = 30) -> DataFrame:
    """The unread feed over every row streamed so far."""
    partials = read_merged(spark, f"{state}/unread_horizon", _schema_of(STATS_PARTIALS))
    horizon = (partials.where((F.col("outgoing_rows") > 0) & F.col("phone_number").isNotNull()
                              & F.col("received_at").isNotNull())
               .groupBy("phone_number").agg(F.max("received_at").alias("last_sent_at")))
    candidates = (read_batches(spark, f"{state}/candidates", _schema_of(CANDIDATES))
                  .join(horizon, "phone_number", "left")
                  .where(F.col("last_sent_at").isNull()
                         | (F.col("received_at") > F.col("last_sent_at"))))
    return inbox.unread_feed(candidates, contacts, limit)


def daily_volume(log_stream: DataFrame, state: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep per-(day, direction, number) counts; late rows land in their own day."""
    def on_batch(df: DataFrame, batch_id: int) -> None:
        partial = (df.where(F.col("received_at").isNotNull())
                   .groupBy(utc_day(F.col("received_at")).alias("day"), "direction",
                            "phone_number")
                   .agg(F.count(F.lit(1)).alias("messages")))
        append_batch(partial, f"{state}/volume", batch_id)
    return _start(log_stream, on_batch, state, "volume", available_now)


def current_daily_volume(spark: SparkSession, state: str) -> DataFrame:
    """Daily rows and distinct numbers per direction over every row streamed so far."""
    partials = read_batches(spark, f"{state}/volume", _schema_of(VOLUME_PARTIALS))
    return (partials.groupBy("day", "direction")
            .agg(F.sum("messages").cast("long").alias("messages"),
                 F.count_distinct("phone_number").alias("numbers")))


# Requests --------------------------------------------------------------------

def mark_requests(request_stream: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Store streamed mark-read requests; ``marked_log`` applies them to the log as it is then."""
    def on_batch(df: DataFrame, batch_id: int) -> None:
        append_batch(df.select("request_id", "requested_at", "phone"),
                     f"{state}/mark_requests", batch_id)
    return _start(request_stream, on_batch, state, "marks", available_now)


def marked_log(spark: SparkSession, state: str, log: DataFrame) -> DataFrame:
    """``log`` marked by every request streamed so far, each at its own time.

    Marking is a function of the set of requests, so order, repeats and replays do not change it.
    """
    requests = read_batches(spark, f"{state}/mark_requests", schemas.MARK_REQUESTS)
    return marking.mark_read_replay(log, requests.dropDuplicates(["request_id"]))


def thread_requests(request_stream: DataFrame, messages: DataFrame, contacts: DataFrame,
                    state: str, available_now: bool = True) -> StreamingQuery:
    """Answer streamed thread-view requests; each batch's answers are stored once.

    Lines are stored, not transcripts: those of many requests can repeat a long conversation. A
    request counts once it is stored itself, which comes after its lines.
    """
    def on_batch(df: DataFrame, batch_id: int) -> None:
        requested, lines = threads.requested_lines(df, messages, contacts)
        batch = F.lit(batch_id).cast("long").alias("answered_in")
        append_batch(lines.select("*", batch), f"{state}/lines", batch_id)
        append_batch(requested.select("*", batch), f"{state}/requested", batch_id)
    return _start(request_stream, on_batch, state, "thread_answers", available_now)


def current_thread_answers(spark: SparkSession, state: str) -> DataFrame:
    """Every answered thread request (a request answered in two batches appears once)."""
    requested = read_batches(spark, f"{state}/requested", _schema_of(REQUESTED)).dropDuplicates(["request_id"])
    lines = read_batches(spark, f"{state}/lines", _schema_of(LINES))
    return threads.render_answers(requested, lines, ["phone_number", "answered_in"])


# Outbox ----------------------------------------------------------------------

def record_outgoing(outbox_stream: DataFrame, response_stream: DataFrame, state: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append each accepted send to the log once, whichever of request and response
    arrives first, and however late the other one is.

    Both streams feed one query. A batch joins its rows, and those still waiting from the batch
    before, on ``request_id``; what finds no partner is written down for the next batch. So
    what is stored grows with the open requests, not with the log of all requests. A replayed
    batch starts from what waited before it and replaces its own rows.
    """
    both = outbox_stream.unionByName(response_stream, allowMissingColumns=True)
    waiting = StructType([*both.schema.fields, StructField("after", LongType())])

    def on_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        # Three folders take turns, so the one before this batch stays while the batch may be repeated.
        earlier = read_batches(spark, f"{state}/waiting", waiting).where(F.col("after") == batch_id - 1)
        rows = df.unionByName(earlier.drop("after")).persist()
        requests, answers = (
            rows.where(F.col(time).isNotNull()).select(columns).dropDuplicates(["request_id"])
            for time, columns in (("requested_at", outbox_stream.columns), ("responded_at", response_stream.columns)))
        matched = requests.join(answers, "request_id")
        sent = (matched.withColumn("_answered", F.lit(True)).transform(_outcome_columns)
                .where(F.col("outcome") == "sent"))
        append_batch(sent.select(
            "request_id", "message_id", F.lit("outgoing").alias("direction"),
            "phone_number", "message", F.col("responded_at").alias("received_at"),
            F.lit(None).cast("timestamp_ntz").alias("read_at"),
            F.lit(None).cast("string").alias("status"), F.lit("phone").alias("source")),
            f"{state}/recorded", batch_id)
        alone = rows.dropDuplicates().join(matched.select("request_id"), "request_id", "left_anti")
        append_batch(alone.select(*both.columns, F.lit(batch_id).cast("long").alias("after")),
                     f"{state}/waiting", batch_id % 3)
        rows.unpersist()
    return _start(both, on_batch, state, "record", available_now)


def _outcome_columns(df: DataFrame) -> DataFrame:
    from inboxlens.functions.gateway import body_message_id, is_approved, send_outcome
    approved = is_approved(F.col("user_approved"), F.col("phone_number"), F.col("message"))
    outcome = send_outcome(approved, F.col("_answered").isNotNull(), F.col("http_status"),
                           F.col("body"))
    return (df.withColumn("outcome", outcome)
            .withColumn("message_id", F.when(F.col("outcome") == "sent",
                                             body_message_id(F.col("body")))))


def recorded_outgoing(spark: SparkSession, state: str) -> DataFrame:
    """The log rows appended by ``record_outgoing`` so far."""
    recorded = read_batches(spark, f"{state}/recorded", _schema_of(RECORDED))
    return recorded.dropDuplicates(["request_id"]).select(*schemas.MESSAGE_COLUMNS)


def send_receipts(outbox_stream: DataFrame, response_stream: DataFrame, state: str,
                  available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Store streamed requests and responses; receipts are derived when read, so a
    pending request turns sent or failed once its response has arrived."""
    def keep(name: str):
        def on_batch(df: DataFrame, batch_id: int) -> None:
            append_batch(df, f"{state}/{name}", batch_id)
        return on_batch
    return (_start(outbox_stream, keep("outbox"), state, "outbox", available_now),
            _start(response_stream, keep("responses"), state, "responses", available_now))


def current_send_receipts(spark: SparkSession, state: str, contacts: DataFrame) -> DataFrame:
    """Receipts over every request and response streamed so far."""
    requests = read_batches(spark, f"{state}/outbox", schemas.OUTBOX) \
        .dropDuplicates(["request_id"])
    responses = read_batches(spark, f"{state}/responses", schemas.RESPONSES)
    return outbox.send_receipts(requests, responses, contacts)
