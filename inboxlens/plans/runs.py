"""Ready-to-run jobs over a folder of inbox tables.

Each function takes a session and a folder holding the tables as
``NAME.parquet`` (``sms_messages``, ``contacts``, ``outbox``, ``responses``,
``delivery_events``, ``mark_requests``, ``thread_requests``) and returns the job's DataFrame.
Parameters that a job needs (a moment in time, a number to look at) have
documented defaults; where a number is needed, the job derives it from the
tables with Spark.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators import (
    activity, approx, delivery, examples, identity, inbox, marking, outbox, quality, reports, threads,
)
from inboxlens.plans import jobs
from inboxlens.plans.sharedlog import SharedLog
from inboxlens.session import job_path, scratch_path
from inboxlens.sources.tables import Tables, table_path
from inboxlens.streaming import jobs as streams
from inboxlens.streaming.sources import stream_table

# Default moments used by the time-parameterised jobs: the end of the
# last full day of 2025, and the middle of 2025.
DEFAULT_AT = "2025-12-31 12:00:00"
DEFAULT_AS_OF = "2025-06-30 12:00:00"


def busiest_number(messages: DataFrame) -> str | None:
    """The non-null number with the most log rows, ties to the smallest.

    Used as the default subject of the single-conversation jobs; one small
    aggregate, returned as one value.
    """
    row = (messages.where(F.col("phone_number").isNotNull())
           .groupBy("phone_number").count()
           .orderBy(F.col("count").desc(), F.col("phone_number").asc())
           .select("phone_number").first())
    return row[0] if row else None


def read_horizon(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.read_horizon(Tables(spark, folder).messages)


def conversation_stats(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.conversation_stats(Tables(spark, folder).messages)


def active_conversations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inbox.active_conversations(t.messages, t.contacts)


def unread_messages(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inbox.unread_messages(t.messages, t.contacts)


def resolve_contact_names(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inbox.resolve_contact_names(t.messages, t.contacts)


def merged_conversation_stats(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.merged_conversation_stats(Tables(spark, folder).messages)


def inbox_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.inbox_as_of(Tables(spark, folder).messages, DEFAULT_AS_OF)


def unread_aging(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.unread_aging(Tables(spark, folder).messages, DEFAULT_AT)


def unread_per_conversation(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.unread_per_conversation(Tables(spark, folder).messages)


def awaiting_reply(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inbox.awaiting_reply(t.messages, t.contacts)


# Threads -------------------------------------------------------------------

def thread(spark: SparkSession, folder: str) -> DataFrame:
    """The thread of the busiest number."""
    messages = Tables(spark, folder).messages
    return threads.thread(messages, busiest_number(messages))


def threads_all(spark: SparkSession, folder: str) -> DataFrame:
    return threads.threads(Tables(spark, folder).messages)


def thread_transcript(spark: SparkSession, folder: str) -> DataFrame:
    """The transcript of the busiest number."""
    t = Tables(spark, folder)
    return threads.thread_transcript(t.messages, t.contacts, busiest_number(t.messages))


def thread_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return threads.thread_transcripts(t.messages, t.contacts)


def answer_thread_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return threads.answer_thread_requests(t.thread_requests, t.messages, t.contacts)


def thread_requests_as_of(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return threads.thread_requests_as_of(t.thread_requests, t.messages, t.contacts)


# Read state ----------------------------------------------------------------

def normalize_short_codes(spark: SparkSession, folder: str) -> DataFrame:
    return marking.normalize_short_codes(Tables(spark, folder).mark_requests)


def normalize_log_short_codes(spark: SparkSession, folder: str) -> DataFrame:
    return marking.normalize_log_short_codes(Tables(spark, folder).messages)


def short_code_split_keys(spark: SparkSession, folder: str) -> DataFrame:
    return marking.short_code_split_keys(Tables(spark, folder).messages)


def mark_read(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the busiest number read at the default time; written as a new snapshot."""
    messages = Tables(spark, folder).messages
    marked = marking.mark_read(messages, busiest_number(messages), DEFAULT_AT)
    return jobs.write_log_snapshot(marked, scratch_path(spark, "mark-read"))


def mark_read_many(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every logged mark-read request at the default time; new snapshot."""
    t = Tables(spark, folder)
    marked = marking.mark_read_many(t.messages, t.mark_requests, DEFAULT_AT)
    return jobs.write_log_snapshot(marked, scratch_path(spark, "mark-read-many"))


def mark_read_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the mark-read request log at each request's own time; new snapshot."""
    t = Tables(spark, folder)
    marked = marking.mark_read_replay(t.messages, t.mark_requests)
    return jobs.write_log_snapshot(marked, scratch_path(spark, "mark-read-replay"))


def mark_read_acknowledgements(spark: SparkSession, folder: str) -> DataFrame:
    """Acknowledge every mark-read request; the marked log is written as a snapshot."""
    t = Tables(spark, folder)
    log, acks = marking.replay_with_acknowledgements(t.messages, t.mark_requests, t.contacts)
    jobs.write_log_snapshot(log, scratch_path(spark, "mark-read-acks"))
    return acks


# Outbox --------------------------------------------------------------------

def gate_outbox(spark: SparkSession, folder: str) -> DataFrame:
    return outbox.gate_outbox(Tables(spark, folder).outbox)


def gateway_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Gateway bodies of approved requests, exported to a text folder."""
    jobs.export_payloads(Tables(spark, folder).outbox, scratch_path(spark, "payloads"))
    return outbox.gateway_payloads(Tables(spark, folder).outbox)


def record_outgoing(spark: SparkSession, folder: str) -> DataFrame:
    """The log plus accepted sends recorded at the default time (appended durably)."""
    t = Tables(spark, folder)
    appends = job_path(spark, "record-outgoing", t.path("outbox"))
    jobs.append_sent_messages(t.outbox, t.responses, appends, DEFAULT_AT)
    return jobs.log_with_appends(t.messages, appends)


def send_receipts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outbox.send_receipts(t.outbox, t.responses, t.contacts)


def process_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """The send job: export bodies, record accepted sends, return a receipt per request."""
    t = Tables(spark, folder)
    jobs.export_payloads(t.outbox, scratch_path(spark, "payloads"))
    jobs.append_sent_messages(t.outbox, t.responses,
                              job_path(spark, "process-outbox", t.path("outbox")), DEFAULT_AT)
    return outbox.send_receipts(t.outbox, t.responses, t.contacts)


def send_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outbox.send_outcome_summary(t.outbox, t.responses)


def outbox_resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    return outbox.outbox_resubmissions(Tables(spark, folder).outbox)


def gateway_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outbox.gateway_latency_profile(t.outbox, t.responses)


def delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The state of every sent text; reports about unknown texts are written to their own table."""
    t = Tables(spark, folder)
    jobs.write_stray_events(t.outbox, t.responses, t.delivery_events, scratch_path(spark, "stray-events"))
    return delivery.delivery_outcomes(t.outbox, t.responses, t.delivery_events)


def resend_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Texts whose latest attempt failed, with their gateway bodies exported."""
    t = Tables(spark, folder)
    return jobs.write_resend_queue(t.outbox, t.responses, t.delivery_events, scratch_path(spark, "resend"))


def refresh_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """The conversation list after recording accepted sends and applying mark-read requests."""
    t = Tables(spark, folder)
    return jobs.refresh_inbox(t, job_path(spark, "refresh-inbox", t.path("outbox")), scratch_path(spark, "inbox"))


def shared_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log after three jobs changed it at the same time: two record sends, one applies mark-read requests."""
    t = Tables(spark, folder)
    log = SharedLog(spark, scratch_path(spark, "shared-log"))
    log.create(t.messages)
    with ThreadPoolExecutor(3) as pool:
        started = [pool.submit(log.record_sends, t.outbox, t.responses), pool.submit(log.apply_marks, t.mark_requests),
                   pool.submit(log.record_sends, t.outbox, t.responses)]
    for job in started:
        job.result()
    return log.messages()


def unify_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored number with its unified form; both tables are written with unified numbers."""
    t = Tables(spark, folder)
    return jobs.unify_numbers(t.messages, t.contacts, scratch_path(spark, "unified"))


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Who wrote or was sent each word, written as an index for look-ups."""
    return jobs.write_word_index(Tables(spark, folder).messages, scratch_path(spark, "words"))


def archive_log(spark: SparkSession, folder: str) -> DataFrame:
    """The smaller log that is left when messages the inbox no longer needs go to an archive."""
    return jobs.archive_log(Tables(spark, folder).messages, scratch_path(spark, "archived"))


def conversation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Unread and truly new counts of every conversation over time, written for look-ups."""
    return jobs.write_conversation_history(Tables(spark, folder).messages, scratch_path(spark, "history"))


def reply_examples(spark: SparkSession, folder: str) -> DataFrame:
    """For every text that awaits an answer, the most similar answered one and its reply."""
    return examples.reply_examples(Tables(spark, folder).messages)


# Reports -------------------------------------------------------------------

def conversation_digest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.conversation_digest(t.messages, t.contacts)


def unread_digest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.unread_digest(t.messages, t.contacts)


# Activity ------------------------------------------------------------------

def daily_message_volume(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_message_volume(Tables(spark, folder).messages)


def daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_backlog(Tables(spark, folder).messages)


def new_conversations_daily(spark: SparkSession, folder: str) -> DataFrame:
    return activity.new_conversations_daily(Tables(spark, folder).messages)


def hot_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hot_conversations(Tables(spark, folder).messages)


def message_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return activity.message_length_profile(Tables(spark, folder).messages)


def sms_message_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding, units and billable segments of every message."""
    return activity.message_segments(Tables(spark, folder).messages)


def sms_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.sms_segment_counts(Tables(spark, folder).messages)


def conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.conversation_summary(Tables(spark, folder).messages)


def conversation_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return activity.conversation_sessions(Tables(spark, folder).messages)


def reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    return activity.reply_latency(Tables(spark, folder).messages)


def read_latency(spark: SparkSession, folder: str) -> DataFrame:
    return activity.read_latency(Tables(spark, folder).messages)


# Quality -------------------------------------------------------------------

def ingest_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed log table written from the raw files."""
    return jobs.ingest_message_log(spark, table_path(folder, "sms_messages"),
                                   scratch_path(spark, "typed-log"))


def ingest_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed contacts table written from the raw files."""
    return jobs.ingest_contacts(spark, table_path(folder, "contacts"),
                                scratch_path(spark, "typed-contacts"))


def validate_message_log(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_message_log(Tables(spark, folder).messages)


def dedupe_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log without replays, written as a new table."""
    return jobs.write_deduplicated_log(Tables(spark, folder).messages,
                                       scratch_path(spark, "deduplicated-log"))


def message_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.message_id_collisions(Tables(spark, folder).messages)


def duplicate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_contacts(Tables(spark, folder).contacts)


def unnamed_conversations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.unnamed_conversations(t.messages, t.contacts)


# Approximate ---------------------------------------------------------------

def approx_hot_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_hot_conversations(Tables(spark, folder).messages)


def approx_daily_distinct_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_distinct_numbers(Tables(spark, folder).messages)


def approx_reply_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_reply_latency_quantiles(Tables(spark, folder).messages)


# Identity ------------------------------------------------------------------

def contact_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.contact_identity_clusters(Tables(spark, folder).contacts)


def person_conversation_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return identity.person_conversation_stats(t.messages, t.contacts)


# Streams -------------------------------------------------------------------
# Each job reads its table as a stream of files, runs until it has caught up
# with the available input, and returns the result it maintains.

def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, table_path(folder, "sms_messages"), "sms_messages")


def stream_ingest_message_log(spark: SparkSession, folder: str) -> DataFrame:
    state = job_path(spark, "stream-ingest", table_path(folder, "sms_messages"))
    files = stream_table(spark, table_path(folder, "sms_messages"), "sms_messages")
    streams.run_until_caught_up(streams.ingest_message_log(files, f"{state}/log", state))
    return streams.typed_log(spark, f"{state}/log")


def stream_conversation_stats(spark: SparkSession, folder: str) -> DataFrame:
    state = job_path(spark, "stream-stats", table_path(folder, "sms_messages"))
    streams.run_until_caught_up(streams.conversation_stats(_log_stream(spark, folder), state))
    return streams.current_conversation_stats(spark, state)


def stream_active_conversations(spark: SparkSession, folder: str) -> DataFrame:
    state = job_path(spark, "stream-active", table_path(folder, "sms_messages"))
    streams.run_until_caught_up(streams.conversation_stats(_log_stream(spark, folder), state))
    return streams.current_active_conversations(spark, state, Tables(spark, folder).contacts)


def stream_unread_messages(spark: SparkSession, folder: str) -> DataFrame:
    state = job_path(spark, "stream-unread", table_path(folder, "sms_messages"))
    streams.run_until_caught_up(streams.unread_messages(_log_stream(spark, folder), state))
    return streams.current_unread_messages(spark, state, Tables(spark, folder).contacts)


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    state = job_path(spark, "stream-volume", table_path(folder, "sms_messages"))
    streams.run_until_caught_up(streams.daily_volume(_log_stream(spark, folder), state))
    return streams.current_daily_volume(spark, state)


def stream_mark_requests(spark: SparkSession, folder: str) -> DataFrame:
    state = job_path(spark, "stream-marks", table_path(folder, "mark_requests"))
    requests = stream_table(spark, table_path(folder, "mark_requests"), "mark_requests")
    streams.run_until_caught_up(streams.mark_requests(requests, state))
    marked = streams.marked_log(spark, state, Tables(spark, folder).messages)
    return jobs.write_log_snapshot(marked, scratch_path(spark, "marked-log"))


def stream_thread_requests(spark: SparkSession, folder: str) -> DataFrame:
    state = job_path(spark, "stream-threads", table_path(folder, "thread_requests"))
    t = Tables(spark, folder)
    requests = stream_table(spark, t.path("thread_requests"), "thread_requests")
    streams.run_until_caught_up(streams.thread_requests(requests, t.messages, t.contacts, state))
    return streams.current_thread_answers(spark, state)


def stream_record_outgoing(spark: SparkSession, folder: str) -> DataFrame:
    state = job_path(spark, "stream-record", table_path(folder, "outbox"))
    requests = stream_table(spark, table_path(folder, "outbox"), "outbox")
    answers = stream_table(spark, table_path(folder, "responses"), "responses")
    streams.run_until_caught_up(streams.record_outgoing(requests, answers, state))
    return streams.recorded_outgoing(spark, state)


def stream_send_receipts(spark: SparkSession, folder: str) -> DataFrame:
    state = job_path(spark, "stream-receipts", table_path(folder, "outbox"))
    requests = stream_table(spark, table_path(folder, "outbox"), "outbox")
    answers = stream_table(spark, table_path(folder, "responses"), "responses")
    streams.run_until_caught_up(*streams.send_receipts(requests, answers, state))
    return streams.current_send_receipts(spark, state, Tables(spark, folder).contacts)


def reply_priority_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the current truly new messages by their learned chance of a quick reply."""
    from inboxlens.operators import priority
    t = Tables(spark, folder)
    return priority.reply_priority_model(t.messages, t.contacts)


def weekly_response_rate(spark: SparkSession, folder: str) -> DataFrame:
    return activity.weekly_response_rate(Tables(spark, folder).messages)


def contact_book_health(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.contact_book_health(t.messages, t.contacts)
