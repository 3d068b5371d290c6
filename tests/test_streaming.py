"""Streams over files landing in batches, with a stop and restart in between,
end with the same result as the batch operators over all rows."""

from __future__ import annotations

import hashlib
import os

import pyarrow.parquet as pq
import pytest

from inboxlens.operators import inbox, marking, outbox, threads
from inboxlens.plans import runs
from inboxlens.sources import schemas, writers
from inboxlens.sources.tables import read_table
from inboxlens.streaming import jobs as streams
from inboxlens.streaming.sources import stream_table

from conftest import TABLES, as_multiset, ts


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files, shuffled out of time order."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        idx = list(range(parts - 1 - i, n, parts))  # every part spans the whole time range
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def _land(paths, target, which):
    for i in which:
        os.link(paths[i], os.path.join(target, os.path.basename(paths[i])))


def test_stats_and_volume_survive_restart(spark, sf001, tmp_folder):
    staged = _split(f"{sf001}/sms_messages.parquet", f"{tmp_folder}/staged", 6)
    landing = f"{tmp_folder}/landing"
    os.makedirs(landing)
    state = f"{tmp_folder}/state"
    _land(staged, landing, range(3))
    for run in (range(3), range(3, 6)):
        if run.start:
            _land(staged, landing, run)
        src = stream_table(spark, landing, "sms_messages", max_files_per_trigger=1)
        streams.run_until_caught_up(
            streams.conversation_stats(src, state),
            streams.daily_volume(src, state),
            streams.unread_messages(src, state),
            streams.ingest_message_log(src, f"{state}/log", state))
    log = read_table(spark, f"{sf001}/sms_messages.parquet", "sms_messages")
    assert as_multiset(streams.current_conversation_stats(spark, state).collect()) == \
        as_multiset(inbox.conversation_stats(log).collect())
    assert as_multiset(streams.typed_log(spark, f"{state}/log").collect()) == \
        as_multiset(log.collect())
    contacts = read_table(spark, f"{sf001}/contacts.parquet", "contacts")
    assert as_multiset(streams.current_unread_messages(spark, state, contacts, 1000).collect()) == \
        as_multiset(inbox.unread_messages(log, contacts, 1000).collect())
    assert as_multiset(streams.current_active_conversations(spark, state, contacts).collect()) == \
        as_multiset(inbox.named_active(inbox.conversation_stats(log), contacts).collect())
    from inboxlens.operators.activity import daily_message_volume
    assert as_multiset(streams.current_daily_volume(spark, state).collect()) == \
        as_multiset(daily_message_volume(log).collect())


def test_request_streams_match_batch(spark, sf001, tmp_folder):
    log = read_table(spark, f"{sf001}/sms_messages.parquet", "sms_messages")
    contacts = read_table(spark, f"{sf001}/contacts.parquet", "contacts")
    marks = _split(f"{sf001}/mark_requests.parquet", f"{tmp_folder}/marks", 3)
    asks = _split(f"{sf001}/thread_requests.parquet", f"{tmp_folder}/asks", 3)
    state = f"{tmp_folder}/state"
    for _ in range(2):  # the second run finds nothing new and changes nothing
        streams.run_until_caught_up(
            streams.mark_requests(stream_table(spark, f"{tmp_folder}/marks", "mark_requests", 1), state),
            streams.thread_requests(stream_table(spark, f"{tmp_folder}/asks", "thread_requests", 1),
                                    log, contacts, state))
    assert len(marks) == 3 and len(asks) == 3
    requests = read_table(spark, f"{sf001}/mark_requests.parquet", "mark_requests")
    assert as_multiset(streams.marked_log(spark, state, log).collect()) == \
        as_multiset(marking.mark_read_replay(log, requests).collect())
    asked = read_table(spark, f"{sf001}/thread_requests.parquet", "thread_requests")
    assert as_multiset(streams.current_thread_answers(spark, state).collect()) == \
        as_multiset(threads.answer_thread_requests(asked, log, contacts).collect())


def test_long_transcripts_are_stored_once_for_all_requests(spark, tmp_folder):
    # Made-up messages and requests.
    day = ts("2024-03-01 10:00:00")
    texts = [f"{k} {hashlib.sha256(str(k).encode()).hexdigest()}" for k in range(600)]
    log = spark.createDataFrame([(f"{k:03}", "incoming", "a", text, day, day, None, None) for k, text in enumerate(texts)],
                                schemas.MESSAGES)
    book = spark.createDataFrame([("a", "Ann")], schemas.TABLES["contacts"])
    asks = [(k, day, "a", float(k)) for k in range(500, 620)] + [(1, day, "a", 0.0), (2, day, "b", None), (3, day, None, 5.0), (4, day, "a", 0.5)]
    spark.createDataFrame(asks, schemas.TABLES["thread_requests"]).coalesce(1).write.parquet(f"{tmp_folder}/asks")
    streams.run_until_caught_up(streams.thread_requests(
        stream_table(spark, f"{tmp_folder}/asks", "thread_requests"), log, book, f"{tmp_folder}/state"))
    stored = sum(os.path.getsize(os.path.join(folder, file)) for folder, _, files in os.walk(f"{tmp_folder}/state") for file in files)
    assert stored < 10 * sum(map(len, texts))
    got = {row.request_id: (row.status, row.shown, row.transcript)
           for row in streams.current_thread_answers(spark, f"{tmp_folder}/state").collect()}
    lines = [f"← [03-01 10:00] {text}" for text in texts]
    want = {k: ("ok", min(k, 600), "\n".join(["# Thread with Ann", "", *lines[-k:], "", "* = unread"])) for k in range(500, 620)}
    assert got == want | {1: ("ok", 0, "No messages with Ann"), 2: ("ok", 0, "No messages with b"),
                          3: ("ok", 0, "No messages with ?"), 4: ("rejected", None, None)}


def test_outbox_streams_match_batch(spark, sf001, tmp_folder):
    _split(f"{sf001}/outbox.parquet", f"{tmp_folder}/outbox", 3)
    _split(f"{sf001}/responses.parquet", f"{tmp_folder}/responses", 4)
    contacts = read_table(spark, f"{sf001}/contacts.parquet", "contacts")
    state = f"{tmp_folder}/state"
    for _ in range(2):
        requests = stream_table(spark, f"{tmp_folder}/outbox", "outbox", 1)
        answers = stream_table(spark, f"{tmp_folder}/responses", "responses", 1)
        streams.run_until_caught_up(streams.record_outgoing(requests, answers, state),
                                    *streams.send_receipts(requests, answers, state))
    ob = read_table(spark, f"{sf001}/outbox.parquet", "outbox")
    rs = read_table(spark, f"{sf001}/responses.parquet", "responses")
    expected = outbox.send_receipts(ob, rs, contacts)
    assert as_multiset(streams.current_send_receipts(spark, state, contacts).collect()) == \
        as_multiset(expected.collect())
    sent = expected.where("outcome = 'sent'").count()
    recorded = streams.recorded_outgoing(spark, state)
    assert recorded.count() == sent


def test_partials_are_merged_as_they_pile_up(spark, sf001, tmp_folder, monkeypatch):
    monkeypatch.setattr(writers, "BRANCH", 3)
    staged = _split(f"{sf001}/sms_messages.parquet", f"{tmp_folder}/staged", 11)
    os.makedirs(f"{tmp_folder}/landing")
    state, schema = f"{tmp_folder}/state", streams._schema_of(streams.STATS_PARTIALS)
    contacts = read_table(spark, f"{sf001}/contacts.parquet", "contacts")
    for part in (range(7), range(7, 11)):  # every part holds replies that come late for the ones before
        _land(staged, f"{tmp_folder}/landing", part)
        source = stream_table(spark, f"{tmp_folder}/landing", "sms_messages", max_files_per_trigger=1)
        streams.run_until_caught_up(streams.conversation_stats(source, state), streams.unread_messages(source, state))
        log = read_table(spark, f"{tmp_folder}/landing", "sms_messages")
        assert as_multiset(streams.current_conversation_stats(spark, state).collect()) == \
            as_multiset(inbox.conversation_stats(log).collect())
        assert as_multiset(streams.current_unread_messages(spark, state, contacts, 1000).collect()) == \
            as_multiset(inbox.unread_messages(log, contacts, 1000).collect())
    labels = {name.removeprefix("batch=") for name in os.listdir(f"{state}/stats") if name.startswith("batch=")}
    assert labels == {*map(str, range(11)), "merged1_0", "merged1_3", "merged1_6", "merged2_0"}
    single = inbox.stats_partials(log).count()
    assert writers.read_merged(spark, f"{state}/stats", schema).count() < 0.7 * single


def test_replayed_batch_is_not_counted_twice(spark, sf001, tmp_folder):
    staged = _split(f"{sf001}/sms_messages.parquet", f"{tmp_folder}/landing", 3)
    state = f"{tmp_folder}/state"
    src = stream_table(spark, f"{tmp_folder}/landing", "sms_messages", max_files_per_trigger=1)
    streams.run_until_caught_up(streams.conversation_stats(src, state))
    # Forget that the last batch was committed, as after a crash between its
    # write and its commit; the restarted query runs that batch again.
    commits = f"{state}/checkpoints/stats/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    src = stream_table(spark, f"{tmp_folder}/landing", "sms_messages", max_files_per_trigger=1)
    streams.run_until_caught_up(streams.conversation_stats(src, state))
    assert os.path.exists(os.path.join(commits, str(last)))  # the batch ran again
    log = read_table(spark, f"{sf001}/sms_messages.parquet", "sms_messages")
    assert len(staged) == 3
    assert as_multiset(streams.current_conversation_stats(spark, state).collect()) == \
        as_multiset(inbox.conversation_stats(log).collect())


@pytest.mark.parametrize("table, column, job", [
    ("sms_messages", "status", runs.stream_ingest_message_log), ("sms_messages", "read_at", runs.stream_daily_volume),
    ("mark_requests", "phone", runs.stream_mark_requests), ("responses", "http_status", runs.stream_record_outgoing),
    ("outbox", "requested_at", runs.stream_send_receipts), ("sms_messages", "source", runs.ingest_message_log),
    ("contacts", "name", runs.ingest_contacts)])
def test_a_file_without_a_column_fails_the_job(spark, sf001, tmp_folder, table, column, job):
    for name in TABLES:
        os.makedirs(f"{tmp_folder}/{name}.parquet")
        rows = pq.read_table(f"{sf001}/{name}.parquet").slice(0, 200)
        pq.write_table(rows.slice(0, 100), f"{tmp_folder}/{name}.parquet/a.parquet")
        lacking = rows.slice(100).drop([column]) if name == table else rows.slice(100)
        pq.write_table(lacking, f"{tmp_folder}/{name}.parquet/b.parquet")
    with pytest.raises(Exception, match=f"column '{column}' is missing in .*b.parquet"):
        job(spark, tmp_folder).collect()


STREAMS = {
    runs.stream_ingest_message_log: runs.ingest_message_log, runs.stream_conversation_stats: runs.conversation_stats,
    runs.stream_active_conversations: lambda spark, folder: runs.active_conversations(spark, folder).drop("position"),
    runs.stream_unread_messages: runs.unread_messages, runs.stream_daily_volume: runs.daily_message_volume,
    runs.stream_mark_requests: runs.mark_read_replay, runs.stream_thread_requests: runs.answer_thread_requests,
    runs.stream_send_receipts: runs.send_receipts}


def test_streams_match_batch_jobs_over_folders_that_grow(spark, sf001, tmp_folder):
    def land(part: int) -> None:
        for name in TABLES:
            os.makedirs(f"{tmp_folder}/{name}.parquet", exist_ok=True)
            rows = pq.read_table(f"{sf001}/{name}.parquet")
            rows = rows.take(list(range(part, min(rows.num_rows, 4000), 2)))
            pq.write_table(rows, f"{tmp_folder}/{name}.parquet/part-{part}.parquet")

    for part in (0, 1):
        land(part)
        for stream, batch in STREAMS.items():
            if part and stream is runs.stream_thread_requests:
                continue  # what was answered before the log grew stays as it was shown
            got, want = stream(spark, tmp_folder), batch(spark, tmp_folder)
            assert as_multiset(got.select(want.columns).collect()) == as_multiset(want.collect()), stream.__name__
        recorded = runs.stream_record_outgoing(spark, tmp_folder).count()
        assert recorded == runs.send_receipts(spark, tmp_folder).where("outcome = 'sent'").count() > 0


def test_a_response_that_lands_a_month_late_is_recorded(spark, tmp_folder):
    # Made-up requests and responses.
    def land(name: str, *rows: tuple) -> None:
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/{name}")

    def run() -> list[str]:
        requests, answers = (stream_table(spark, f"{tmp_folder}/{name}", name, 1) for name in ("outbox", "responses"))
        streams.run_until_caught_up(streams.record_outgoing(requests, answers, f"{tmp_folder}/state"))
        return sorted(row.message_id for row in streams.recorded_outgoing(spark, f"{tmp_folder}/state").collect())

    land("outbox", (1, ts("2024-03-01 10:00:00"), "+15550000001", "hi", True),
         (2, ts("2024-03-01 10:00:00"), "+15550000001", "ho", True))
    land("responses", (2, ts("2024-03-01 10:00:01"), 200, '{"id":"x","id":"y"}'),
         (3, ts("2024-03-01 10:00:01"), 200, '{"id":"early"}'))
    assert run() == ["y"]
    land("responses", (1, ts("2024-04-02 10:00:00"), 200, '{"id":"late"}'), (2, ts("2024-03-01 10:00:01"), 200, '{"id":"x","id":"y"}'))
    land("outbox", (3, ts("2024-03-01 10:00:00"), "+15550000003", "ha", True))
    assert run() == run() == ["early", "late", "y"]
