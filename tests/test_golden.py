"""Hand-derived cases on a 15-row log (all rows are made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import inbox, marking, outbox, reports, threads
from inboxlens.sources import schemas

from conftest import ts

A, B, C, D, E = (f"+1555000000{i}" for i in range(1, 6))


def _t(hhmm):
    return None if hhmm is None else ts(f"2024-03-01 {hhmm}:00")


# message_id, phone, direction, text, received, read
LOG = [
    ("m01", A, "incoming", "hi", "09:00", None),
    ("m02", A, "outgoing", "hello", "09:05", "09:06"),
    ("m03", A, "incoming", "same instant", "09:05", None),
    ("m04", A, "incoming", "lunch?", "09:10", None),
    ("m05", A, "incoming", "", "09:30", None),
    ("m06", A, "incoming", "seen", "09:50", "09:55"),
    ("m07", B, "incoming", "ping", "08:00", None),
    ("m08", B, "outgoing", "pong", "08:30", None),
    ("m09", C, "incoming", None, "09:20", None),
    ("m10", D, "incoming", "no clock", None, None),
    ("m11", "55123", "incoming", "your code", "07:00", None),
    ("m12", "+155123", "outgoing", "STOP", "07:05", None),
    ("m13", E, "incoming", "old", "06:00", "06:01"),
    ("m14", B, "incoming", "lost clock", None, None),
    ("m15", A, "incoming", "there?", "09:35", None),
]
CONTACTS = [(A, "Ana"), (B, "Bo"), (D, None), ("55123", "Bank")]


def _log_rows(extra=()):
    rows = []
    for mid, phone, direction, text, rec, read in list(LOG) + list(extra):
        rows.append((mid, direction, phone, text, _t(rec), _t(read),
                     "read" if read else None, "phone"))
    return rows


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(_log_rows(), schemas.MESSAGES)


@pytest.fixture(scope="module")
def contacts(spark):
    return spark.createDataFrame(CONTACTS, schemas.CONTACTS)


def test_read_horizon(log):
    got = {r.phone_number: r.last_sent_at for r in inbox.read_horizon(log).collect()}
    assert got == {A: _t("09:05"), B: _t("08:30"), "+155123": _t("07:05")}


def test_conversation_stats(log):
    got = {r.phone_number: (r.last_activity, r.unread_count, r.truly_new_count)
           for r in inbox.conversation_stats(log).collect()}
    assert got == {D: (None, 1, 1), A: (_t("09:35"), 5, 3), C: (_t("09:20"), 1, 1),
                   B: (_t("08:30"), 2, 0), "+155123": (_t("07:05"), 0, 0),
                   "55123": (_t("07:00"), 1, 1)}


def test_active_conversations_order(log, contacts):
    rows = inbox.active_conversations(log, contacts).orderBy("position").collect()
    assert [(r.position, r.phone_number, r.contact_name) for r in rows] == [
        (1, D, D), (2, A, "Ana"), (3, C, C), (4, B, "Bo"), (5, "55123", "Bank")]


def test_unread_messages_global_order(log, contacts):
    rows = inbox.unread_messages(log, contacts).orderBy("position").collect()
    texts = [r.message for r in rows]
    assert texts == ["no clock", "there?", "", None, "lunch?", "your code"]
    assert [r.sender for r in rows][:2] == [D, "Ana"]


@pytest.mark.parametrize("phone,n,expected", [
    (A, 3, ["", "there?", "seen"]),
    (A, 5, ["same instant", "lunch?", "", "there?", "seen"]),
    (B, 50, ["ping", "pong", "lost clock"]),
    (B, 1, ["lost clock"]),
    (None, 5, []),
    ("nobody", 5, []),
])
def test_thread(log, phone, n, expected):
    rows = threads.thread(log, phone, n).orderBy("position").collect()
    assert [r.message for r in rows] == expected
    assert [r.position for r in rows] == list(range(1, len(expected) + 1))


def test_thread_equals_threads_for_one_number(log):
    one = [tuple(r) for r in threads.thread(log, A, 3).orderBy("position").collect()]
    many = [tuple(r)[1:] for r in threads.threads(log, 3).where(F.col("phone_number") == A)
            .orderBy("position").collect()]
    assert one == many


def test_thread_limit_validation(log):
    with pytest.raises(ValueError):
        threads.thread(log, A, -1)
    with pytest.raises(ValueError):
        threads.thread(log, A, 2.5)
    assert threads.thread(log, A, 0).count() == 0


def test_thread_transcript(log, contacts):
    text = threads.thread_transcript(log, contacts, A, 3).collect()[0].transcript
    assert text == ("# Thread with Ana\n\n"
                    "← [03-01 09:30] * (no content)\n"
                    "← [03-01 09:35] * there?\n"
                    "← [03-01 09:50] seen\n\n"
                    "* = unread")
    empty = threads.thread_transcript(log, contacts, "nobody", 3).collect()[0].transcript
    assert empty == "No messages with nobody"


def test_conversation_digest(log, contacts):
    lines = [r.line for r in reports.conversation_digest(log, contacts).orderBy("line_no").collect()]
    assert lines[:4] == ["# Active Conversations", "", f"- **{D}**: 1 new | last: ?",
                         "- **Ana**: 3 new | last: 2024-03-01 09:35"]


def test_unread_digest(log, contacts):
    lines = [r.line for r in reports.unread_digest(log, contacts, 5).orderBy("line_no").collect()]
    assert "\n".join(lines) == (
        "# Unread Messages\n\n"
        f"**{D}**\n  [?] no clock\n\n"
        "**Ana**\n  [03-01 09:35] there?\n  [03-01 09:30] (no content)\n\n"
        f"**{C}**\n  [03-01 09:20] (no content)\n\n"
        "**Ana**\n  [03-01 09:10] lunch?")


def test_empty_reports(spark, contacts):
    empty = spark.createDataFrame([], schemas.MESSAGES)
    assert [r.line for r in reports.conversation_digest(empty, contacts).collect()] == [
        "No unread conversations."]
    rows = reports.unread_digest(empty, contacts).collect()
    assert [(r.line_no, r.run_no, r.line) for r in rows] == [(1, None, "No unread messages.")]
    assert inbox.unread_messages(empty, contacts, 0).count() == 0


@pytest.mark.parametrize("typed,bare", [
    ("+155123", "55123"), ("+1551234", "551234"), ("+1abc", "abc"), ("+1", ""),
    ("+15512345", "+15512345"), ("55123", "55123"), ("+4455123", "+4455123"), (None, None),
    (" +15512", " +15512"),
])
def test_normalize_short_codes(spark, typed, bare):
    df = spark.createDataFrame([(1, ts("2024-01-01 00:00:00"), typed)], schemas.MARK_REQUESTS)
    assert marking.normalize_short_codes(df).collect()[0].normalized == bare
    assert marking.bare_number(typed) == bare


def test_mark_read(log):
    at = "2024-03-01 10:00:00"
    marked = {r.message_id: (r.read_at, r.status) for r in marking.mark_read(log, B, at).collect()}
    for mid in ("m07", "m08", "m14"):
        assert marked[mid] == (ts(at), "read")
    code = {r.message_id: r.read_at for r in marking.mark_read(log, "+155123", at).collect()}
    assert code["m11"] == ts(at) and code["m12"] is None
    again = marking.mark_read(marking.mark_read(log, A, at), A, at)
    rows = {r.message_id: r.read_at for r in again.collect()}
    assert rows["m02"] == _t("09:06") and rows["m06"] == _t("09:55")
    unchanged = sorted(map(tuple, marking.mark_read(log, E, at).collect()))
    assert unchanged == sorted(map(tuple, log.collect()))
    assert sorted(map(tuple, inbox.read_horizon(again).collect())) == \
        sorted(map(tuple, inbox.read_horizon(log).collect()))


OUTBOX = [
    (1, ts("2024-03-01 10:00:00"), A, "on my way", True),
    (2, ts("2024-03-01 10:01:00"), B, "draft", False),
    (3, ts("2024-03-01 10:02:00"), B, "draft", None),
    (4, ts("2024-03-01 10:03:00"), C, "x" * 50, True),
    (5, ts("2024-03-01 10:04:00"), C, "😀" * 51, True),
    (6, ts("2024-03-01 10:05:00"), D, "retry", True),
    (7, ts("2024-03-01 10:06:00"), D, "retry", True),
    (8, ts("2024-03-01 10:07:00"), E, "later", True),
]
RESPONSES = [
    (1, ts("2024-03-01 10:00:01"), 202, '{"id":"g1"}'),
    (1, ts("2024-03-01 10:00:01"), 202, '{"id":"g1"}'),
    (3, ts("2024-03-01 10:02:01"), 200, '{"id":"g3"}'),
    (4, ts("2024-03-01 10:03:01"), 200, "{}"),
    (5, ts("2024-03-01 10:04:01"), 200, '{"id":null}'),
    (6, ts("2024-03-01 10:05:01"), 500, "{}"),
    (7, ts("2024-03-01 10:06:01"), 200, "oops"),
]


def test_send_receipts(spark, contacts):
    ob = spark.createDataFrame(OUTBOX, schemas.OUTBOX)
    rs = spark.createDataFrame(RESPONSES, schemas.RESPONSES)
    got = {r.request_id: r for r in outbox.send_receipts(ob, rs, contacts).collect()}
    assert {k: v.outcome for k, v in got.items()} == {
        1: "sent", 2: "blocked", 3: "blocked", 4: "sent", 5: "sent", 6: "failed", 7: "failed",
        8: "pending"}
    assert got[1].receipt == 'Sent to Ana: "on my way"\nMessage ID: g1'
    assert got[4].preview == "x" * 50 and got[4].message_id == "unknown"
    assert got[5].preview == "😀" * 50 + "..." and got[5].message_id == "unknown"
    assert got[6].receipt is None and got[6].message_id is None


def test_payloads_and_recording(spark, log):
    ob = spark.createDataFrame(OUTBOX, schemas.OUTBOX)
    rs = spark.createDataFrame(RESPONSES, schemas.RESPONSES)
    payloads = {r.request_id: r.payload for r in outbox.gateway_payloads(ob).collect()}
    assert payloads[1] == '{"message":"on my way","phoneNumbers":["+15550000001"]}'
    assert set(payloads) == {1, 4, 5, 6, 7, 8}
    after = outbox.record_outgoing(log, ob, rs, "2024-03-01 10:00:00")
    assert after.count() == 18
    stats = {r.phone_number: r for r in inbox.conversation_stats(after).collect()}
    assert (stats[A].last_activity, stats[A].unread_count, stats[A].truly_new_count) == \
        (ts("2024-03-01 10:00:00"), 5, 0)


def test_variations(spark, contacts):
    no_reply_time = [r if r[0] != "m08" else (r[0], r[1], r[2], r[3], None, None)
                     for r in LOG]
    df = spark.createDataFrame([
        (mid, d, p, t, _t(rec), _t(read), "read" if read else None, "phone")
        for mid, p, d, t, rec, read in no_reply_time], schemas.MESSAGES)
    b = [r for r in inbox.conversation_stats(df).collect() if r.phone_number == B][0]
    assert b.truly_new_count == 2

    extra = [("m16", A, "draft", "later", "11:00", None),
             ("m17", None, "incoming", "anon", "09:00", None),
             ("m18", None, "outgoing", "anon reply", "09:10", None)]
    df = spark.createDataFrame(_log_rows(extra), schemas.MESSAGES)
    stats = {r.phone_number: r for r in inbox.conversation_stats(df).collect()}
    assert (stats[A].last_activity, stats[A].unread_count, stats[A].truly_new_count) == \
        (_t("11:00"), 5, 3)
    assert (stats[None].unread_count, stats[None].truly_new_count) == (1, 1)

    doubled = spark.createDataFrame(CONTACTS + [(A, "Ann")], schemas.CONTACTS)
    log = spark.createDataFrame(_log_rows(), schemas.MESSAGES)
    active = inbox.active_conversations(log, doubled).where(F.col("phone_number") == A)
    assert sorted(r.contact_name for r in active.collect()) == ["Ana", "Ann"]
    assert inbox.unread_messages(log, doubled, 100).count() == 9
    names = {r.phone_number: r.contact_name
             for r in inbox.resolve_contact_names(log, doubled).collect()}
    assert names[A] == "Ana"


def test_requests_take_their_lines_from_one_thread(spark):
    # Made-up rows, one of them undated, and requests with all kinds of limits.
    log = spark.createDataFrame([(str(k), "incoming", A, f"m{k}", ts(f"2024-03-0{k} 09:00:00") if k < 5 else None, None, None, None)
                                 for k in range(1, 6)], schemas.MESSAGES)
    limits = [None, 0.0, 1.0, 2.0, 5.0, 9.0, 1e300, -1.0, 1.5, float("nan")]
    asks = [(k, ts("2024-03-01 00:00:00"), A, limit) for k, limit in enumerate(limits)]
    asks += [(10, ts("2024-03-01 00:00:00"), None, 3.0), (11, ts("2024-03-01 00:00:00"), "nobody", None)]
    book = spark.createDataFrame([(A, "Ana")], schemas.TABLES["contacts"])
    answers = threads.answer_thread_requests(spark.createDataFrame(asks, schemas.TABLES["thread_requests"]), log, book)
    got = {r.request_id: r for r in answers.collect()}
    assert [got[k].shown for k in range(12)] == [5, 0, 1, 2, 5, 5, 5, None, None, None, 0, 0]
    assert [got[k].status for k in (7, 8, 9, 10)] == ["rejected"] * 3 + ["ok"]
    assert got[3].transcript == "# Thread with Ana\n\n← [03-04 09:00] * m4\n← [?] * m5\n\n* = unread"
    assert [got[k].transcript for k in (1, 8, 10, 11)] == ["No messages with Ana", None, "No messages with ?", "No messages with nobody"]
