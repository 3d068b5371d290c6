"""Hand-derived cases of delivery states, resends, refreshed inboxes, number formats and the word index.

All rows are made up for the tests.
"""

from __future__ import annotations

from inboxlens.operators import delivery, numbers
from inboxlens.plans import jobs
from inboxlens.sources import schemas
from inboxlens.sources.tables import Tables

from conftest import ts

A, B = "+15550000001", "+15550000002"


def _at(hhmm):
    return ts(f"2024-03-01 {hhmm}:00")


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def _sends(spark, *sends):
    """Requests and responses from (id, time, number, text, status, body); no response without a status."""
    outbox = [(i, _at(t), phone, text, True) for i, t, phone, text, _, _ in sends]
    answers = [(i, _at(t), status or None, body) for i, t, _, _, status, body in sends if status is not None]
    return _frame(spark, "outbox", outbox), _frame(spark, "responses", answers + answers[:1])


def test_delivery_states(spark):
    outbox, responses = _sends(
        spark, (1, "09:00", A, "x", 200, '{"id":"a"}'), (2, "09:00", A, "x", 200, '{"id":"b"}'),
        (3, "09:00", A, "x", 200, "{}"), (4, "09:00", A, "x", 500, '{"id":"c"}'))
    events = _frame(spark, "delivery_events", [
        (1, "sms:failed", "a", _at("09:01"), "busy"), (2, "sms:delivered", "a", _at("09:03"), None),
        (3, "sms:delivered", "a", _at("09:02"), None), (4, "sms:sent", "b", _at("08:59"), None),
        (5, "sms:failed", "unknown", _at("09:01"), None), (6, "sms:sent", "c", _at("09:01"), None),
        (6, "sms:sent", "c", _at("09:01"), None), (7, "sms:sent", None, _at("09:01"), None),
        (8, "system:ping", None, _at("09:01"), None)])
    got = {tuple(r) for r in delivery.delivery_outcomes(outbox, responses, events).collect()}
    assert got == {(1, "a", "delivered", _at("09:02"), 120.0), (2, "b", "sent", _at("08:59"), -60.0),
                   (3, "unknown", "accepted", _at("09:00"), 0.0)}
    stray = delivery.stray_events(outbox, responses, events).collect()
    assert sorted(r.event_id for r in stray) == [5, 6, 7]


def test_resend_queue_counts_the_last_run_of_failures(spark, tmp_folder):
    outbox, responses = _sends(
        spark, (1, "09:00", A, "x", 500, None), (2, "09:01", A, "x", 200, '{"id":"ok"}'),
        (3, "09:02", A, "x", 0, None), (5, "09:03", A, "x", 200, '{"id":"lost"}'), (4, "09:03", A, "x", 200, "OK"),
        (6, "09:00", B, "x", 500, "{}"), (7, "09:01", B, "x", None, None), (8, "09:00", B, "x ", 404, "{}"))
    events = _frame(spark, "delivery_events", [(1, "sms:failed", "lost", _at("09:05"), None),
                                               (2, "sms:failed", "ok", _at("09:05"), None),
                                               (3, "sms:delivered", "ok", _at("09:06"), None)])
    queue = jobs.write_resend_queue(outbox, responses, events, f"{tmp_folder}/resend")
    assert {tuple(r) for r in queue.collect()} == {(5, A, "x", "delivery", 3, _at("09:02")),
                                                   (8, B, "x ", "gateway", 1, _at("09:00"))}
    bodies = {r.value for r in spark.read.text(f"{tmp_folder}/resend/payloads").collect()}
    assert bodies == {f'{{"message":"x","phoneNumbers":["{A}"]}}', f'{{"message":"x ","phoneNumbers":["{B}"]}}'}


def test_refresh_inbox_from_catalog_tables_records_sends_once(spark, tmp_folder):
    outbox, responses = _sends(spark, (1, "09:10", A, "reply", 200, "{}"))
    frames = {
        "sms_messages": _frame(spark, "sms_messages", [
            ("1", "incoming", A, "old", _at("09:00"), None, None, None),
            ("2", "incoming", A, "new", _at("09:20"), None, None, None),
            ("3", "incoming", "55123", "seen", _at("09:00"), None, None, None),
            ("4", "incoming", "55123", "later", _at("09:40"), None, None, None)]),
        "contacts": _frame(spark, "contacts", [(A, "Ana")]), "outbox": outbox, "responses": responses,
        "mark_requests": _frame(spark, "mark_requests", [(1, _at("09:30"), "+155123")])}
    for name, frame in frames.items():
        frame.createOrReplaceTempView(f"test_{name}")
    tables = Tables(spark, sources={name: f"test_{name}" for name in frames})
    for run in range(2):
        got = jobs.refresh_inbox(tables, f"{tmp_folder}/appends", f"{tmp_folder}/log{run}").collect()
        assert {tuple(r) for r in got} == {(A, "Ana", _at("09:20"), 2, 1), ("55123", "55123", _at("09:40"), 1, 1)}
        assert spark.read.parquet(f"{tmp_folder}/log{run}").count() == 5


def test_unified_numbers(spark, tmp_folder):
    forms = {"(555) 000-0001": A, "1.555.000.0001": A, A: A, "+155123": "55123", "551 234": "551234",
             "+1555000000": "+1555000000", "155123\n": "155123\n", "": "", "٥٥١٢٣": "٥٥١٢٣"}
    book = _frame(spark, "contacts", [(form, "x") for form in forms])
    log = _frame(spark, "sms_messages", [("1", None, n, None, None, None, None, None) for n in (A, A, None)])
    found = {r.phone_number: r for r in jobs.unify_numbers(log, book, f"{tmp_folder}/unified").collect()}
    assert {n: r.unified for n, r in found.items()} == forms
    assert (found[A].kind, found[A].log_rows, found[A].contact_rows) == ("personal", 2, 1)
    new = Tables(spark, f"{tmp_folder}/unified")
    assert (new.messages.count(), new.contacts.where(f"phone_number = '{A}'").count()) == (3, 3)
    again = numbers.with_unified_numbers(new.contacts)
    assert again.exceptAll(new.contacts).isEmpty()
