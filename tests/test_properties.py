"""Properties of the inbox operators over small random logs (made-up rows)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inboxlens.operators import inbox, marking, threads
from inboxlens.sources import schemas

BASE = dt.datetime(2024, 3, 1)
PHONES = ["+15550000001", "+15550000002", "55123", "+155123", None]
DIRECTIONS = ["incoming", "outgoing", "draft", None]

row = st.tuples(
    st.sampled_from(["a", "b", "c", "unknown"]),
    st.sampled_from(DIRECTIONS),
    st.sampled_from(PHONES),
    st.sampled_from(["hi", "", None]),
    st.one_of(st.none(), st.integers(0, 30).map(lambda m: BASE + dt.timedelta(minutes=m))),
    st.one_of(st.none(), st.integers(0, 40).map(lambda m: BASE + dt.timedelta(minutes=m))),
)
logs = st.lists(row, min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _log(spark, rows):
    return spark.createDataFrame(
        [(m, d, p, t, r, a, "read" if a else None, "phone") for m, d, p, t, r, a in rows],
        schemas.MESSAGES)


@SETTINGS
@given(rows=logs)
def test_counts_are_consistent(spark, rows):
    log = _log(spark, rows)
    stats = inbox.conversation_stats(log).collect()
    assert all(0 <= r.truly_new_count <= r.unread_count for r in stats)
    contacts = spark.createDataFrame([("+15550000001", "Ana")], schemas.CONTACTS)
    feed = inbox.unread_messages(log, contacts, 1000).count()
    assert feed == sum(r.truly_new_count for r in stats)
    shuffled = inbox.conversation_stats(log.repartition(3, "message_id")).collect()
    assert sorted(map(tuple, shuffled), key=str) == sorted(map(tuple, stats), key=str)


@SETTINGS
@given(rows=logs, phone=st.sampled_from(PHONES))
def test_marking_is_idempotent_and_keeps_the_horizon(spark, rows, phone):
    log = _log(spark, rows)
    once = marking.mark_read(log, phone, "2024-03-02 00:00:00")
    twice = marking.mark_read(once, phone, "2024-03-02 00:00:00")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == log.count()
    assert sorted(map(tuple, inbox.read_horizon(once).collect()), key=str) == \
        sorted(map(tuple, inbox.read_horizon(log).collect()), key=str)


@SETTINGS
@given(rows=logs, n=st.integers(0, 6))
def test_thread_equals_threads_for_each_number(spark, rows, n):
    log = _log(spark, rows)
    every = threads.threads(log, n)
    for phone in {r[2] for r in rows if r[2] is not None}:
        one = [tuple(r) for r in threads.thread(log, phone, n).orderBy("position").collect()]
        many = [tuple(r)[1:] for r in every.where(F.col("phone_number") == phone)
                .orderBy("position").collect()]
        assert one == many
