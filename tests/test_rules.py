"""Edge rules on small made-up tables: resubmissions, contact clusters, gateway bodies, busy numbers, reruns."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from inboxlens.functions import gateway
from inboxlens.operators import identity, inbox, outbox
from inboxlens.plans import runs
from inboxlens.sources import schemas

from conftest import assert_same_rows, ts


def test_resubmission_window_and_ties(spark):
    rows = [
        (1, ts("2024-03-01 10:00:00"), "+15550000001", "hi", True),
        (2, ts("2024-03-01 10:00:00"), "+15550000001", "hi", False),   # same instant: no match
        (3, ts("2024-03-01 11:00:00"), "+15550000001", "hi", None),    # exactly 60 minutes later
        (4, ts("2024-03-01 12:00:01"), "+15550000001", "hi", True),    # 60 minutes and 1 second
        (5, ts("2024-03-01 10:30:00"), "+15550000001", "Hi", True),    # different text
        (6, ts("2024-03-01 10:31:00"), None, "hi", True),              # no recipient
    ]
    got = {r.request_id: (r.previous_request_id, r.gap_s, r.previous_approved)
           for r in outbox.outbox_resubmissions(spark.createDataFrame(rows, schemas.OUTBOX)).collect()}
    # Request 3 repeats both 1 and 2 at 10:00; ties go to the larger id.
    assert got == {3: (2, 3600.0, False)}


def test_clusters_are_transitive_and_keys_exact(spark):
    # Made-up contact book: A is saved as Ana and Ann, C as Ann, so A and C are one person;
    # D and E hold the same name with a composed and a decomposed accent.
    rows = [("+1A", "Ana"), ("+1A", " ann "), ("+1C", "ANN"), ("+1D", "Zo\u00eb"), ("+1E", "Zoe\u0308"),
            ("+1F", None), ("+1G", "  "), ("+1H", "ana")]
    got = {r.phone_number: (r.cluster_id, r.cluster_size) for r in
           identity.contact_identity_clusters(spark.createDataFrame(rows, schemas.CONTACTS)).collect()}
    assert got == {"+1A": ("+1A", 3), "+1C": ("+1A", 3), "+1H": ("+1A", 3),
                   "+1D": ("+1D", 1), "+1E": ("+1E", 1)}


def test_gateway_bodies(spark):
    from pyspark.sql import functions as F

    from inboxlens.functions.gateway import body_is_json, body_message_id
    # Made-up gateway answers in the shapes a phone gateway returns.
    cases = {'{"id":"g1","state":"Pending"}': (True, "g1"), '{"id": 123}': (True, "123"),
             '{"id": null}': (True, "unknown"), "{}": (True, "unknown"), "[1]": (True, "unknown"),
             '{"id":1,"id":"last"}': (True, "last"), '{"id":1,"id":null}': (True, "unknown"),
             '{"id": "tr': (False, "unknown"), "<html>502</html>": (False, "unknown"),
             None: (False, "unknown")}
    df = spark.createDataFrame([(b,) for b in cases], "body string")
    got = {r.body: (r.ok, r.mid) for r in df.select(
        "body", body_is_json(F.col("body")).alias("ok"), body_message_id(F.col("body")).alias("mid"))
        .collect()}
    assert got == cases


def test_validation_counts_each_issue(spark):
    from inboxlens.operators import quality
    t = ts("2024-03-01 10:00:00")
    early = ts("2024-03-01 09:00:00")
    row = ("m1", "incoming", "+15550000001", "hi", t, None, None, "phone")
    rows = [row, row,                                                      # one replay
            ("m2", "Incoming", None, " \t\n", None, None, "read", None),   # several issues
            ("unknown", "outgoing", "+15550000001", None, t, early, "read", "phone"),
            ("m4", None, "55123", "x", t, t, "delivered", "phone")]
    got = {r.issue: r.row_count for r in
           quality.validate_message_log(spark.createDataFrame(rows, schemas.MESSAGES)).collect()}
    assert got == {"null_phone_number": 1, "null_received_at": 1, "unknown_direction": 2,
                   "read_before_received": 1, "status_mismatch": 2, "unknown_message_id": 1,
                   "blank_message": 2, "replayed_row": 1}


def test_long_chain_of_shared_names_is_one_cluster(spark):
    # Contacts made up for the test: each name is shared by two numbers in a random order.
    numbers = [f"+1555{k:07d}" for k in range(1000)]
    random.Random(4).shuffle(numbers)
    rows = [(number, f"name {k + d}") for k, number in enumerate(numbers) for d in (0, 1)]
    got = identity.contact_identity_clusters(spark.createDataFrame(rows, schemas.CONTACTS)).collect()
    assert {(row.cluster_id, row.cluster_size) for row in got} == {(min(numbers), 1000)} and len(got) == 1000


@pytest.mark.parametrize("body,valid", [
    ('{"id":"a"}', True), ("{}", True), ("null", True), (" 5 ", True), ('"x"', True), ("200 OK", False),
    ("502 Bad Gateway", False), ('{"id":"a"} trailing', False), ("", False), ("1,2", False), ('{"id":', False),
    ('{"id":"x","id":"y"}', True), ("{'id':1}", False), ('{"id":NaN}', False), ('{"id":1,"id":01}', False), (None, False)])
def test_only_whole_json_bodies_count(spark, body, valid):
    row = spark.createDataFrame([(body,)], "body string").select(gateway.body_is_json(F.col("body")))
    assert row.first()[0] is valid


def test_busy_number_meets_its_horizon_in_many_groups(spark):
    # A log made up for the test: one number holds nearly all rows.
    day = dt.datetime(2025, 1, 1)
    rows = [("m", "incoming", "12345", "x", day + dt.timedelta(minutes=k), None, None, None) for k in range(900)]
    rows += [("m", "outgoing", "12345", "x", day + dt.timedelta(minutes=99), None, None, None)]
    log = spark.createDataFrame(rows, schemas.MESSAGES)
    horizon = inbox.read_horizon(log)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = inbox._with_horizon(log, horizon)
        assert joined.select(F.spark_partition_id()).distinct().count() > 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    stats = inbox.conversation_stats(log).first()
    assert (stats.unread_count, stats.truly_new_count) == (900, 800)


def test_rerun_of_a_job_adds_nothing(spark, sf001):
    for job in (runs.record_outgoing, runs.stream_record_outgoing, runs.stream_daily_volume):
        first = job(spark, sf001).collect()
        assert_same_rows(job(spark, sf001).collect(), first)
