"""Physical plans: filters reach the scan, limits become top-k, no Python in the core path."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import activity, inbox, marking, threads
from inboxlens.sources import schemas
from inboxlens.sources.tables import read_contacts, read_messages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return (read_messages(spark, f"{sf001}/sms_messages.parquet"),
            read_contacts(spark, f"{sf001}/contacts.parquet"))


def test_conversation_stats_pushes_filters_and_stays_in_the_jvm(tables):
    plan = _plan(inbox.conversation_stats(tables[0]))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "PushedFilters: [IsNull(read_at)]" in plan
    assert "EqualTo(direction,outgoing)" in plan
    assert "message_id" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_unread_feed_and_thread_use_top_k(tables):
    assert "TakeOrderedAndProject" in _plan(inbox.unread_messages(*tables))
    plan = _plan(threads.thread(tables[0], "+15550000001", 50))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(phone_number,+15550000001)" in plan


def test_per_number_limits_are_applied_before_the_shuffle(tables):
    for df in (threads.threads(tables[0], 50), inbox.unread_per_conversation(tables[0], 5)):
        plan = _plan(df)
        assert plan.count("WindowGroupLimit") >= 2, plan


def test_as_of_lookup_emits_no_pairs(tables):
    plan = _plan(activity.reply_latency(tables[0]))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The lookup runs as windows over (number, hour bucket), not as a join of rows.
    assert "Window" in plan and "_asof_bucket" in plan


@pytest.fixture()
def plain_shuffles(spark):
    """Joins by shuffle into 64 partitions, which stay as they are."""
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.shuffle.partitions": "64"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.fixture()
def busy_log(spark):
    """A made-up log: nine of ten rows belong to one number."""
    start = dt.datetime(2024, 1, 1)
    rows = [(str(k), "incoming", "busy" if k % 10 else f"n{k}", "hi", start + dt.timedelta(minutes=k), None, None, None)
            for k in range(2000)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def _largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_a_busy_number_is_spread_over_tasks(spark, plain_shuffles, busy_log):
    requests = spark.createDataFrame([("busy",), ("n10",), (None,)], "phone string")
    contacts = spark.createDataFrame([("busy", "B")], "phone_number string, name string")
    marked = marking.mark_read_many(busy_log, requests, dt.datetime(2024, 1, 1))
    named = inbox.with_contact_name(busy_log, contacts, by="message_id")
    assert marked.where("read_at IS NOT NULL").count() == 1801
    assert named.where("contact_name = 'B'").count() == 1800 and named.count() == 2000
    assert _largest_task(marked) < 600 and _largest_task(named) < 600


def test_long_threads_of_a_busy_number_are_sorted_by_many_tasks(plain_shuffles, busy_log):
    rows = threads.threads(busy_log, 1500)
    assert _largest_task(rows) < 600
    got = [r.received_at for r in rows.where("phone_number = 'busy'").orderBy("position").collect()]
    want = [r.received_at for r in busy_log.where("phone_number = 'busy'").orderBy("received_at").collect()]
    assert got == want[-1500:]
