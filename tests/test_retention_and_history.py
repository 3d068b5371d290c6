"""Archiving old messages and the history of unread counts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import history, inbox, threads
from inboxlens.plans import jobs
from inboxlens.sources import schemas

from conftest import as_multiset

START = dt.datetime(2024, 1, 31, 20)


def _log(spark, rows):
    """Rows of (direction, number, received, read); times in minutes from the start."""
    def at(minutes):
        return None if minutes is None else START + dt.timedelta(minutes=minutes)

    return spark.createDataFrame(
        [(str(k), way, number, f"text {k}", at(received), at(read), None, None)
         for k, (way, number, received, read) in enumerate(rows)], schemas.MESSAGES)


@pytest.fixture(scope="module")
def mixed(spark):
    """Many rows with ties, replays, undated rows, null numbers and marks before arrival."""
    draw = random.Random(3)
    rows = [(draw.choice(["incoming", "incoming", "outgoing", "OUTGOING", None]), draw.choice(["a", "a", "a", "b", "c", None]),
             draw.choice([None, *[draw.randrange(900)] * 9]), draw.choice([None, draw.randrange(1500), draw.randrange(1500)]))
            for _ in range(400)]
    return _log(spark, rows + rows[:40]).cache()


def test_archived_rows(spark, tmp_folder):
    log = _log(spark, [
        ("outgoing", "a", 1, 9), ("outgoing", "a", 2, 9), ("incoming", "a", 3, None), ("incoming", "a", 4, 9),
        ("incoming", "a", 5, 9), ("incoming", "a", 5, 9), ("incoming", "a", 6, 9),   # two rows of one time
        ("incoming", "b", 300, 9), ("incoming", "b", None, 9), ("incoming", "b", None, 9), ("incoming", "b", None, 9),
        ("incoming", None, 1, 9), ("incoming", None, 1, None), ("incoming", None, None, 9)])
    kept = jobs.archive_log(log, tmp_folder + "/x", newest=2)
    assert {int(r.message_id) for r in kept.collect()} == {1, 2, 4, 5, 6, 8, 9, 10, 12}
    archive = spark.read.parquet(tmp_folder + "/x/archive")
    assert {(int(r.message_id), str(r.month)) for r in archive.collect()} == {
        (0, "2024-01"), (3, "2024-01"), (7, "2024-02"), (11, "2024-01"), (13, "None")}


def test_inbox_is_the_same_after_archiving(spark, mixed, tmp_folder):
    contacts = spark.createDataFrame([("a", "Ana")], schemas.TABLES["contacts"])
    kept = jobs.archive_log(mixed, tmp_folder + "/one", newest=7)
    assert kept.count() < mixed.count()
    for view in (lambda log: inbox.active_conversations(log, contacts), lambda log: inbox.unread_messages(log, contacts),
                 lambda log: threads.threads(log, 7)):
        assert as_multiset(view(kept).collect()) == as_multiset(view(mixed).collect())
    assert jobs.archive_log(kept, tmp_folder + "/two", newest=7).count() == kept.count()


def test_archiving_an_empty_log(spark, tmp_folder):
    assert jobs.archive_log(_log(spark, []), tmp_folder + "/x").count() == 0
    with pytest.raises(ValueError):
        jobs.archive_log(_log(spark, []), tmp_folder + "/y", newest=0)


def test_history_spans(spark, tmp_folder):
    log = _log(spark, [
        ("incoming", "a", 0, 200), ("incoming", "a", 10, None), ("outgoing", "a", 90, None), ("incoming", "a", 200, None),
        ("incoming", "b", 5, 5), ("incoming", "b", 6, 3), ("incoming", "b", 7, 8), ("incoming", "b", 8, 9),
        ("outgoing", None, 4, None), ("incoming", None, 1, None), ("incoming", "c", 3, None), ("outgoing", "c", 3, None)])
    got = jobs.write_conversation_history(log, tmp_folder + "/history").collect()

    def minute(value):
        return None if value is None else int((value - START).total_seconds() // 60)

    assert {(r.phone_number, minute(r.valid_from), minute(r.valid_to), r.unread_count, r.truly_new_count) for r in got} == {
        ("a", 0, 10, 1, 1), ("a", 10, 90, 2, 2), ("a", 90, 200, 2, 0), ("a", 200, None, 2, 1),
        ("b", 7, 9, 1, 1), (None, 1, None, 1, 1), ("c", 3, None, 1, 0)}


def test_history_equals_the_inbox_of_any_moment(mixed):
    spans = history.conversation_history(mixed).cache()
    for minutes in (-1, 0, 333, 700, 5000):
        at = START + dt.timedelta(minutes=minutes, seconds=minutes % 2)
        then = inbox.inbox_as_of(mixed, at).where("unread_count > 0").drop("last_activity")
        assert as_multiset(history.inbox_at(spans, at).collect()) == as_multiset(then.collect())
    assert spans.where(F.col("valid_from") >= F.col("valid_to")).isEmpty()
