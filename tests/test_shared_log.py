"""Jobs that change one log at the same time, on made-up messages and requests."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from inboxlens.plans import sharedlog
from inboxlens.plans.sharedlog import SharedLog, publish
from inboxlens.sources import schemas

DAY = dt.datetime(2025, 3, 1)


def at(minutes: int) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


@pytest.fixture()
def log(spark, tmp_folder):
    rows = [(f"m{k}", "incoming", f"+1555{k % 40:07d}", "x", at(k), None, None, "phone") for k in range(400)]
    shared = SharedLog(spark, f"{tmp_folder}/log")
    shared.create(spark.createDataFrame(rows, schemas.MESSAGES))
    return shared


@pytest.fixture(scope="module")
def sends(spark):
    requests = [(k, at(k), f"+1555{k:07d}", "y", k % 5 > 0) for k in range(20)]
    answers = [(k, at(k + 1), 200 if k % 3 else 500, '{"id":"s%d"}' % k) for k in range(20)]
    return spark.createDataFrame(requests, schemas.OUTBOX), spark.createDataFrame(answers * 2, schemas.RESPONSES)


def marks(spark, *requests: tuple):
    return spark.createDataFrame(requests, schemas.MARK_REQUESTS)


def test_only_one_job_can_publish_a_number(spark, tmp_folder):
    with ThreadPoolExecutor(8) as pool:
        made = list(pool.map(lambda k: publish(spark, f"{tmp_folder}/changes/7.json", f"job {k}"), range(16)))
    assert sum(made) == 1
    assert spark.read.text(f"{tmp_folder}/changes").first()[0] == f"job {made.index(True)}"


def test_an_overtaken_job_finishes_on_top_of_the_other(spark, log, sends, monkeypatch):
    # The marks come between the moment at which sends are worked out and their publication.
    first, overtaken = log._publish, []

    def late(number, changes):
        if not overtaken:
            overtaken.append(number)
            monkeypatch.setattr(log, "_publish", first)
            log.apply_marks(marks(spark, (1, at(1000), "+15550000001"), (2, at(1000), None)))
        return first(number, changes)

    monkeypatch.setattr(log, "_publish", late)
    log.record_sends(*sends)
    rows = log.messages().collect()
    wanted = {f"s{k}" for k in range(20) if k % 5 and k % 3}
    assert overtaken and len(rows) == 400 + len(wanted)
    assert {row.message_id for row in rows if row.direction == "outgoing"} == wanted
    assert all((row.read_at == at(1000)) == (row.phone_number == "+15550000001") for row in rows)


def test_overtaken_marks_are_not_applied_to_the_same_files_again(spark, log, sends, monkeypatch):
    first, replay, marked = log._publish, sharedlog.mark_read_replay, []

    def late(number, changes):
        monkeypatch.setattr(log, "_publish", first)
        log.record_sends(*sends)
        monkeypatch.setattr(sharedlog, "mark_read_replay", counted)
        return first(number, changes)

    def counted(rows, requests):
        marked.append(rows.count())
        return replay(rows, requests)

    monkeypatch.setattr(log, "_publish", late)
    log.apply_marks(marks(spark, *((k, at(1000), f"+1555{k:07d}") for k in range(40))))
    sent = sum(1 for k in range(20) if k % 5 and k % 3)
    assert marked == [sent]  # the second time, only the rows that had come meanwhile
    rows = log.messages().collect()
    assert len(rows) == 400 + sent and all(row.read_at == at(1000) for row in rows)


def test_jobs_that_run_again_change_nothing(spark, log, sends):
    requests = marks(spark, (1, at(1000), "+15550000001"))
    for _ in range(2):
        log.record_sends(*sends)
        log.apply_marks(requests)
        state = log.state()
    assert state[0] == 2


def test_marking_one_number_leaves_most_files(spark, log):
    before = log.state()[1]["rows"]
    reader = log.messages()
    log.apply_marks(marks(spark, (1, at(1000), "+15550000001")))
    after = log.state()[1]["rows"]
    assert len(before) >= 4 and len(set(before) - set(after)) == 1
    assert reader.where("read_at IS NOT NULL").isEmpty()  # an earlier state stays whole
    assert log.messages().where("read_at IS NOT NULL").count() == 10
