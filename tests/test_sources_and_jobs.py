"""Schema enforcement at read time, snapshots and idempotent appends."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from inboxlens.plans import jobs
from inboxlens.sources import schemas
from inboxlens.sources.tables import SchemaMismatch, read_contacts, read_messages

from conftest import ts, write_tables


def test_missing_or_mistyped_columns_fail(spark, tmp_folder):
    missing = os.path.join(tmp_folder, "no_status.parquet")
    spark.createDataFrame([("m1", "incoming")], "message_id string, direction string") \
        .write.parquet(missing)
    with pytest.raises(SchemaMismatch):
        read_messages(spark, missing)
    mistyped = os.path.join(tmp_folder, "bad_contacts.parquet")
    spark.createDataFrame([("+15550000001", 5)], "phone_number string, name int") \
        .write.parquet(mistyped)
    with pytest.raises(SchemaMismatch):
        read_contacts(spark, mistyped)


def test_zoned_times_become_utc_wall_time(spark, tmp_folder):
    path = os.path.join(tmp_folder, "zoned.parquet")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        spark.sql("""SELECT 'm1' AS message_id, 'incoming' AS direction, '+1' AS phone_number,
                     'x' AS message, TIMESTAMP'2024-03-01 09:00:00' AS received_at,
                     CAST(NULL AS TIMESTAMP) AS read_at, CAST(NULL AS STRING) AS status,
                     'phone' AS source, 'extra' AS ignored""").write.parquet(path)
        row = read_messages(spark, path).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.received_at == ts("2024-03-01 14:00:00")
    assert len(row) == 8


def test_ingest_keeps_every_row(spark, tmp_folder):
    # Made-up rows with exact copies and odd text.
    rows = [("m1", "incoming", "+15550000001", " padded\n", ts("2024-01-01 00:00:00"), None,
             None, "phone")] * 2 + [("m2", None, None, None, None, None, None, None)]
    write_tables(spark, tmp_folder, sms_messages=rows)
    out = jobs.ingest_message_log(spark, os.path.join(tmp_folder, "sms_messages.parquet"),
                                  os.path.join(tmp_folder, "typed"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(Exception):
        jobs.ingest_message_log(spark, os.path.join(tmp_folder, "sms_messages.parquet"),
                                os.path.join(tmp_folder, "typed"))


def test_recording_sent_messages_is_idempotent(spark, tmp_folder):
    outbox = spark.createDataFrame([
        (1, ts("2024-03-01 10:00:00"), "+15550000001", "hi", True),
        (2, ts("2024-03-01 10:01:00"), "+15550000002", "no", False)], schemas.OUTBOX)
    responses = spark.createDataFrame([
        (1, ts("2024-03-01 10:00:02"), 200, '{"id": 42}'),
        (1, ts("2024-03-01 10:00:02"), 200, '{"id": 42}'),
        (2, ts("2024-03-01 10:01:02"), 200, '{"id": "x"}')], schemas.RESPONSES)
    appends = os.path.join(tmp_folder, "appends")
    first = jobs.append_sent_messages(outbox, responses, appends)
    second = jobs.append_sent_messages(outbox, responses, appends)
    assert [(r.request_id, r.message_id, r.received_at) for r in first.collect()] == [
        (1, "42", ts("2024-03-01 10:00:02"))]
    assert second.count() == 0
    assert jobs.read_appended(spark, appends).count() == 1
    # A run at the same time, which could not see the first one's rows, and a row of its own time.
    shutil.copytree(glob.glob(f"{appends}/run-*")[0], f"{appends}/run-other")
    jobs.append_sent_messages(outbox, responses, f"{tmp_folder}/late", "2024-03-02 00:00:00")
    shutil.copytree(glob.glob(f"{tmp_folder}/late/run-*")[0], f"{appends}/run-late")
    assert [tuple(r) for r in jobs.read_appended(spark, appends).collect()] == [tuple(r) for r in first.collect()]


def test_a_named_jobs_folder_keeps_state_when_source_files_are_replaced(spark, tmp_folder):
    from inboxlens.session import job_path

    source = f"{tmp_folder}/outbox.parquet"
    paths = {True: [], False: []}
    for _ in range(2):
        spark.range(3).write.mode("overwrite").parquet(source)
        paths[False].append(job_path(spark, "record", source))
        spark.conf.set("spark.inboxlens.jobs.dir", f"{tmp_folder}/jobs")
        paths[True].append(job_path(spark, "record", source))
        spark.conf.unset("spark.inboxlens.jobs.dir")
    assert len(set(paths[True])) == 1 and len(set(paths[False])) == 2
