"""SMS segment counting, against golden cases and a plain-Python count of every message."""

from __future__ import annotations

import pytest

from inboxlens.operators import activity
from inboxlens.sources import schemas
from inboxlens.sources.tables import read_messages

GSM = set(activity.GSM7_BASIC + activity.GSM7_EXTENSION)


def python_segments(text):
    if text is None:
        return None, 0
    gsm = all(c in GSM for c in text)
    units = [1 + (c in activity.GSM7_EXTENSION if gsm else ord(c) > 0xFFFF) for c in text]
    single, size = (160, 153) if gsm else (70, 67)
    parts, used = 1, 0
    for unit in units if sum(units) > single else []:
        parts, used = (parts + 1, unit) if used + unit > size else (parts, used + unit)
    return "gsm7" if gsm else "ucs2", parts


@pytest.mark.parametrize("text,encoding,segments", [
    ("hello", "gsm7", 1), ("a" * 160, "gsm7", 1), ("a" * 161, "gsm7", 2), ("€" * 80, "gsm7", 1),
    ("€" * 81, "gsm7", 2), ("😀", "ucs2", 1), ("ж" * 70, "ucs2", 1), ("ж" * 71, "ucs2", 2),
    ("a" * 152 + "€" + "a" * 152, "gsm7", 3), ("😀" * 67, "ucs2", 3), ("\\" * 81, "gsm7", 2), ("2€" * 80, "gsm7", 2),
    ("", "gsm7", 1), (None, None, 0),
])
def test_golden_segments(spark, text, encoding, segments):
    df = spark.createDataFrame([("m", "incoming", "+1", text, None, None, None, None)],
                               schemas.MESSAGES)
    row = activity.message_segments(df).collect()[0]
    assert (row.encoding, row.segments) == (encoding, segments)


def test_every_message_matches_plain_python(spark, sf001):
    log = read_messages(spark, f"{sf001}/sms_messages.parquet")
    rows = log.select("message").collect()
    got = activity.message_segments(log).select("encoding", "segments").collect()
    expected = sorted((python_segments(r.message) for r in rows), key=str)
    assert sorted(((r.encoding, r.segments) for r in got), key=str) == expected
