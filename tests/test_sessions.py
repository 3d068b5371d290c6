"""Session boundaries: exact gaps, midnight crossings, undated rows (made-up rows)."""

from __future__ import annotations

import datetime as dt

from inboxlens.operators import activity
from inboxlens.sources import schemas


def test_session_edges(spark):
    base = dt.datetime(2024, 3, 1, 23, 50)
    times = [base, base + dt.timedelta(minutes=20),             # crosses midnight
             base + dt.timedelta(minutes=50),                   # gap of exactly 30 minutes
             base + dt.timedelta(minutes=80, microseconds=1),   # 30 minutes and 1 microsecond
             None]
    rows = [(f"m{i}", "incoming" if i % 2 else "outgoing", "+15550000001", "x", t, None, None,
             "phone") for i, t in enumerate(times)]
    rows.append(("n1", "incoming", None, "x", base, None, None, "phone"))
    df = spark.createDataFrame(rows, schemas.MESSAGES)
    got = sorted((r.session_no, r.started_at, r.ended_at, r.messages, r.incoming, r.outgoing)
                 for r in activity.conversation_sessions(df).collect())
    assert got == [(1, times[0], times[2], 3, 1, 2), (2, times[3], times[3], 1, 1, 0)]
