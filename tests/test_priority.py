"""The reply model learns a planted signal and ranks held-out messages by it."""

from __future__ import annotations

import datetime as dt
import random

from inboxlens.operators import priority
from inboxlens.sources import schemas


def test_planted_signal_is_learned(spark):
    # Made-up log: questions are answered within minutes, other texts never.
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(1500):
        phone = f"+1555{rnd.randrange(40):07d}"
        when = base + dt.timedelta(hours=i * 3)
        question = rnd.random() < 0.4
        text = "are you there?" if question else "ok thanks"
        rows.append((f"in{i}", "incoming", phone, text, when, None, None, "phone"))
        if question:
            rows.append((f"out{i}", "outgoing", phone, "yes",
                         when + dt.timedelta(minutes=rnd.randrange(1, 30)), None, None, "phone"))
    log = spark.createDataFrame(rows, schemas.MESSAGES)
    contacts = spark.createDataFrame([], schemas.CONTACTS)
    auc = priority.held_out_auc(log, contacts, base + dt.timedelta(hours=3 * 1000))
    assert auc > 0.9
    scored = priority.reply_priority_model(log, contacts).collect()
    assert all(0.0 <= r.reply_score <= 1.0 for r in scored)
