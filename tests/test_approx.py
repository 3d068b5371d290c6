"""Approximate operators stay within their stated bounds of the exact answer."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from inboxlens.operators import activity, approx
from inboxlens.sources import schemas
from inboxlens.sources.tables import read_messages


def _skewed_log(spark, n=20000, seed=7):
    # Made-up log: one number holds a third of all rows, others follow a power law.
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        if rnd.random() < 1 / 3:
            phone = "77777"
        elif rnd.random() < 0.01:
            phone = None
        else:
            phone = f"+1555{int(rnd.paretovariate(1.2)) % 5000:07d}"
        when = base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 30))
        direction = "outgoing" if rnd.random() < 0.3 else "incoming"
        rows.append((f"id{i}", direction, phone, "x", when, None, None, "phone"))
    return spark.createDataFrame(rows, schemas.MESSAGES).repartition(6)


def test_heavy_hitters_bounds(spark):
    log = _skewed_log(spark)
    n = log.count()
    phi, eps = 0.01, 0.001
    exact = {r.phone_number: r["count"] for r in
             log.where(F.col("phone_number").isNotNull()).groupBy("phone_number").count().collect()}
    got = {r.phone_number: r for r in approx.approx_hot_conversations(log, phi, eps).collect()}
    for phone, c in exact.items():
        if c >= phi * n:
            assert phone in got
    for phone, r in got.items():
        assert exact[phone] >= (phi - eps) * n
        assert abs(r.est_rows - exact[phone]) <= eps * n
        assert abs(r.est_share - r.est_rows / n) < 1e-12


def test_daily_distinct_within_five_percent(spark, sf001):
    log = read_messages(spark, f"{sf001}/sms_messages.parquet")
    exact = {r.day: r.n for r in log.where(F.col("received_at").isNotNull())
             .groupBy(F.to_date("received_at").alias("day"))
             .agg(F.count_distinct("phone_number").alias("n")).collect()}
    got = {r.day: r.distinct_numbers for r in approx.approx_daily_distinct_numbers(log).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_latency_quantiles_rank_error(spark, sf001):
    log = read_messages(spark, f"{sf001}/sms_messages.parquet")
    delays = sorted(r._reply_s for r in activity.reply_delays(log).collect()
                    if r._reply_s is not None)
    m = len(delays)
    got = {r.quantile: r.latency_s for r in approx.approx_reply_latency_quantiles(log).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        ranks = [i + 1 for i, d in enumerate(delays) if d == v]
        assert ranks, "estimate must be a member of the latencies"
        assert min(abs(r - q * m) for r in ranks) <= 0.01 * m + 1


def test_latency_quantiles_empty(spark):
    empty = spark.createDataFrame([], schemas.MESSAGES)
    rows = approx.approx_reply_latency_quantiles(empty).collect()
    assert sorted((r.quantile, r.latency_s) for r in rows) == [(0.5, None), (0.9, None),
                                                              (0.99, None)]


def test_daily_distinct_large_day_uses_the_sketch_within_bounds(spark):
    # Made-up day with 30,000 distinct numbers, above the exact-recount bar.
    day = spark.range(60_000).select(
        F.lit("m").alias("message_id"), F.lit("incoming").alias("direction"),
        F.format_string("+1555%07d", (F.col("id") % 30_000).cast("int")).alias("phone_number"),
        F.lit("x").alias("message"),
        F.to_timestamp_ntz(F.lit("2024-05-01 12:00:00")).alias("received_at"),
        F.lit(None).cast("timestamp_ntz").alias("read_at"), F.lit(None).cast("string").alias("status"),
        F.lit("phone").alias("source"))
    row = approx.approx_daily_distinct_numbers(day).collect()[0]
    assert abs(row.distinct_numbers - 30_000) <= 0.05 * 30_000
