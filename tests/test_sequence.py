"""As-of lookups and global numbering checked against brute force on small random data."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from inboxlens.operators.sequence import last_at_or_before, next_at_or_after, number_rows


def _random_rows(seed, n, keys, span_minutes):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        t = None if rnd.random() < 0.05 else base + dt.timedelta(minutes=rnd.randrange(span_minutes))
        rows.append((i, rnd.choice(keys), t))
    return rows


def test_as_of_matches_brute_force(spark):
    keys = ["a", "b", "c", None]
    left = _random_rows(1, 300, keys, 600)
    right = _random_rows(2, 200, keys, 600)
    schema = "id long, k string, t timestamp_ntz"
    ldf = spark.createDataFrame(left, schema)
    rdf = spark.createDataFrame(right, schema)
    value = F.struct(F.col("t").alias("t"), F.col("id").alias("id"))
    # Buckets of 17 minutes force matches across bucket borders.
    fwd = {r.id: r.v for r in next_at_or_after(ldf, rdf, ["k"], "t", "t", value, "v",
                                               bucket_seconds=17 * 60).collect()}
    bwd = {r.id: r.v for r in last_at_or_before(ldf, rdf, ["k"], "t", "t", value, "v",
                                                bucket_seconds=17 * 60).collect()}
    for i, k, t in left:
        later = [(rt, rid) for rid, rk, rt in right
                 if k is not None and rk == k and t is not None and rt is not None and rt >= t]
        earlier = [(rt, rid) for rid, rk, rt in right
                   if k is not None and rk == k and t is not None and rt is not None and rt <= t]
        exp_f = min(later) if later else None
        exp_b = max(earlier) if earlier else None
        got_f = (fwd[i].t, fwd[i].id) if fwd[i] is not None else None
        got_b = (bwd[i].t, bwd[i].id) if bwd[i] is not None else None
        assert got_f == exp_f, (i, k, t)
        assert got_b == exp_b, (i, k, t)
    assert len(fwd) == len(left) and len(bwd) == len(left)


def test_number_rows_is_a_dense_global_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(50), f"x{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b string").repartition(7)
    got = number_rows(df, [F.col("a").desc(), F.col("b").asc()]).orderBy("position").collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [r.position for r in got] == list(range(1, 501))
    assert [(r.a, r.b) for r in got] == expected
