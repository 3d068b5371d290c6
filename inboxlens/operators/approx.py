"""Approximate answers in bounded memory.

* Heavy hitters: every task keeps a Misra-Gries summary of its numbers
  (at most ``ceil(1/eps)`` counters), the summaries are merged by a small
  grouped sum, and the few surviving candidates are counted exactly in a
  second pass whose lookup side has a proven size bound.
* Distinct numbers per day: theta sketches.
* Reply latency quantiles: Greenwald-Khanna style ``percentile_approx``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.timecols import utc_day
from inboxlens.operators.activity import reply_delays

QUANTILES = [0.5, 0.9, 0.99]


def _misra_gries(counters: int):
    """A per-partition Misra-Gries summary over the ``phone_number`` column.

    Exact counts of the partition are reduced to at most ``counters`` keys by
    subtracting the (counters+1)-th largest count, which keeps the summary's
    undercount below ``rows / (counters + 1)`` per key. The function is
    self-contained so that it ships to executors by value.
    """
    def summarize(batches):
        import pandas

        def shrink(totals):
            if len(totals) <= counters:
                return totals
            cut = totals.nlargest(counters + 1).iloc[-1]
            kept = totals[totals > cut] - cut
            return kept

        totals = pandas.Series(dtype="int64")
        for pdf in batches:
            counts = pdf["phone_number"].dropna().value_counts()
            totals = totals.add(counts, fill_value=0).astype("int64")
            if len(totals) > 4 * counters:
                totals = shrink(totals)
        totals = shrink(totals)
        yield pandas.DataFrame({
            "phone_number": pandas.Series(totals.index.astype(object), dtype="object"),
            "weight": pandas.Series(totals.to_numpy(), dtype="int64")})
    return summarize


def approx_hot_conversations(messages: DataFrame, phi: float = 0.01,
                             eps: float = 0.001) -> DataFrame:
    """Numbers holding at least a ``phi`` share of all log rows.

    Each listed number has at least ``(phi - eps)`` of the rows; every number
    with at least ``phi`` is listed. ``est_rows`` is the exact count of the
    listed candidates (well within ``eps * N``).
    """
    if not (0 < eps < phi <= 1):
        raise ValueError("need 0 < eps < phi <= 1")
    counters = math.ceil(1 / eps)
    n_rows = messages.agg(F.count(F.lit(1))).scalar()
    summaries = messages.select("phone_number").mapInPandas(
        _misra_gries(counters), "phone_number string, weight long")
    # Summed undercount is below N / (counters + 1) <= eps * N, so a number
    # with phi * N rows keeps a merged weight above (phi - eps) * N; at most
    # 1 / (phi - eps) numbers can pass that bar.
    candidates = (summaries.groupBy("phone_number").agg(F.sum("weight").alias("w"))
                  .where(F.col("w") >= F.lit(phi - eps) * n_rows)
                  .select("phone_number"))
    exact = (messages.join(F.broadcast(candidates), "phone_number", "left_semi")
             .groupBy("phone_number").agg(F.count(F.lit(1)).alias("est_rows")))
    return (exact.where(F.col("est_rows") >= F.lit(phi) * n_rows)
            .select("phone_number", "est_rows",
                    (F.col("est_rows") / n_rows).cast("double").alias("est_share")))


def approx_daily_distinct_numbers(messages: DataFrame, size_bits: int = 14) -> DataFrame:
    """Estimated distinct non-null numbers per UTC day, in bounded memory.

    Every task keeps one theta sketch of at most ``2 ** size_bits`` hashes per day; sketches
    are merged. Days with fewer numbers than that are counted exactly, larger ones within
    about 1.6% (two standard errors).
    """
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(phone_number, {int(size_bits)}))")
    return (messages.where(F.col("received_at").isNotNull())
            .groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("distinct_numbers")))


def approx_reply_latency_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reply latency in seconds.

    Rank error is at most ``1 / accuracy`` of the answered rows.
    """
    delays = reply_delays(messages).where(F.col("_reply_s").isNotNull())
    q = delays.agg(F.percentile_approx("_reply_s", QUANTILES, accuracy).alias("q"))
    return q.select(F.posexplode_outer(F.coalesce(
        F.col("q"), F.array(*[F.lit(None).cast("double")] * len(QUANTILES)))).alias("i", "v")) \
        .select(F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1)
                .alias("quantile"), F.col("v").cast("double").alias("latency_s"))
