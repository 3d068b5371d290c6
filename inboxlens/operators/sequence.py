"""Order-based building blocks that stay distributed under skewed keys.

A conversation can hold a large share of the whole log (a busy alerts short
code), so nothing here sends all rows of one key to one task:

* ``next_at_or_after`` / ``last_at_or_before`` are as-of lookups (for each
  left row, the earliest right event at or after it, or the latest at or
  before it, with the same key). Rows are split by (key, time bucket); each
  bucket is finished with a small per-key pass over bucket summaries.
* ``number_rows`` numbers rows in a global total order with a range-partitioned
  sort and per-partition offsets instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.session import checkpoint_root

# Width of the time buckets that split a key's rows, in seconds (one hour).
DEFAULT_BUCKET_SECONDS = 3600

_SIDE = "_asof_side"      # 0 = left row, 1 = right event, 2 = carry-over sentinel
_VAL = "_asof_value"
_BKT = "_asof_bucket"
_T = "_asof_time"


def time_bucket(ts: Column, seconds: int) -> Column:
    """The number of the ``seconds``-wide bucket holding a wall-time timestamp."""
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)
    return F.floor(micros / F.lit(seconds * 1_000_000)).cast("long")


def _asof(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
          right_time: str, value: Column, out: str, forward: bool,
          bucket_seconds: int) -> DataFrame:
    """Shared implementation of the two as-of directions."""
    left_cols = left.columns
    key_cols = [F.col(k) for k in keys]
    pick = F.min if forward else F.max

    # Keys compare as in an equi-join: a null key matches nothing.
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    events = (right.where(F.col(right_time).isNotNull() & keyed)
                   .select(*key_cols, F.col(right_time).alias(_T), value.alias(_VAL))
                   .withColumn(_BKT, time_bucket(F.col(_T), bucket_seconds)))
    value_type = events.schema[_VAL].dataType
    lefts = left.withColumn(_BKT, time_bucket(F.col(left_time), bucket_seconds))

    # Per (key, bucket) summaries are small: at most one row per bucket and
    # side. A per-key pass over them gives, for every bucket holding left
    # rows, the best event in strictly later (forward) or earlier buckets.
    event_buckets = (events.groupBy(*keys, _BKT).agg(pick(_VAL).alias(_VAL))
                           .withColumn(_SIDE, F.lit(1)))
    left_buckets = (lefts.where(F.col(left_time).isNotNull()).select(*keys, _BKT).distinct()
                         .withColumn(_VAL, F.lit(None).cast(value_type))
                         .withColumn(_SIDE, F.lit(0)))
    beyond = (Window.partitionBy(*keys)
              .orderBy(F.col(_BKT).desc() if forward else F.col(_BKT).asc())
              .rangeBetween(Window.unboundedPreceding, -1))
    carry = (left_buckets.unionByName(event_buckets)
             .withColumn("_carry", pick(F.when(F.col(_SIDE) == 1, F.col(_VAL))).over(beyond))
             .where(F.col(_SIDE) == 0)
             .select(*key_cols, F.col(_BKT), F.col("_carry").alias(_VAL)))

    # Inside each (key, bucket): left rows, events and one sentinel carrying
    # the best event beyond the bucket. The sentinel has a null time, which
    # sorts ahead of every real time, so every left row's frame includes it.
    null_time = F.lit(None).cast(lefts.schema[left_time].dataType)
    stacked = (
        lefts.select(*[F.col(c) for c in left_cols], F.col(_BKT),
                     F.col(left_time).alias(_T),
                     F.lit(None).cast(value_type).alias(_VAL),
                     F.lit(0).alias(_SIDE))
        .unionByName(events.select(*key_cols, _BKT, _T, _VAL, F.lit(1).alias(_SIDE)),
                     allowMissingColumns=True)
        .unionByName(carry.select(*key_cols, _BKT, null_time.alias(_T), _VAL,
                                  F.lit(2).alias(_SIDE)),
                     allowMissingColumns=True)
    )
    time_order = F.col(_T).desc_nulls_first() if forward else F.col(_T).asc_nulls_first()
    frame = (Window.partitionBy(*keys, _BKT).orderBy(time_order)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = pick(F.when(F.col(_SIDE) > 0, F.col(_VAL))).over(frame)
    matched = (stacked.withColumn(out, found)
               .where(F.col(_SIDE) == 0)
               .select(*[F.col(c) for c in left_cols], F.col(out)))
    # Left rows without a time or key get no match here; callers decide for them.
    return matched.withColumn(out, F.when(F.col(left_time).isNotNull() & keyed, F.col(out)))


def next_at_or_after(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
                     right_time: str, value: Column, out: str,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the smallest ``value`` among right rows with the same keys and
    ``right_time >= left_time``. ``value`` should start with the right time so
    that the smallest value is the earliest event. Every left row is kept."""
    return _asof(left, right, keys, left_time, right_time, value, out, True, bucket_seconds)


def last_at_or_before(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
                      right_time: str, value: Column, out: str,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the largest ``value`` among right rows with the same keys and
    ``right_time <= left_time``. Every left row is kept."""
    return _asof(left, right, keys, left_time, right_time, value, out, False, bucket_seconds)


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows from 1 in the total order ``order``, without a single-task window.

    The rows are range-partitioned and sorted by ``order``, written to the
    checkpoint folder so that partition contents are fixed, and numbered as
    the partition's offset (a running sum over one count per partition) plus
    the row's index inside its partition. ``order`` must be a total order for
    the numbering to be deterministic.
    """
    checkpoint_root(df.sparkSession)
    ids = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ids = ids.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), 33)
    counts = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = (ids.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0))
                                   + F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1))
                                   + F.lit(1)).cast("long")))
    return numbered.drop("_row_id", "_part", "_offset")
