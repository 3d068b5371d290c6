"""The unread counts of every conversation over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.timecols import ts_literal
from inboxlens.operators.common import is_incoming, is_outgoing
from inboxlens.operators.sequence import DEFAULT_BUCKET_SECONDS, next_at_or_after, time_bucket


def conversation_history(messages: DataFrame) -> DataFrame:
    """Per conversation and span of time: its unread and truly new counts, while any are unread.

    ``valid_to`` is the first moment after the span, null for one that lasts. A message is unread
    from its arrival until it is read, and truly new until it is read or the number gets a reply.
    These changes are summed per moment and then added up: over the hours of a number first, then
    inside each hour, so that no task gets all changes of a busy number. Null numbers form one
    conversation, which has no replies; undated rows are left out.
    """
    dated = messages.where(F.col("received_at").isNotNull())
    unread = (dated.where(is_incoming() & (F.col("read_at").isNull() | (F.col("read_at") > F.col("received_at"))))
              .select("phone_number", "received_at", "read_at"))
    replies = dated.where(is_outgoing()).select("phone_number", "received_at")
    rows = next_at_or_after(unread, replies, ["phone_number"], "received_at", "received_at",
                            F.col("received_at"), "reply_at")

    seen_at = F.least("read_at", "reply_at")
    new = F.coalesce(seen_at > F.col("received_at"), F.lit(True)).cast("long")

    def change(at, unread, new):
        return F.struct(at.alias("at"), F.lit(unread).cast("long").alias("unread"), new.alias("new"))

    zero = F.lit(0).cast("long")
    changes = (rows.select("phone_number", F.inline(F.array(
                   change(F.col("received_at"), 1, new), change(F.col("read_at"), -1, zero), change(seen_at, 0, -new))))
               .where(F.col("at").isNotNull())
               .groupBy("phone_number", "at").agg(F.sum("unread").alias("unread"), F.sum("new").alias("new"))
               .where("unread != 0 OR new != 0")
               .withColumn("hour", time_bucket(F.col("at"), DEFAULT_BUCKET_SECONDS)))

    hours = Window.partitionBy("phone_number").orderBy("hour")
    earlier = hours.rowsBetween(Window.unboundedPreceding, -1)
    before = (changes.groupBy("phone_number", "hour")
              .agg(F.sum("unread").alias("unread"), F.sum("new").alias("new"), F.min("at").alias("first_at"))
              .select(F.col("phone_number").alias("_number"), F.col("hour").alias("_hour"),
                      F.coalesce(F.sum("unread").over(earlier), zero).alias("_unread"),
                      F.coalesce(F.sum("new").over(earlier), zero).alias("_new"),
                      F.lead("first_at").over(hours).alias("_next_at")))
    moments = Window.partitionBy("phone_number", "hour").orderBy("at")
    return (changes.join(before, F.col("phone_number").eqNullSafe(F.col("_number")) & (F.col("hour") == F.col("_hour")))
            .select("phone_number", F.col("at").alias("valid_from"),
                    F.coalesce(F.lead("at").over(moments), F.col("_next_at")).alias("valid_to"),
                    (F.col("_unread") + F.sum("unread").over(moments)).alias("unread_count"),
                    (F.col("_new") + F.sum("new").over(moments)).alias("truly_new_count"))
            .where("unread_count > 0"))


def inbox_at(history: DataFrame, at) -> DataFrame:
    """The conversations with unread messages at the moment ``at``, and their counts then."""
    t = ts_literal(at)
    return (history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
            .select("phone_number", "unread_count", "truly_new_count"))
