"""Inbox state over the two-way message log.

The central idea is the read horizon: replying to a number implies that
everything it sent earlier has been seen. The horizon is a per-number
maximum, computed as an aggregate (partial on the map side, so a busy number
never lands whole in one task) and joined back over salted groups. Adaptive
execution turns the join into a broadcast when the measured horizon table is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.phones import bare_short_code
from inboxlens.functions.timecols import seconds_between, ts_literal
from inboxlens.operators.common import (
    check_limit, contact_names, is_incoming, is_outgoing, join_spread,
)
from inboxlens.operators.sequence import number_rows

STATS_COLUMNS = ["phone_number", "last_activity", "unread_count", "truly_new_count"]


def read_horizon(messages: DataFrame) -> DataFrame:
    """Per non-null number with an outgoing row: the latest outgoing time.

    ``last_sent_at`` is null when every outgoing row of the number is undated.
    Only the exact direction ``outgoing`` counts, read or not.
    """
    return (messages.where(is_outgoing() & F.col("phone_number").isNotNull())
            .groupBy("phone_number")
            .agg(F.max("received_at").alias("last_sent_at")))


def _dated_horizon(messages: DataFrame) -> DataFrame:
    """The horizon restricted to numbers that have one (a non-null time)."""
    return (messages.where(is_outgoing() & F.col("phone_number").isNotNull()
                           & F.col("received_at").isNotNull())
            .groupBy("phone_number")
            .agg(F.max("received_at").alias("last_sent_at")))


def _with_horizon(rows: DataFrame, horizon: DataFrame) -> DataFrame:
    """Add ``last_sent_at`` to every row; null without a horizon."""
    return join_spread(rows, horizon, ["phone_number"], "received_at")


def _past_horizon():
    """Truly new: no horizon, or strictly later; an undated row only without one."""
    return F.col("last_sent_at").isNull() | (F.col("received_at") > F.col("last_sent_at"))


def _stats_over_unread(unread: DataFrame, horizon: DataFrame) -> DataFrame:
    return (_with_horizon(unread, horizon).groupBy("phone_number")
            .agg(F.max("received_at").alias("last_activity"),
                 F.count_if(is_incoming()).alias("unread_count"),
                 F.count_if(is_incoming() & _past_horizon()).alias("truly_new_count")))


def conversation_stats(messages: DataFrame) -> DataFrame:
    """Per conversation with an unread row: latest unread activity, unread
    incoming count and how many of those are past the read horizon.

    A conversation is an exact ``phone_number`` value; null numbers form one
    conversation, which never has a horizon (a null key matches no join).
    Other direction values are counted in neither count but feed
    ``last_activity``. Replays count each time.
    """
    unread = (messages.where(F.col("read_at").isNull())
              .select("phone_number", "direction", "received_at"))
    return _stats_over_unread(unread, _dated_horizon(messages)).select(*STATS_COLUMNS)


def stats_partials(messages: DataFrame) -> DataFrame:
    """Mergeable per (number, time) counts from which conversation statistics follow.

    Partials of separate slices of the log can be unioned and summed, so a
    stream keeps these instead of raw rows; rows sharing a second collapse.
    """
    return (messages.groupBy("phone_number", "received_at")
            .agg(F.count_if(is_incoming() & F.col("read_at").isNull()).alias("unread_incoming"),
                 F.count_if(F.col("read_at").isNull()).alias("unread_rows"),
                 F.count_if(is_outgoing()).alias("outgoing_rows")))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Fewer ``stats_partials`` rows that say the same about the log, whatever rows come later.

    A reply only ever moves the read horizon on. So unread rows behind it become one row per
    number, at the latest of their times, and outgoing rows one row at the horizon.
    """
    merged = partials.groupBy("phone_number", "received_at").agg(
        *(F.sum(name).alias(name) for name in ("unread_incoming", "unread_rows", "outgoing_rows")))
    keyed = F.col("phone_number").isNotNull() & F.col("received_at").isNotNull()
    horizon = (merged.where((F.col("outgoing_rows") > 0) & keyed)
               .groupBy("phone_number").agg(F.max("received_at").alias("last_sent_at")))
    unread = _with_horizon(merged.where("unread_rows > 0"), horizon)
    behind = F.coalesce(F.col("received_at") <= F.col("last_sent_at"), F.lit(False))
    seen = unread.where(behind).groupBy("phone_number").agg(
        F.max("received_at").alias("received_at"), F.sum("unread_incoming").alias("unread_incoming"),
        F.sum("unread_rows").alias("unread_rows"))
    zero = F.lit(0).cast("long")
    return (unread.where(~behind).select("phone_number", "received_at", "unread_incoming", "unread_rows", zero.alias("outgoing_rows"))
            .unionByName(seen.withColumn("outgoing_rows", zero))
            .unionByName(horizon.select("phone_number", F.col("last_sent_at").alias("received_at"), zero.alias("unread_incoming"),
                                        zero.alias("unread_rows"), F.lit(1).cast("long").alias("outgoing_rows"))))


def stats_from_partials(partials: DataFrame) -> DataFrame:
    """``conversation_stats`` computed from (possibly repeated) ``stats_partials`` rows."""
    merged = (partials.groupBy("phone_number", "received_at")
              .agg(F.sum("unread_incoming").alias("unread_incoming"),
                   F.sum("unread_rows").alias("unread_rows"),
                   F.sum("outgoing_rows").alias("outgoing_rows")))
    horizon = (merged.where((F.col("outgoing_rows") > 0) & F.col("phone_number").isNotNull()
                            & F.col("received_at").isNotNull())
               .groupBy("phone_number").agg(F.max("received_at").alias("last_sent_at")))
    unread = _with_horizon(merged.where(F.col("unread_rows") > 0), horizon)
    new = F.when(_past_horizon(), F.col("unread_incoming")).otherwise(F.lit(0))
    return (unread.groupBy("phone_number")
            .agg(F.max("received_at").alias("last_activity"),
                 F.sum("unread_incoming").cast("long").alias("unread_count"),
                 F.sum(new).cast("long").alias("truly_new_count")))


def named_active(stats: DataFrame, contacts: DataFrame) -> DataFrame:
    """Conversation statistics with unread incoming rows, one row per matching contact."""
    return (stats.where(F.col("unread_count") > 0)
            .join(contacts.select("phone_number", "name"), "phone_number", "left")
            .select("phone_number",
                    F.coalesce(F.col("name"), F.col("phone_number")).alias("contact_name"),
                    "last_activity", "unread_count", "truly_new_count"))


def active_conversations(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """The conversation list: conversations with unread incoming messages,
    named from the contact book, most recently active first.

    Each matching contact row gives one output row (a number saved twice
    appears twice); without a match the name falls back to the number. Rows
    are numbered by ``position`` in the list order.
    """
    named = named_active(conversation_stats(messages), contacts)
    order = [F.col("last_activity").desc_nulls_first(), F.col("phone_number").asc_nulls_first(),
             F.col("contact_name").asc_nulls_first(), F.col("unread_count").asc(),
             F.col("truly_new_count").asc()]
    return number_rows(named, order).select(
        "position", "phone_number", "contact_name", "last_activity", "unread_count",
        "truly_new_count")


def unread_candidates(messages: DataFrame) -> DataFrame:
    """Unread incoming rows past their number's read horizon (truly new rows)."""
    unread_in = messages.where(is_incoming() & F.col("read_at").isNull())
    return (_with_horizon(unread_in, _dated_horizon(messages))
            .where(_past_horizon())
            .drop("last_sent_at"))


def unread_messages(messages: DataFrame, contacts: DataFrame, limit: int = 30) -> DataFrame:
    """The unread feed: truly new incoming messages, newest first, under one
    global limit (not one per sender).

    Each candidate joins the contact book (one row per matching contact);
    ``sender`` is the contact's name, else the number.
    """
    return unread_feed(unread_candidates(messages), contacts, limit)


def unread_feed(candidates: DataFrame, contacts: DataFrame, limit: int = 30) -> DataFrame:
    """The newest ``limit`` of the given truly new rows, named and numbered."""
    n = check_limit(limit)
    candidates = (candidates
                  .join(contacts.select("phone_number", "name"), "phone_number", "left")
                  .select(F.coalesce(F.col("name"), F.col("phone_number")).alias("sender"),
                          "phone_number", "message", "received_at", "message_id"))
    order = [F.col("received_at").desc_nulls_first(), F.col("message_id").desc_nulls_last(),
             F.col("sender").asc_nulls_first(), F.col("message").asc_nulls_first()]
    top = candidates.orderBy(*order).limit(n)
    # The window below only sees the ``limit`` rows kept by the top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                      "sender", "phone_number", "message", "received_at")


def resolve_contact_names(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """One display name per number of the log: its smallest non-null contact
    name (an empty name included), else the number itself."""
    numbers = (messages.where(F.col("phone_number").isNotNull())
               .select("phone_number").distinct())
    return (numbers.join(contact_names(contacts), "phone_number", "left")
            .select("phone_number",
                    F.coalesce(F.col("name"), F.col("phone_number")).alias("contact_name")))


def with_contact_name(df: DataFrame, contacts: DataFrame, phone_col: str = "phone_number",
                      out: str = "contact_name", null_label: str | None = None,
                      by: str | None = None) -> DataFrame:
    """Add the resolved name of ``phone_col``, keeping the row count.

    ``null_label`` names rows whose number is null (kept null when omitted). Where a number can
    have many rows, ``by`` names a column that tells them apart: it spreads them over tasks.
    """
    names = contact_names(contacts).select(F.col("phone_number").alias(phone_col),
                                           F.col("name").alias("_lookup_name"))
    joined = join_spread(df, names, [phone_col], by) if by else df.join(names, phone_col, "left")
    fallback = F.col(phone_col) if null_label is None else \
        F.coalesce(F.col(phone_col), F.lit(null_label))
    return (joined.withColumn(out, F.coalesce(F.col("_lookup_name"), fallback))
            .drop("_lookup_name"))


def merged_conversation_stats(messages: DataFrame) -> DataFrame:
    """Conversation statistics after rewriting ``+1``-prefixed short codes to
    their bare form, so that replies typed with ``+1`` move the bare code's horizon."""
    merged = messages.withColumn("phone_number", bare_short_code(F.col("phone_number")))
    return conversation_stats(merged)


def inbox_as_of(messages: DataFrame, as_of) -> DataFrame:
    """Conversation statistics as they stood at ``as_of``.

    Only rows received by then are used (undated rows are left out); a row is
    unread when it had no read mark by then.
    """
    t = ts_literal(as_of)
    used = messages.where(F.col("received_at") <= t)
    horizon = _dated_horizon(used)
    unread = (used.where(F.col("read_at").isNull() | (F.col("read_at") > t))
              .select("phone_number", "direction", "received_at"))
    return _stats_over_unread(unread, horizon).select(*STATS_COLUMNS)


AGE_BUCKETS = ["future", "under_1h", "1h_to_1d", "1d_to_7d", "7d_plus", "undated"]


def unread_aging(messages: DataFrame, at) -> DataFrame:
    """How long truly new messages have waited at ``at``, in six fixed buckets.

    ``conversations`` counts distinct numbers, the null number counting as one.
    All six buckets are listed, empty ones with zeros.
    """
    age = seconds_between(F.col("received_at"), ts_literal(at))
    bucket = (F.when(F.col("received_at").isNull(), "undated")
              .when(age < 0, "future")
              .when(age < 3600, "under_1h")
              .when(age < 86400, "1h_to_1d")
              .when(age < 7 * 86400, "1d_to_7d")
              .otherwise("7d_plus"))
    counted = (unread_candidates(messages).withColumn("bucket", bucket)
               .groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("messages"),
                    (F.count_distinct("phone_number")
                     + F.max(F.col("phone_number").isNull().cast("long"))).alias("conversations")))
    spark = messages.sparkSession
    buckets = spark.createDataFrame([(b,) for b in AGE_BUCKETS], "bucket string")
    return (buckets.join(counted, "bucket", "left")
            .select("bucket",
                    F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
                    F.coalesce(F.col("conversations"), F.lit(0)).cast("long")
                    .alias("conversations")))


def unread_per_conversation(messages: DataFrame, limit: int = 5) -> DataFrame:
    """For every conversation, its newest ``limit`` truly new incoming messages.

    The per-number limit is a constant, so Spark applies it on both sides of
    the shuffle (a partial top-k per task), and a busy number sends at most
    ``limit`` rows per task to the final ranking.
    """
    n = check_limit(limit)
    w = Window.partitionBy("phone_number").orderBy(
        F.col("received_at").desc_nulls_first(), F.col("message_id").desc_nulls_last(),
        F.col("message").asc_nulls_first())
    return (unread_candidates(messages.where(F.col("phone_number").isNotNull()))
            .withColumn("position", F.row_number().over(w).cast("long"))
            .where(F.col("position") <= n)
            .select("phone_number", "position", "message_id", "message", "received_at"))


def awaiting_reply(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Numbers that wrote since the last reply, read or not, with how long they waited.

    Waiting rows are dated incoming rows past the horizon; undated rows and
    null numbers are left out.
    """
    dated = messages.where(is_incoming() & F.col("phone_number").isNotNull()
                           & F.col("received_at").isNotNull())
    waiting = (_with_horizon(dated.select("phone_number", "received_at"), _dated_horizon(messages))
               .where(_past_horizon())
               .groupBy("phone_number")
               .agg(F.count(F.lit(1)).alias("waiting"),
                    F.min("received_at").alias("waiting_since"),
                    F.max("received_at").alias("last_incoming_at")))
    return with_contact_name(waiting, contacts).select(
        "phone_number", "contact_name", "waiting", "waiting_since", "last_incoming_at")
