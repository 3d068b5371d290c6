"""Activity profiles over the message log: volume, reach, lengths, sessions,
reply and read latency, and the day-by-day backlog.

All of these are grouped aggregates with map-side partial aggregation, or
as-of lookups split by time bucket, so a busy number is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.timecols import (
    max_seconds, mean_seconds, micros_between, utc_day,
)
from inboxlens.operators.common import check_limit, is_incoming, is_outgoing
from inboxlens.operators.sequence import next_at_or_after

# GSM 03.38 default alphabet (basic table), as used for 7-bit SMS text, and
# its extension table, whose characters take two septets each.
GSM7_BASIC = ("@£$¥èéùìòÇ\nØø\rÅåΔ_ΦΓΛΩΠΨΣΘΞÆæßÉ !\"#¤%&'()*+,-./0123456789:;<=>?"
              "¡ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÑÜ§¿abcdefghijklmnopqrstuvwxyzäöñüà")
GSM7_EXTENSION = "\f^{}\\[~]|€"
# Segment sizes: one 7-bit SMS holds 160 septets, a part of a long one 153;
# in UCS-2, 70 and 67 UTF-16 units.
GSM7_SINGLE, GSM7_PART = 160, 153
UCS2_SINGLE, UCS2_PART = 70, 67
SMS_LENGTH = 160


def daily_message_volume(messages: DataFrame) -> DataFrame:
    """Rows and distinct non-null numbers per UTC day and direction as stored."""
    return (messages.where(F.col("received_at").isNotNull())
            .groupBy(utc_day(F.col("received_at")).alias("day"), "direction")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("phone_number").alias("numbers")))


def new_conversations_daily(messages: DataFrame) -> DataFrame:
    """Per UTC day: numbers seen for the first time, and how many of them wrote first.

    One aggregation: the minimum of (time, not-incoming) gives each number's
    earliest time and whether an incoming row is among its earliest rows.
    """
    first = (messages.where(F.col("phone_number").isNotNull() & F.col("received_at").isNotNull())
             .groupBy("phone_number")
             .agg(F.min(F.struct(F.col("received_at").alias("t"),
                                 F.when(is_incoming(), 0).otherwise(1).alias("not_in")))
                  .alias("f")))
    return (first.groupBy(utc_day(F.col("f.t")).alias("day"))
            .agg(F.count(F.lit(1)).alias("new_numbers"),
                 F.count_if(F.col("f.not_in") == 0).alias("first_incoming")))


def hot_conversations(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` numbers with the most rows, with their share of all rows."""
    k = check_limit(k, "k")
    counts = messages.groupBy("phone_number").agg(F.count(F.lit(1)).alias("row_count"))
    total = counts.agg(F.sum("row_count")).scalar()
    order = [F.col("row_count").desc(), F.col("phone_number").asc()]
    top = counts.where(F.col("phone_number").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                      "phone_number", "row_count",
                      (F.col("row_count") / total).cast("double").alias("share"))


def message_length_profile(messages: DataFrame) -> DataFrame:
    """Length statistics (code points) per direction value as stored."""
    length = F.char_length(F.col("message"))
    return (messages.groupBy("direction")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count("message").alias("with_text"),
                 F.count_if(length == 0).alias("empty"),
                 F.min(length).cast("long").alias("min_len"),
                 F.max(length).cast("long").alias("max_len"),
                 F.avg(length).alias("mean_len"),
                 F.count_if(length > SMS_LENGTH).alias("over_160")))


def _parts(units: Column, size: int) -> Column:
    """Parts of ``size`` units that a text needs when no two-unit character may be split.

    ``units`` is a string of the digits 1 and 2, one per character.
    """
    return F.aggregate(
        F.split(units, "(?<=.)(?=.)"), F.struct(F.lit(1).alias("parts"), F.lit(0).alias("used")),
        lambda made, unit: F.when(
            made["used"] + unit.cast("int") > size,
            F.struct((made["parts"] + 1).alias("parts"), unit.cast("int").alias("used")),
        ).otherwise(F.struct(made["parts"].alias("parts"), (made["used"] + unit.cast("int")).alias("used"))),
        lambda made: made["parts"])


def message_segments(messages: DataFrame) -> DataFrame:
    """Per message: encoding (``gsm7`` or ``ucs2``), units and billable segments.

    Text made only of GSM 7-bit characters is counted in septets (extension
    characters take two); anything else in UTF-16 units. A character of two units is
    never split between parts. An empty text is one segment; a null text has no
    encoding and zero segments.
    """
    msg = F.col("message")
    # Character-map and byte-length forms: no regular expressions over long texts.
    is_gsm = F.char_length(F.translate(msg, GSM7_BASIC + GSM7_EXTENSION, "")) == 0
    extension = F.char_length(msg) - F.char_length(F.translate(msg, GSM7_EXTENSION, ""))
    septets = F.char_length(msg) + extension
    utf16 = (F.octet_length(F.encode(msg, "UTF-16BE")) / 2).cast("long")
    # Only long texts with two-unit characters are cut character by character.
    escaped = "".join("\\" + c for c in GSM7_EXTENSION if c != "\f") + "\f"
    gsm_units = F.regexp_replace(F.regexp_replace(msg, f"[^{escaped}]", "1"), "[^1]", "2")
    ucs_units = F.regexp_replace(F.regexp_replace(msg, r"[\x{0}-\x{FFFF}]", "1"), "[^1]", "2")
    segments = (F.when(msg.isNull(), 0)
                .when(is_gsm, F.when(septets <= GSM7_SINGLE, 1)
                      .when(extension == 0, F.ceil(septets / GSM7_PART))
                      .otherwise(_parts(gsm_units, GSM7_PART)))
                .otherwise(F.when(utf16 <= UCS2_SINGLE, 1)
                           .when(utf16 == F.char_length(msg), F.ceil(utf16 / UCS2_PART))
                           .otherwise(_parts(ucs_units, UCS2_PART))))
    return messages.select(
        "message_id", "phone_number", "direction",
        F.when(msg.isNull(), None).when(is_gsm, "gsm7").otherwise("ucs2").alias("encoding"),
        F.when(is_gsm, septets).otherwise(utf16).cast("long").alias("units"),
        segments.cast("long").alias("segments"))


def sms_segment_counts(messages: DataFrame) -> DataFrame:
    """Billable segments per conversation (non-null numbers), by encoding and direction."""
    seg = message_segments(messages).where(F.col("phone_number").isNotNull())
    return (seg.groupBy("phone_number")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("encoding") == "gsm7").alias("gsm7_messages"),
                 F.count_if(F.col("encoding") == "ucs2").alias("ucs2_messages"),
                 F.count_if(F.col("segments") > 1).alias("multipart_messages"),
                 F.sum("segments").alias("segments"),
                 F.sum(F.when(is_outgoing(), F.col("segments")).otherwise(0)).alias(
                     "outgoing_segments")))


def conversation_summary(messages: DataFrame) -> DataFrame:
    """One profile row per non-null number."""
    return (messages.where(F.col("phone_number").isNotNull())
            .groupBy("phone_number")
            .agg(F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.count_if(is_incoming()).alias("incoming"),
                 F.count_if(is_outgoing()).alias("outgoing"),
                 F.count_if(~F.coalesce(is_incoming() | is_outgoing(), F.lit(False)))
                 .alias("other_direction"),
                 F.count_if(is_incoming() & F.col("read_at").isNull()).alias("unread_incoming"),
                 F.count(F.lit(1)).alias("total_rows")))


def conversation_sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per number: runs of dated messages with gaps of at most ``gap_minutes``.

    Two levels, so a busy number is never sessionised in one task: Spark's
    session windows first cut each (number, day) into fragments, then the
    fragments of a number (about one per active day for a steady sender) are
    stitched in start order wherever the gap to the previous fragment's end
    is at most ``gap``. Spark's session windows merge an event that arrives
    exactly ``gap`` after the previous one, as the rule requires.
    """
    gap_us = int(gap_minutes) * 60_000_000
    dated = messages.where(F.col("phone_number").isNotNull() & F.col("received_at").isNotNull())
    fragments = (dated.groupBy("phone_number", utc_day(F.col("received_at")).alias("_day"),
                               F.session_window("received_at", f"{gap_us} microseconds"))
                 .agg(F.min("received_at").alias("started_at"),
                      F.max("received_at").alias("ended_at"),
                      F.count(F.lit(1)).alias("messages"),
                      F.count_if(is_incoming()).alias("incoming"),
                      F.count_if(is_outgoing()).alias("outgoing")))
    by_start = Window.partitionBy("phone_number").orderBy("started_at")
    reach = F.max("ended_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = reach.isNull() | (micros_between(reach, F.col("started_at")) > gap_us)
    numbered = (fragments.withColumn("_starts", starts.cast("long"))
                .withColumn("session_no", F.sum("_starts").over(
                    by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy("phone_number", "session_no")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("messages").cast("long").alias("messages"),
                 F.sum("incoming").cast("long").alias("incoming"),
                 F.sum("outgoing").cast("long").alias("outgoing"))
            .select("phone_number", F.col("session_no").cast("long"), "started_at", "ended_at",
                    "messages", "incoming", "outgoing"))


def reply_delays(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Dated incoming rows of non-null numbers with ``_reply_s``: seconds to the
    earliest outgoing row of the same number at or after them (null if none).

    ``carry`` names extra log columns to keep; only what is asked for travels
    through the shuffle.
    """
    incoming = (messages.where(is_incoming() & F.col("phone_number").isNotNull()
                               & F.col("received_at").isNotNull())
                .select("phone_number", "received_at", *carry))
    replies = messages.where(is_outgoing() & F.col("phone_number").isNotNull()) \
        .select("phone_number", "received_at")
    found = next_at_or_after(incoming, replies, ["phone_number"], "received_at", "received_at",
                             F.col("received_at"), "_reply_at")
    return (found.withColumn("_reply_us", micros_between(F.col("received_at"), F.col("_reply_at")))
            .withColumn("_reply_s", F.col("_reply_us") / F.lit(1_000_000.0)))


def reply_latency(messages: DataFrame) -> DataFrame:
    """Per number: incoming rows, how many were answered, and answer delays."""
    return (reply_delays(messages).groupBy("phone_number")
            .agg(F.count(F.lit(1)).alias("incoming"),
                 F.count("_reply_s").alias("answered"),
                 mean_seconds(F.col("_reply_us")).alias("mean_latency_s"),
                 max_seconds(F.col("_reply_us")).alias("max_latency_s")))


def read_latency(messages: DataFrame) -> DataFrame:
    """Per number: how quickly incoming rows were marked read; clock-skewed rows apart."""
    rows = messages.where(is_incoming() & F.col("phone_number").isNotNull()
                          & F.col("received_at").isNotNull() & F.col("read_at").isNotNull())
    delay = micros_between(F.col("received_at"), F.col("read_at"))
    in_order = F.col("read_at") >= F.col("received_at")
    return (rows.groupBy("phone_number")
            .agg(F.count_if(in_order).alias("read"),
                 F.count_if(~in_order).alias("skewed"),
                 mean_seconds(F.when(in_order, delay)).alias("mean_read_s"),
                 max_seconds(F.when(in_order, delay)).alias("max_read_s")))


def daily_backlog(messages: DataFrame) -> DataFrame:
    """For every day of the log: the unread and truly new incoming backlog at
    the end of that day, and how many conversations had something new.

    Each incoming row is unread over a span of days (until the day before it
    was read) and truly new over a shorter span (until the day before the
    first reply at or after it). Spans become +1/-1 changes per day, summed
    with a running total over the days. Conversations are counted from the
    union of their rows' spans, merged per conversation over at most one
    entry per start day.
    """
    dated = messages.where(F.col("received_at").isNotNull())
    # The first and last day of the log: one aggregate row, read once.
    first_day, last_day = dated.agg(F.min(utc_day(F.col("received_at"))),
                                    F.max(utc_day(F.col("received_at")))).first()
    spark = messages.sparkSession
    if first_day is None:
        return spark.createDataFrame([], "day date, unread_incoming long, truly_new long, "
                                         "conversations_with_new long")
    days = spark.range((last_day - first_day).days + 1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    last_day = F.lit(last_day)

    incoming = dated.where(is_incoming()).select("phone_number", "received_at", "read_at")
    replies = dated.where(is_outgoing() & F.col("phone_number").isNotNull()) \
        .select("phone_number", "received_at")
    keyed = incoming.where(F.col("phone_number").isNotNull())
    with_reply = next_at_or_after(keyed, replies, ["phone_number"], "received_at", "received_at",
                                  F.col("received_at"), "_reply_at")
    unkeyed = incoming.where(F.col("phone_number").isNull()) \
        .withColumn("_reply_at", F.lit(None).cast("timestamp_ntz"))
    spans = with_reply.unionByName(unkeyed)

    start = utc_day(F.col("received_at"))
    unread_end = F.least(F.coalesce(F.date_sub(utc_day(F.col("read_at")), 1), last_day), last_day)
    new_end = F.least(unread_end, F.coalesce(F.date_sub(utc_day(F.col("_reply_at")), 1), last_day))
    # Rows with the same number and span collapse into one weighted span
    # before anything else is shuffled.
    spans = (spans.select("phone_number", start.alias("s"), unread_end.alias("u"),
                          new_end.alias("n"))
             .groupBy("phone_number", "s", "u", "n").agg(F.count(F.lit(1)).alias("w")))

    def changes(end: str, name: str) -> DataFrame:
        ok = spans.where(F.col(end) >= F.col("s"))
        plus = ok.select(F.col("s").alias("day"), F.col("w").alias("d"))
        minus = ok.select(F.date_add(F.col(end), 1).alias("day"), (-F.col("w")).alias("d"))
        return plus.unionByName(minus).groupBy("day").agg(F.sum("d").alias(name))

    # Conversations with something new: per conversation, the union of its
    # [start, new_end] spans, built from one longest span per start day.
    per_start = (spans.where(F.col("n") >= F.col("s"))
                 .groupBy("phone_number", "s").agg(F.max("n").alias("n")))
    conv_order = Window.partitionBy("phone_number").orderBy("s")
    reach = F.max("n").over(conv_order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (per_start.withColumn("_reach", reach)
               .withColumn("_new", F.col("_reach").isNull()
                           | (F.col("s") > F.date_add(F.col("_reach"), 1)))
               .withColumn("_island", F.sum(F.col("_new").cast("long")).over(
                   conv_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .groupBy("phone_number", "_island")
               .agg(F.min("s").alias("s"), F.max("n").alias("n")))
    conv_changes = (islands.select(F.col("s").alias("day"), F.lit(1).alias("d"))
                    .unionByName(islands.select(F.date_add(F.col("n"), 1).alias("day"),
                                                F.lit(-1).alias("d")))
                    .groupBy("day").agg(F.sum("d").alias("c")))

    # One row per day of the log: bounded by the date range, not by the data.
    total = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = (days.join(changes("u", "u"), "day", "left")
              .join(changes("n", "n"), "day", "left")
              .join(conv_changes, "day", "left"))
    return joined.select(
        "day",
        F.sum(F.coalesce(F.col("u"), F.lit(0))).over(total).cast("long").alias("unread_incoming"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).over(total).cast("long").alias("truly_new"),
        F.sum(F.coalesce(F.col("c"), F.lit(0))).over(total).cast("long")
        .alias("conversations_with_new"))


# Reply deadlines reported by the weekly response rate, in seconds.
RESPONSE_DEADLINES = {"5m": 300, "1h": 3600, "1d": 86400}


def weekly_response_rate(messages: DataFrame) -> DataFrame:
    """Per week (starting Monday) of dated incoming messages: how many were
    answered within 5 minutes, 1 hour, 1 day and at all, and the share answered
    within an hour. Answered means an outgoing row to the same number at or
    after the message, as for the read horizon."""
    delays = reply_delays(messages)
    week = F.to_date(F.date_trunc("week", F.col("received_at")))
    within = {f"answered_{k}": F.count_if(F.col("_reply_s") <= v)
              for k, v in RESPONSE_DEADLINES.items()}
    return (delays.groupBy(week.alias("week"))
            .agg(F.count(F.lit(1)).alias("incoming"),
                 *[c.alias(name) for name, c in within.items()],
                 F.count("_reply_s").alias("answered"))
            .withColumn("rate_1h", F.col("answered_1h") / F.col("incoming")))
