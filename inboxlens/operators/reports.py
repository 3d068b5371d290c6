"""Text reports: the conversation digest and the unread digest.

Reports come back as numbered line rows (``line_no``), so they can be
displayed or exported without assembling one large string on one task.
Title and empty-report lines are derived from a one-row count, so an empty
input still yields its single explanatory line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.text import display_label, minute_stamp, text_or_placeholder
from inboxlens.operators.inbox import active_conversations, unread_messages


def _title_lines(rows: DataFrame, title: str, when_empty: str, extra=None) -> DataFrame:
    """Lines 1-2 (title, blank) when ``rows`` is non-empty, else line 1 ``when_empty``."""
    filled = F.array(F.struct(F.lit(1).cast("long").alias("line_no"), F.lit(title).alias("line")),
                     F.struct(F.lit(2).cast("long").alias("line_no"), F.lit("").alias("line")))
    empty = F.array(F.struct(F.lit(1).cast("long").alias("line_no"),
                             F.lit(when_empty).alias("line")))
    counted = rows.agg(F.count(F.lit(1)).alias("_n"))
    return (counted.select(F.explode(F.when(F.col("_n") > 0, filled).otherwise(empty)).alias("l"))
            .select("l.line_no", "l.line"))


def conversation_digest(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """The conversation list as text: ``- **NAME**: N new | last: yyyy-MM-dd HH:mm``."""
    active = active_conversations(messages, contacts)
    body = active.select(
        (F.col("position") + 2).cast("long").alias("line_no"),
        F.concat(F.lit("- **"), display_label(F.col("contact_name")), F.lit("**: "),
                 F.col("truly_new_count").cast("string"), F.lit(" new | last: "),
                 minute_stamp(F.col("last_activity"), with_year=True)).alias("line"))
    return _title_lines(active, "# Active Conversations", "No unread conversations.") \
        .unionByName(body)


def unread_digest(messages: DataFrame, contacts: DataFrame, limit: int = 30) -> DataFrame:
    """The unread feed as text, grouped into consecutive runs of one sender label.

    A label may head several runs. A blank line precedes each heading after
    the first, except after a run whose label is empty. The window below runs
    over the feed's ``limit`` rows only.
    """
    feed = unread_messages(messages, contacts, limit)
    order = Window.orderBy("position")
    label = display_label(F.col("sender"))
    runs = (feed.withColumn("label", label)
            .withColumn("_prev", F.lag("label").over(order))
            .withColumn("_starts", F.col("_prev").isNull() | (F.col("_prev") != F.col("label")))
            .withColumn("run_no", F.sum(F.col("_starts").cast("long")).over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    item = F.concat(F.lit("  ["), minute_stamp(F.col("received_at")), F.lit("] "),
                    text_or_placeholder(F.col("message")))

    def entry(sub: int, text):
        return F.struct(F.lit(sub).alias("sub"), text.alias("line"))

    blank_first = F.col("_starts") & (F.col("run_no") > 1) & (F.col("_prev") != "")
    parts = F.filter(
        F.array(F.when(blank_first, entry(0, F.lit(""))),
                F.when(F.col("_starts"), entry(1, F.concat(F.lit("**"), F.col("label"),
                                                           F.lit("**")))),
                entry(2, item)),
        lambda x: x.isNotNull())
    lines = (runs.select("position", "run_no", F.explode(parts).alias("p"))
             .select("position", "run_no", "p.sub", "p.line"))
    numbered = lines.select(
        (F.row_number().over(Window.orderBy("position", "sub")) + 2).cast("long").alias("line_no"),
        "run_no", "line")
    titles = _title_lines(feed, "# Unread Messages", "No unread messages.") \
        .withColumn("run_no", F.lit(None).cast("long"))
    return titles.select("line_no", "run_no", "line").unionByName(numbered)
