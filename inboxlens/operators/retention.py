"""Which rows of the log must stay so that the inbox looks the same without the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.operators.common import check_limit, is_outgoing, join_spread, stored
from inboxlens.operators.inbox import read_horizon
from inboxlens.operators.threads import DEFAULT_THREAD_LIMIT, ranked_threads


def with_stays(messages: DataFrame, newest: int = DEFAULT_THREAD_LIMIT) -> DataFrame:
    """Add ``stays``: false for rows that the inbox no longer needs.

    A row stays if it is unread, if it is its number's latest dated reply, or if fewer than
    ``newest`` (at least 1) rows of its number are newer. Rows of one time are equally new, and
    undated rows newer than all others. Without a number, only unread rows stay.
    """
    if check_limit(newest) == 0:
        raise ValueError("at least one row of every number must stay")
    times = ranked_threads(messages.select("phone_number", "received_at"), newest,
                           [F.col("received_at").desc_nulls_first()])
    # One row per number. ``_since`` is null where undated rows alone make up the newest.
    limits = stored(times.groupBy("phone_number").agg(F.min("received_at").alias("_since"))
                    .join(read_horizon(messages), "phone_number", "left"))
    at = F.col("received_at")
    needed = at.isNull() | (at >= F.col("_since")) | (is_outgoing() & (at == F.col("last_sent_at")))
    stays = F.col("read_at").isNull() | (F.col("phone_number").isNotNull() & F.coalesce(needed, F.lit(False)))
    return (join_spread(messages, limits, ["phone_number"], "received_at")
            .withColumn("stays", stays).drop("_since", "last_sent_at"))
