"""Small helpers shared by the operators."""

from __future__ import annotations

import numbers

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.session import scratch_path

INCOMING = "incoming"
OUTGOING = "outgoing"

# The rows of a busy key meet the facts about it in so many groups, and thus in several tasks.
SALTS = 16


def check_limit(n, what: str = "limit") -> int:
    """A row limit must be a whole number >= 0; anything else raises ``ValueError``."""
    if isinstance(n, bool) or not isinstance(n, numbers.Real):
        raise ValueError(f"{what} must be a whole number >= 0, got {n!r}")
    if isinstance(n, float) and not n.is_integer():
        raise ValueError(f"{what} must be a whole number >= 0, got {n!r}")
    n = int(n)
    if n < 0:
        raise ValueError(f"{what} must be a whole number >= 0, got {n!r}")
    return n


def is_incoming(direction: Column | None = None) -> Column:
    return (direction if direction is not None else F.col("direction")) == INCOMING


def is_outgoing(direction: Column | None = None) -> Column:
    return (direction if direction is not None else F.col("direction")) == OUTGOING


def contact_names(contacts: DataFrame) -> DataFrame:
    """One row per saved number: the smallest non-null name in code point order.

    Numbers whose names are all null get a null name. Grouping aggregates
    map-side, so a number saved many times costs one partial row per task.
    """
    return contacts.groupBy("phone_number").agg(F.min("name").alias("name"))


def join_spread(rows: DataFrame, facts: DataFrame, keys: list[str], by: str,
                how: str = "left") -> DataFrame:
    """Join ``rows`` to the one row that ``facts`` holds per key.

    Rows are spread over ``SALTS`` groups by the column ``by``, and each fact is copied to all
    groups, so that no task gets all rows of a busy key.
    """
    salt = F.pmod(F.xxhash64(by), F.lit(SALTS)).cast("int")
    copies = facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("_salt", salt).join(copies, [*keys, "_salt"], how).drop("_salt")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, worked out once and read back from the shared folder."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def newest_first(prefix: str = "") -> list[Column]:
    """Total order of a conversation's rows, newest first.

    Time descending with undated rows first, then message id descending, then
    direction, text and read time ascending with nulls first.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return [c("received_at").desc_nulls_first(), c("message_id").desc_nulls_last(),
            c("direction").asc_nulls_first(), c("message").asc_nulls_first(),
            c("read_at").asc_nulls_first()]
