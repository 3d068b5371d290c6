"""Text rendering expressions for reports and receipts.

Times are UTC wall time; report stamps truncate to the minute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_CONTENT = "(no content)"
PREVIEW_LENGTH = 50

# Characters that count as blank around a message: space, tab, line feed,
# carriage return.
BLANK_PATTERN = r"^[ \t\n\r]*\z"


def minute_stamp(ts: Column, with_year: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm`` or ``MM-dd HH:mm``; ``?`` for a null time."""
    fmt = "yyyy-MM-dd HH:mm" if with_year else "MM-dd HH:mm"
    return F.coalesce(F.date_format(ts, fmt), F.lit("?"))


def text_or_placeholder(message: Column) -> Column:
    """The message, or ``(no content)`` when it is null or empty (blank text stays)."""
    return F.when(message.isNull() | (message == ""), F.lit(NO_CONTENT)).otherwise(message)


def preview(message: Column, length: int = PREVIEW_LENGTH) -> Column:
    """The first ``length`` code points plus ``...`` when longer; null stays null."""
    return F.when(F.char_length(message) > length,
                  F.concat(F.substring(message, 1, length), F.lit("..."))).otherwise(message)


def display_label(name: Column) -> Column:
    """A name for reports; ``?`` when null."""
    return F.coalesce(name, F.lit("?"))


def arrow(direction: Column) -> Column:
    """``→`` for outgoing rows, ``←`` for any other direction value."""
    return F.when(direction == "outgoing", F.lit("→")).otherwise(F.lit("←"))


def unread_mark(is_unread: Column) -> Column:
    """`` *`` for an unread line, empty otherwise."""
    return F.when(is_unread, F.lit(" *")).otherwise(F.lit(""))


def is_blank(message: Column) -> Column:
    """Null, or only spaces, tabs and line breaks."""
    return message.isNull() | message.rlike(BLANK_PATTERN)
