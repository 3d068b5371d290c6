"""Phone number expressions.

Short codes are stored bare (``55123``) on incoming rows, while replies are
often typed as ``+1`` plus the code. A string that starts with ``+1`` and is
at most eight code points long is taken as a prefixed short code; its bare
form drops the first two characters. Nothing is trimmed: spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_CODE_MAX_LENGTH = 8  # longest string that is read as "+1" plus a short code


def is_prefixed_short_code(phone: Column) -> Column:
    """True for ``+1`` plus at most six more code points; null for a null number."""
    return phone.startswith("+1") & (F.char_length(phone) <= SHORT_CODE_MAX_LENGTH)


def bare_short_code(phone: Column) -> Column:
    """The number with a short-code ``+1`` prefix removed; other values unchanged."""
    return F.when(is_prefixed_short_code(phone), F.substring(phone, 3, SHORT_CODE_MAX_LENGTH)) \
        .otherwise(phone)


# Numbers once spaces, hyphens, full stops and parentheses are gone.
PUNCTUATION = " -.()"
PERSONAL = r"\A(?:\+?1)?([0-9]{10})\z"
SHORT_CODE = r"\A(?:\+1)?([0-9]{5,6})\z"


def number_kind(phone: Column) -> Column:
    """``personal`` (ten digits), ``short_code`` (five or six digits) or ``other``."""
    digits = F.translate(phone, PUNCTUATION, "")
    return (F.when(digits.rlike(PERSONAL), "personal")
            .when(digits.rlike(SHORT_CODE), "short_code").otherwise("other"))


def unified_number(phone: Column) -> Column:
    """``+1`` and ten digits, or a bare short code; any other string, and null, unchanged."""
    digits = F.translate(phone, PUNCTUATION, "")
    return (F.when(digits.rlike(PERSONAL), F.concat(F.lit("+1"), F.regexp_extract(digits, PERSONAL, 1)))
            .when(digits.rlike(SHORT_CODE), F.regexp_extract(digits, SHORT_CODE, 1)).otherwise(phone))
