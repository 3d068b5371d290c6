"""Send-request and gateway-response expressions.

A request may go out only when the user approved it explicitly and it has a
recipient and a text. The gateway accepts with a 2xx status and a JSON body;
the body's ``id`` member becomes the message id, ``unknown`` when absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_ID = "unknown"
BODY_END = "~end~"
# What the JSON reader accepts by default beyond JSON itself.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_approved(user_approved: Column, phone: Column, message: Column) -> Column:
    """Never null: true only for an explicit approval with number and text."""
    return F.coalesce(user_approved, F.lit(False)) & phone.isNotNull() & message.isNotNull()


def body_is_json(body: Column) -> Column:
    """True when the whole body is one JSON value; false for null or malformed text.

    The parser ignores what follows a value, so the body is read as the first of two
    elements of an array: only then does the second one follow it.
    """
    text = F.concat(F.lit("["), body, F.lit(f',"{BODY_END}"]'))
    pair = F.try_variant_get(F.try_parse_json(text), "$[1]", "string")
    # That parser rejects repeated keys, which JSON allows.
    lenient = F.get(F.from_json(text, "array<string>", STRICT), 1)
    return F.coalesce(pair, lenient, F.lit("")) == BODY_END


def body_message_id(body: Column) -> Column:
    """The body's non-null ``id`` member as text (a number as its digits), else ``unknown``.

    Only an object's top-level ``id`` is read, the last one if repeated; strings come back unquoted.
    """
    parsed = F.try_parse_json(body)
    member = F.when(F.schema_of_variant(parsed).startswith("OBJECT"),
                    F.try_variant_get(parsed, "$.id", "string"))
    repeated = F.when(parsed.isNull() & body.rlike(r"^\s*\{"), F.from_json(body, "id string", STRICT)["id"])
    return F.coalesce(member, repeated, F.lit(UNKNOWN_ID))


def send_outcome(approved: Column, has_response: Column, http_status: Column,
                 body: Column) -> Column:
    """``blocked``, ``pending``, ``failed`` or ``sent`` for one request."""
    accepted = http_status.between(200, 299) & body_is_json(body)
    return (F.when(~approved, F.lit("blocked"))
             .when(~has_response, F.lit("pending"))
             .when(F.coalesce(accepted, F.lit(False)), F.lit("sent"))
             .otherwise(F.lit("failed")))


def payload_json(phone: Column, message: Column) -> Column:
    """The gateway body: ``{"message":...,"phoneNumbers":[phone]}`` without spaces."""
    return F.to_json(F.struct(message.alias("message"),
                              F.array(phone).alias("phoneNumbers")))
