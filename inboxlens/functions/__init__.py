"""Column expressions shared by the operators; all are built-in Spark functions."""

from inboxlens.functions.phones import bare_short_code, is_prefixed_short_code
from inboxlens.functions.text import (
    arrow, display_label, is_blank, minute_stamp, preview, text_or_placeholder,
    unread_mark,
)
from inboxlens.functions.timecols import seconds_between, ts_literal, utc_day
from inboxlens.functions.gateway import (
    body_is_json, body_message_id, is_approved, payload_json, send_outcome,
)

__all__ = [
    "bare_short_code", "is_prefixed_short_code", "arrow", "display_label", "is_blank",
    "minute_stamp", "preview", "text_or_placeholder", "unread_mark", "seconds_between",
    "ts_literal", "utc_day", "body_is_json", "body_message_id", "is_approved",
    "payload_json", "send_outcome",
]
