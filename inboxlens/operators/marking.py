"""Read state: marking conversations read, and short-code keys.

Parquet files are immutable, so marking returns a new log DataFrame in
which the affected rows carry the new ``read_at`` and ``status = 'read'``;
``inboxlens.plans.jobs`` writes it as a new snapshot. Marking covers both
directions, keeps an existing ``read_at`` (so it is idempotent) and never
changes the row count or the read horizon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.phones import (
    SHORT_CODE_MAX_LENGTH, bare_short_code, is_prefixed_short_code,
)
from inboxlens.functions.timecols import ts_literal
from inboxlens.operators.common import is_outgoing, join_spread
from inboxlens.operators.inbox import with_contact_name
from inboxlens.operators.sequence import next_at_or_after
from inboxlens.session import checkpoint_root
from inboxlens.sources.schemas import MESSAGE_COLUMNS


def bare_number(phone: str | None) -> str | None:
    """The mark-read target of a typed number (same rule as ``bare_short_code``)."""
    if phone is not None and phone.startswith("+1") and len(phone) <= SHORT_CODE_MAX_LENGTH:
        return phone[2:]
    return phone


def normalize_short_codes(mark_requests: DataFrame) -> DataFrame:
    """The mark-read target of every request: ``+1`` dropped from short strings."""
    return mark_requests.select("request_id", "phone",
                                bare_short_code(F.col("phone")).alias("normalized"))


def normalize_log_short_codes(messages: DataFrame) -> DataFrame:
    """The log with ``+1``-prefixed short codes rewritten to their bare form."""
    return messages.withColumn("phone_number", bare_short_code(F.col("phone_number"))) \
        .select(*MESSAGE_COLUMNS)


def short_code_split_keys(messages: DataFrame) -> DataFrame:
    """Short codes stored under two keys, bare and ``+1``-prefixed, with row counts."""
    per_number = (messages.where(F.col("phone_number").isNotNull())
                  .groupBy("phone_number")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(is_outgoing()).alias("outgoing")))
    prefixed = (per_number.where(is_prefixed_short_code(F.col("phone_number")))
                .select(F.col("phone_number").alias("prefixed"),
                        bare_short_code(F.col("phone_number")).alias("bare"),
                        F.col("rows").alias("prefixed_rows"),
                        F.col("outgoing").alias("prefixed_outgoing")))
    bare = per_number.select(F.col("phone_number").alias("bare"),
                             F.col("rows").alias("bare_rows"),
                             F.col("outgoing").alias("bare_outgoing"))
    return (prefixed.join(bare, "bare", "left")
            .select("prefixed", "bare", "prefixed_rows",
                    F.coalesce(F.col("bare_rows"), F.lit(0)).alias("bare_rows"),
                    "prefixed_outgoing",
                    F.coalesce(F.col("bare_outgoing"), F.lit(0)).alias("bare_outgoing")))


def _apply_marks(messages: DataFrame, marked: Column, at: Column) -> DataFrame:
    """Set ``read_at = at`` and ``status = 'read'`` on unread rows where ``marked``."""
    hit = F.coalesce(marked, F.lit(False)) & F.col("read_at").isNull()
    return messages.withColumns({
        "read_at": F.when(hit, at).otherwise(F.col("read_at")),
        "status": F.when(hit, F.lit("read")).otherwise(F.col("status")),
    }).select(*MESSAGE_COLUMNS)


def mark_read(messages: DataFrame, phone: str | None, at) -> DataFrame:
    """Mark one conversation read at ``at``, in both directions."""
    target = bare_number(phone)
    if target is None:
        return messages.select(*MESSAGE_COLUMNS)
    return _apply_marks(messages, F.col("phone_number") == F.lit(target), ts_literal(at))


def mark_read_many(messages: DataFrame, mark_requests: DataFrame, at) -> DataFrame:
    """Apply a batch of mark-read requests at one time ``at``.

    Targets are the distinct normalised numbers; the log meets them in one
    left join (broadcast at runtime when the target list is small), in which a
    busy number's rows are spread over several tasks.
    """
    targets = (mark_requests.select(bare_short_code(F.col("phone")).alias("phone_number"))
               .where(F.col("phone_number").isNotNull()).distinct()
               .withColumn("_target", F.lit(True)))
    joined = join_spread(messages, targets, ["phone_number"], "received_at")
    return _apply_marks(joined, F.col("_target"), ts_literal(at))


def _owning_request(messages: DataFrame, mark_requests: DataFrame) -> DataFrame:
    """Unread rows of targeted numbers, each with the request that marks it.

    A row belongs to the earliest request of its number at or after its
    received time (any request for an undated row), ties to the smaller id.
    The lookup is an as-of join split by time bucket, so neither a busy
    number nor a number with many requests is processed in one task or paired
    row by row.
    """
    requests = (mark_requests
                .select(bare_short_code(F.col("phone")).alias("phone_number"),
                        "requested_at", "request_id")
                .where(F.col("phone_number").isNotNull()))
    owner = F.struct(F.col("requested_at").alias("at"), F.col("request_id").alias("id"))
    targets = requests.select("phone_number").distinct()
    unread = join_spread(messages.where(F.col("read_at").isNull()), targets, ["phone_number"],
                         "received_at", "left_semi")
    dated = next_at_or_after(unread.where(F.col("received_at").isNotNull()), requests,
                             ["phone_number"], "received_at", "requested_at", owner, "_owner")
    first = requests.groupBy("phone_number").agg(F.min(owner).alias("_owner"))
    undated = join_spread(unread.where(F.col("received_at").isNull()), first, ["phone_number"],
                          "message_id")
    return dated.unionByName(undated)


def _replayed_log(messages: DataFrame, mark_requests: DataFrame, owned: DataFrame) -> DataFrame:
    marked = _apply_marks(owned, F.col("_owner").isNotNull(), F.col("_owner.at"))
    untouched = messages.where(F.col("read_at").isNotNull()
                               | F.col("phone_number").isNull()).select(*MESSAGE_COLUMNS)
    # Unread rows whose number no request targets pass through unchanged.
    targets = (mark_requests.select(bare_short_code(F.col("phone")).alias("phone_number"))
               .where(F.col("phone_number").isNotNull()).distinct())
    others = messages.where(F.col("read_at").isNull() & F.col("phone_number").isNotNull())
    untargeted = (join_spread(others, targets, ["phone_number"], "received_at", "left_anti")
                  .select(*MESSAGE_COLUMNS))
    return marked.unionByName(untouched).unionByName(untargeted)


def mark_read_replay(messages: DataFrame, mark_requests: DataFrame) -> DataFrame:
    """Replay the mark-read log: each request marks, at its own time, the
    unread rows of its number received by then."""
    return _replayed_log(messages, mark_requests, _owning_request(messages, mark_requests))


def _acknowledge(mark_requests: DataFrame, owned: DataFrame, contacts: DataFrame) -> DataFrame:
    marked = (owned.where(F.col("_owner").isNotNull())
              .groupBy(F.col("_owner.id").alias("request_id"))
              .agg(F.count(F.lit(1)).alias("marked")))
    reqs = mark_requests.select("request_id", "phone",
                                bare_short_code(F.col("phone")).alias("target"))
    named = with_contact_name(reqs, contacts, phone_col="phone", null_label="?", by="request_id")
    return (named.join(marked, "request_id", "left")
            .select("request_id", "target",
                    F.coalesce(F.col("marked"), F.lit(0)).cast("long").alias("marked"),
                    "contact_name",
                    F.concat(F.lit("Marked conversation with "), F.col("contact_name"),
                             F.lit(" as read.")).alias("reply")))


def replay_with_acknowledgements(messages: DataFrame, mark_requests: DataFrame,
                                 contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The replayed log and one acknowledgement per request, from one as-of pass.

    The rows each request marks are computed once and checkpointed (they are
    the unread rows of targeted numbers only), then used for both outputs.
    """
    checkpoint_root(messages.sparkSession)
    owned = _owning_request(messages, mark_requests).checkpoint(eager=True)
    return (_replayed_log(messages, mark_requests, owned),
            _acknowledge(mark_requests, owned, contacts))


def mark_read_acknowledgements(mark_requests: DataFrame, messages: DataFrame,
                               contacts: DataFrame) -> DataFrame:
    """One acknowledgement per request, with how many rows it marked.

    ``contact_name`` is looked up on the number as typed (not the target);
    ``?`` for a null number.
    """
    return _acknowledge(mark_requests, _owning_request(messages, mark_requests), contacts)
