"""Conversation threads and their text transcripts.

A thread is the last N messages of one number, read or not, shown oldest
first. Counts per number and hour tell which hours hold them, so only those
hours are sorted, each on its own, whatever N and however busy the number.
Transcripts join a thread's lines in order with ``array_join`` over at most N
collected lines per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxlens.functions.text import arrow, minute_stamp, text_or_placeholder, unread_mark
from inboxlens.operators.common import check_limit, join_spread, newest_first, stored
from inboxlens.operators.inbox import with_contact_name
from inboxlens.operators.sequence import DEFAULT_BUCKET_SECONDS, time_bucket, last_at_or_before

DEFAULT_THREAD_LIMIT = 50

THREAD_COLUMNS = ["direction", "message", "received_at", "read_at"]


def thread(messages: DataFrame, phone: str | None, limit: int = DEFAULT_THREAD_LIMIT) -> DataFrame:
    """The last ``limit`` messages of the number ``phone`` (matched exactly), oldest first.

    Undated rows rank as newest, so they come last. A null or unknown number
    gives no rows. The number filter reaches the Parquet scan.
    """
    n = check_limit(limit)
    rows = messages.where(F.col("phone_number") == F.lit(phone).cast("string"))
    newest = rows.orderBy(*newest_first()).limit(n)
    # Reverse of the newest-first order over at most ``limit`` rows.
    position = F.row_number().over(Window.orderBy(*_oldest_first())).cast("long")
    return newest.select(position.alias("position"), *THREAD_COLUMNS)


def ranked_threads(messages: DataFrame, limit: int | Column,
                   order: list[Column] | None = None) -> DataFrame:
    """Every non-null number's newest ``limit`` rows with ``_rank`` (1 = newest) and their count ``_size``.

    ``limit`` may be a column that holds the same value in all rows of a number. ``order`` replaces
    the order of rows; it must begin with the time, newest first, undated rows before all others.
    """
    most = limit if isinstance(limit, Column) else F.lit(check_limit(limit))
    # Undated rows are the newest and form a bucket of their own.
    bucket = F.coalesce(time_bucket(F.col("received_at"), DEFAULT_BUCKET_SECONDS), F.lit(_UNDATED))
    rows = messages.where(F.col("phone_number").isNotNull()).withColumn("_bkt", bucket)
    number = Window.partitionBy("phone_number")
    newer = F.sum("_n").over(number.orderBy(F.col("_bkt").desc()).rowsBetween(Window.unboundedPreceding, -1))
    buckets = (rows.groupBy("phone_number", "_bkt")
               .agg(F.count(F.lit(1)).alias("_n"), F.max(most).alias("_end"))
               .select("phone_number", "_bkt", F.coalesce(newer, F.lit(0)).alias("_newer"),
                       F.least(F.sum("_n").over(number), F.col("_end")).alias("_size"))
               .where(F.col("_newer") < F.col("_size")))
    w = Window.partitionBy("phone_number", "_bkt").orderBy(*(order or newest_first()))
    return (rows.join(buckets, ["phone_number", "_bkt"])
            .withColumn("_place", F.row_number().over(w))
            .where(F.col("_place") <= most)
            .withColumn("_rank", F.col("_newer") + F.col("_place"))
            .where(F.col("_rank") <= F.col("_size"))
            .drop("_bkt", "_newer", "_place"))


def threads(messages: DataFrame, limit: int = DEFAULT_THREAD_LIMIT) -> DataFrame:
    """The last ``limit`` messages of every number, each numbered oldest first."""
    return (ranked_threads(messages, limit)
            .withColumn("position", (F.col("_size") - F.col("_rank") + 1).cast("long"))
            .select("phone_number", "position", *THREAD_COLUMNS))


def transcript_line(direction: Column, received_at: Column, unread: Column,
                    message: Column) -> Column:
    """``A [MM-dd HH:mm]M TEXT`` for one message."""
    return F.concat(arrow(direction), F.lit(" ["), minute_stamp(received_at), F.lit("]"),
                    unread_mark(unread), F.lit(" "), text_or_placeholder(message))


def render_transcript(name: Column, lines: Column, begins: Column | bool = True, ends: Column | bool = True) -> Column:
    """Heading, one line per message, footer; or the empty-thread line.

    Of a part of a transcript, only the one that ``begins`` it has the heading, and the one that ``ends`` it the footer.
    """
    heading = F.when(F.lit(begins), F.concat(F.lit("# Thread with "), name, F.lit("\n\n"))).otherwise("")
    return (F.when(F.size(lines) > 0, F.concat(heading, F.array_join(lines, "\n"),
                                               F.when(F.lit(ends), "\n\n* = unread").otherwise("")))
            .otherwise(F.concat(F.lit("No messages with "), name)))


def _collect_lines(rows: DataFrame, group: list[str], order_col: str) -> DataFrame:
    """Per group: the ``_line`` values ordered by ascending ``order_col``."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order_col), F.col("_line"))))
    return (rows.groupBy(*group)
            .agg(ordered.alias("_lines"))
            .withColumn("_lines", F.transform("_lines", lambda x: x["_line"])))


def _render_requests(asked: DataFrame, contacts: DataFrame, by: str) -> DataFrame:
    """Add the transcript of every row's ``_lines`` under the name of its ``phone``."""
    named = with_contact_name(asked, contacts, phone_col="phone", out="_name", null_label="?", by=by)
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return (named.withColumn("_lines", F.coalesce(F.col("_lines"), empty))
            .withColumn("shown", F.size("_lines").cast("long"))
            .withColumn("transcript", render_transcript(F.col("_name"), F.col("_lines"))))


def _number_lines(kept: DataFrame) -> DataFrame:
    """Per number: the transcript lines of its ranked rows, oldest first."""
    lines = kept.withColumn("_line", transcript_line(
        F.col("direction"), F.col("received_at"), F.col("read_at").isNull(), F.col("message")))
    # Oldest first: the highest newest-first rank first.
    return _collect_lines(lines.withColumn("_order", -F.col("_rank")), ["phone_number"], "_order")


def thread_transcripts(messages: DataFrame, contacts: DataFrame,
                       limit: int = DEFAULT_THREAD_LIMIT) -> DataFrame:
    """The transcript of every non-null number's last ``limit`` messages."""
    numbers = (messages.where(F.col("phone_number").isNotNull())
               .select(F.col("phone_number")).distinct()
               .withColumn("phone", F.col("phone_number")))
    asked = numbers.join(_number_lines(ranked_threads(messages, limit)), "phone_number", "left")
    return _render_requests(asked, contacts, "phone_number").select("phone_number", "transcript")


def usable_limit(max_rows: Column, default: int = DEFAULT_THREAD_LIMIT) -> Column:
    """True when the requested row limit (null means the default) is a whole number >= 0."""
    lim = F.coalesce(max_rows, F.lit(float(default)))
    return (lim >= 0) & (lim < float("inf")) & (lim == F.rint(lim))


def _requests_with_limits(requests: DataFrame) -> DataFrame:
    lim = F.coalesce(F.col("max_rows"), F.lit(float(DEFAULT_THREAD_LIMIT)))
    ok = usable_limit(F.col("max_rows"))
    return (requests.withColumn("status", F.when(ok, "ok").otherwise("rejected"))
            .withColumn("_limit", F.when(ok, F.least(lim, F.lit(9.0e18)).cast("long"))))


def _fetch_blocks(spans: DataFrame, ranked: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows of ``ranked`` whose ``_rank`` lies in each span's ``[lo, hi]``.

    Spans and rows meet on (number, rank block), so a request touches only
    the blocks covering its range instead of its whole conversation.
    """
    spans = (spans.where(F.col(hi) >= F.col(lo))
             .withColumn("_blk", F.explode(F.sequence(
                 F.floor((F.col(lo) - 1) / _BLOCK).cast("long"),
                 F.floor((F.col(hi) - 1) / _BLOCK).cast("long")))))
    blocks = (ranked.withColumn("_blk", F.floor((F.col("_rank") - 1) / _BLOCK).cast("long"))
              .select("phone_number", "_blk", F.col("_rank").alias("_row_rank"),
                      *THREAD_COLUMNS))
    return (spans.join(blocks, ["phone_number", "_blk"])
            .where((F.col("_row_rank") >= F.col(lo)) & (F.col("_row_rank") <= F.col(hi)))
            .drop("_blk"))


def requested_lines(thread_requests: DataFrame, messages: DataFrame,
                    contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All that the answers to thread-view requests consist of, in small rows.

    The first frame holds every request with its ``status``, its limit and the name to show; the
    second the lines of the requested numbers, each once, up to the largest limit asked for.
    ``render_answers`` makes the transcripts from both.
    """
    reqs = _requests_with_limits(thread_requests).withColumn("phone_number", F.col("phone"))
    most = reqs.groupBy("phone_number").agg(F.max("_limit").alias("_most"))
    rows = join_spread(messages, most.where(F.col("_most") > 0), ["phone_number"], "received_at", "inner")
    line = transcript_line(F.col("direction"), F.col("received_at"), F.col("read_at").isNull(), F.col("message"))
    lines = ranked_threads(rows, F.col("_most")).select("phone_number", F.col("_rank").alias("rank"), line.alias("line"))
    named = with_contact_name(reqs, contacts, phone_col="phone", out="name", null_label="?", by="request_id")
    return named.select("request_id", "phone_number", "status", F.col("_limit").alias("most"), "name"), lines


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per request from the parts of its transcript, which follow each other."""
    done, size, row, parts = [], 0, None, []

    def close() -> None:
        if row:
            done.append({**row, "transcript": None if parts == [None] else "\n".join(parts)})

    for batch in batches:
        for part in (piece for k in range(0, batch.num_rows, 64) for piece in batch.slice(k, 64).to_pylist()):
            text = part.pop("text")
            if part != row:
                close()
                if size > _SENT_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(done, _ANSWERS)
                    done, size = [], 0
                row, parts = part, []
            parts.append(text)
            size += len(text or "")
    close()
    yield pa.RecordBatch.from_pylist(done, _ANSWERS)


def render_answers(requests: DataFrame, lines: DataFrame, thread: list[str]) -> DataFrame:
    """The answer to every request from what ``requested_lines`` found; ``thread`` names the columns they share.

    Both frames are read several times, so they should be stored. A transcript can be as long as
    its conversation, so it travels in parts and is joined last, in as many tasks as all lines need.
    """
    sizes = lines.groupBy(*thread).agg(F.max("rank").alias("_size"))
    shown = F.when(F.col("status") == "ok", F.least(F.col("most"), F.coalesce(F.col("_size"), F.lit(0))))
    asked = stored(join_spread(requests, sizes, thread, "request_id")
                   .withColumns({"shown": shown, "row": F.monotonically_increasing_id()}))
    total = asked.agg(F.sum("shown")).first()[0] or 0
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // _TASK_LINES)

    blocks = (lines.groupBy(*thread, F.floor((F.col("rank") - 1) / _BLOCK).alias("_blk"))
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("rank")).alias("place"), "line"))).alias("_lines")))
    oldest = F.floor((F.col("shown") - 1) / _BLOCK)
    newest = F.least(F.col("shown") - F.col("_blk") * _BLOCK, F.lit(_BLOCK)).cast("int")
    held = F.when(F.col("shown") > 0, F.slice("_lines.line", -newest, newest)).otherwise(F.array().cast("array<string>"))
    text = render_transcript(F.col("name"), held, F.col("_blk") == oldest, F.col("_blk") == 0)
    parts = (asked.withColumn("_blk", F.explode_outer(F.when(F.col("shown") > 0, F.sequence(F.lit(0).cast("long"), oldest))))
             .join(blocks, [*thread, "_blk"], "left")
             .select("row", "request_id", "status", "shown", "_blk", F.when(F.col("status") == "ok", text).alias("text")))
    return (parts.repartition(tasks, "row").sortWithinPartitions("row", F.col("_blk").desc()).drop("_blk")
            .mapInArrow(_join_parts, "row long, request_id long, status string, shown long, transcript string")
            .drop("row"))


def answer_thread_requests(thread_requests: DataFrame, messages: DataFrame,
                           contacts: DataFrame) -> DataFrame:
    """Answer every logged thread-view request with its transcript.

    A request's limit is ``max_rows`` (50 when null); negative or fractional
    limits are rejected and keep a row with null ``shown`` and ``transcript``.
    The number is used exactly as typed; undated rows rank newest.
    """
    found = requested_lines(thread_requests, messages, contacts)
    return render_answers(*(stored(rows) for rows in found), ["phone_number"])


def thread_transcript(messages: DataFrame, contacts: DataFrame, phone: str | None,
                      limit: int = DEFAULT_THREAD_LIMIT) -> DataFrame:
    """One transcript: ``phone``'s last ``limit`` messages under its contact name.

    The thread is the number-filtered top-k of ``thread``; its at most
    ``limit`` lines are joined in order into one row.
    """
    spark = messages.sparkSession
    rows = thread(messages, phone, limit).withColumn(
        "_line", transcript_line(F.col("direction"), F.col("received_at"),
                                 F.col("read_at").isNull(), F.col("message")))
    lines = _collect_lines(rows.withColumn("request_id", F.lit(0).cast("long")),
                           ["request_id"], "position")
    request = spark.createDataFrame([(0, phone)], "request_id long, phone string")
    return _render_requests(request.join(lines, "request_id", "left"), contacts, "request_id").select("transcript")


# Rows are ranked oldest first within a number by this order (the exact
# reverse of the newest-first order), then fetched in blocks of this size.
_BLOCK = 256

# A task joins transcripts of about so many lines, and hands them on once they have so many characters.
_TASK_LINES = 250_000
_SENT_CHARACTERS = 4_000_000
_ANSWERS = pa.schema([("row", pa.int64()), ("request_id", pa.int64()), ("status", pa.string()), ("shown", pa.int64()),
                      ("transcript", pa.string())])

# The time bucket of undated rows, later than any other.
_UNDATED = 1 << 62


def _oldest_first() -> list[Column]:
    return [F.col("received_at").asc_nulls_last(), F.col("message_id").asc_nulls_first(),
            F.col("direction").desc_nulls_last(), F.col("message").desc_nulls_last(),
            F.col("read_at").desc_nulls_last()]


def dated_ranks(rows: DataFrame) -> DataFrame:
    """Add ``_rank``: a dated row's position, oldest first, within its number.

    Computed as (rows in earlier time buckets) + (position inside its bucket),
    so no number's rows are sorted in one task.
    """
    dated = (rows.where(F.col("received_at").isNotNull())
             .withColumn("_bkt", time_bucket(F.col("received_at"), DEFAULT_BUCKET_SECONDS)))
    counts = dated.groupBy("phone_number", "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    prefix = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(
            Window.partitionBy("phone_number").orderBy("_bkt")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    local = dated.withColumn("_local", F.row_number().over(
        Window.partitionBy("phone_number", "_bkt").orderBy(*_oldest_first())))
    return (local.join(prefix, ["phone_number", "_bkt"])
            .withColumn("_rank", F.col("_before") + F.col("_local"))
            .drop("_before", "_local", "_bkt"))


def thread_requests_as_of(thread_requests: DataFrame, messages: DataFrame,
                          contacts: DataFrame) -> DataFrame:
    """Answer each thread request with the thread as it stood at request time.

    Rows are those of the exact number received at or before the request
    (undated rows left out); a line is unread when it had no read mark by
    then. Each request finds how many rows it can see with an as-of lookup,
    then fetches just its newest ``limit`` of them by rank blocks, so no
    request is paired with a whole conversation.
    """
    reqs = _requests_with_limits(thread_requests)
    ok = reqs.where(F.col("status") == "ok").select("request_id", "phone", "requested_at",
                                                    "_limit")
    wanted = ok.where(F.col("phone").isNotNull()).select("phone").distinct()
    rows = messages.join(wanted, messages["phone_number"] == wanted["phone"], "left_semi")
    ranked = dated_ranks(rows)

    seen = last_at_or_before(
        ok.withColumnRenamed("phone", "phone_number"), ranked, ["phone_number"],
        "requested_at", "received_at", F.col("_rank"), "_seen")
    seen = (seen.withColumn("_seen", F.coalesce(F.col("_seen"), F.lit(0)))
            .withColumn("_lo", F.greatest(F.col("_seen") - F.col("_limit") + 1, F.lit(1))))
    picked = (_fetch_blocks(seen.where(F.col("_limit") > 0), ranked, "_lo", "_seen")
              .withColumn("_line", transcript_line(
                  F.col("direction"), F.col("received_at"),
                  F.col("read_at").isNull() | (F.col("read_at") > F.col("requested_at")),
                  F.col("message"))))
    lines = _collect_lines(picked, ["request_id"], "_row_rank")
    rendered = _render_requests(ok.join(lines, "request_id", "left"), contacts, "request_id")
    return (reqs.select("request_id", "status")
            .join(rendered.select("request_id", "shown", "transcript"), "request_id", "left")
            .select("request_id", "status", "shown", "transcript"))
