"""Turn logged conversations into chat texts, without the snapshots that longer ones contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.common import saved

# Turns whose running sums and texts one task handles together.
SPAN = 1024
SUMS = ["n_turns", "sum1", "sum2", "sum3", "sum4"]
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _hashes(*columns: Column) -> list[Column]:
    """A 128-bit hash as four numbers that can be summed without overflow."""
    both = [F.xxhash64(F.lit(seed), *columns) for seed in (1, 2)]
    return [part for h in both for part in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For every turn (conv_id, turn, span, hash1-4), the count and sums of hashes up to it.

    Sums are made per span of turns first, so that a very long conversation is no single
    task's work. ``all_turns`` is the number of turns in the conversation.
    """
    names = dict(zip(SUMS, ["1", "hash1", "hash2", "hash3", "hash4"]))
    spans = turns.groupBy("conv_id", "span").agg(*(F.sum(F.expr(e).cast("long")).alias(n) for n, e in names.items()))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "conv_id", "span", F.sum("n_turns").over(Window.partitionBy("conv_id")).alias("all_turns"),
        *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in SUMS))
    own = Window.partitionBy("conv_id", "span").orderBy("turn")  # turns with one number count together
    running = turns.select("conv_id", "span", *(F.sum(F.expr(e).cast("long")).over(own).alias(n)
                                                for n, e in names.items()))
    return running.join(spans, ["conv_id", "span"]).select(
        "conv_id", "all_turns", *((F.col(n) + F.col(f"{n}_before")).alias(n) for n in SUMS))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """The ids of conversations that are not the beginning of a longer one.

    Two conversations begin alike if the numbers, roles and texts of their turns are the same
    up to some turn; running sums of 128-bit hashes stand for them. Of equal conversations,
    the one with the smallest id stays. Repeated rows count once.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", number.alias("turn"), F.floor(number / SPAN).alias("span"),
        *(h.alias(f"hash{k + 1}") for k, h in enumerate(_hashes(number, F.struct("role", "text"))))).distinct()
    prefixes = saved(turn_prefixes(saved(turns, "turns")), "prefixes")
    inner = prefixes.where("n_turns < all_turns").select(SUMS).distinct()
    whole = prefixes.where("n_turns = all_turns").groupBy(SUMS).agg(
        F.min("conv_id").alias("conv_id"))
    return whole.join(inner, SUMS, "left_anti").select("conv_id")


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Render every conversation that no longer one begins with.

    Takes (conv_id, turn, role, text); other columns are ignored. Returns (conv_id, n_turns,
    text), one row for a conversation. Turns are ordered by number, those without one first,
    and ties by role and text. A null role is ``unknown``, a null text empty. Rows
    without ``conv_id`` are left out. Marks of the template inside texts are broken up, so that
    no text can pose as another turn.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    kept = conversations.select("conv_id", "turn", "role", "text").join(maximal_conversations(conversations), "conv_id")
    said = F.struct(number.alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    turns = F.array_sort(F.collect_set("said"))
    lines = F.transform("turns", lambda t: F.concat(
        F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE + "\n")))
    return (kept.select("conv_id", F.floor(number / SPAN).alias("part"), said.alias("said"))
            .groupBy("conv_id", "part").agg(turns.alias("turns"))
            .select("conv_id", F.size("turns").alias("n_turns"),
                    F.struct("part", F.array_join(lines, "").alias("text")).alias("said"))
            .groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.array_join(
                F.array_sort(F.collect_list("said"))["text"], "").alias("text")))
