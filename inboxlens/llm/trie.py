"""The tree of shared beginnings in logged conversations, found by bitmaps over turns."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.common import saved

# A task builds its part of the tree from so many conversations, or turns, at a time.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 100_000
ROOT = bytes(16)


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shared_beginnings(conversations: list[tuple[int, list[bytes], list[int]]]) -> list[tuple]:
    """The tree of a few conversations, given as (id, digest of each turn, bytes of each text).

    Every turn at every position has a bitmap of the conversations that have it there. Depth
    first, the bitmap of a node is met with those of the next turns of its members; each
    intersection is a child. Returns a tuple per node, parents first: place of the parent, key (the same for the
    same turns anywhere), depth, members, smallest member, bytes of the last text, whether it
    has children, and the ids of members that end there.
    """
    conversations = sorted(conversations)
    having, ending = defaultdict(int), defaultdict(int)
    for at, (_, digests, _) in enumerate(conversations):
        ending[len(digests)] |= 1 << at
        for depth, digest in enumerate(digests):
            having[depth, digest] |= 1 << at
    nodes = []
    open_nodes = [((1 << len(conversations)) - 1, -1, ROOT, 0, 0)] if conversations else []
    while open_nodes:
        members, parent, key, depth, size = open_nodes.pop()
        ends = members & ending[depth]
        first = (members & -members).bit_length() - 1
        place = len(nodes)
        nodes.append((parent, key, depth, members.bit_count(), conversations[first][0], size, members != ends,
                      [conversations[at][0] for at in _members(ends)]))
        rest = members ^ ends
        while rest:
            _, digests, sizes = conversations[(rest & -rest).bit_length() - 1]
            child = members & having[depth, digests[depth]]
            rest &= ~child
            open_nodes.append((child, place, hashlib.blake2b(key + digests[depth], digest_size=16).digest(),
                               depth + 1, sizes[depth]))
    return nodes


NODES = {"parent": "long", "key": "binary", "depth": "long", "n_convs": "long", "conv_id": "long", "size": "long",
         "inner": "boolean", "ends": "array<long>"}


def _shards(sequences: DataFrame) -> DataFrame:
    """The nodes of the trees that tasks find in their conversations, with their shard and place in it."""
    schema = pa.schema([("shard", pa.int64()), ("place", pa.int64()), ("parent", pa.int64()), ("key", pa.binary()),
                        ("depth", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("size", pa.int64()),
                        ("inner", pa.bool_()), ("ends", pa.list_(pa.int64()))])

    def tree(shard: int, conversations: list) -> pa.RecordBatch:
        nodes = shared_beginnings(conversations)
        columns = [[shard] * len(nodes), range(len(nodes)), *zip(*nodes)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, turns = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in (row for at in range(0, batch.num_rows, 256) for row in batch.slice(at, 256).to_pylist()):
                if waiting and (turns + len(row["digests"]) > SHARD_TURNS or len(waiting) == SHARD_CONVERSATIONS):
                    yield tree(shard, waiting)
                    shard, waiting, turns = shard + 1, [], 0
                waiting.append((row["conv_id"], row["digests"], row["sizes"]))
                turns += len(row["digests"])
        if waiting:
            yield tree(shard, waiting)

    return sequences.mapInArrow(run, "shard long, place long, " + ", ".join(f"{n} {t}" for n, t in NODES.items()))


def _below(rows: pa.Table) -> pa.Table:
    """Sums over the subtree of every node of a shard; a node counts in one of the shards that have it."""
    rows = rows.sort_by("place")
    parents, owned, inner, times, size, convs = (
        rows.column(name).to_pylist() for name in ("parent", "owned", "inner", "n_convs", "size", "conv_id"))
    leaves = [int(own and not more) for own, more in zip(owned, inner)]
    tokens = [(n - 1) * length if own else 0 for own, n, length in zip(owned, times, size)]
    children = [0] * len(parents)
    for at in range(len(parents) - 1, 0, -1):
        up = parents[at]
        leaves[up] += leaves[at]
        tokens[up] += tokens[at]
        children[up] += owned[at]
    made = {"parent_conv_id": [None if up < 0 else convs[up] for up in parents], "n_children": children,
            "n_leaves": leaves, "saved_tokens": tokens}
    return pa.table({"key": rows.column("key"), **{name: pa.array(values, pa.int64()) for name, values in made.items()}})


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's ids (key, conv_id) in ascending order, joined by commas.

    That hash has to read ids one after another, so a task streams all of a node; it holds none of them.
    """
    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, text = None, None
        for batch in batches:
            done = []
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == own:
                    text.update(b",%d" % conv_id)
                else:
                    if text:
                        done.append((own, text.hexdigest()))
                    own, text = key, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in done], schema.types[k]) for k in (0, 1)],
                                             schema=schema)
        if text:
            yield pa.RecordBatch.from_arrays([pa.array([own], pa.binary()), pa.array([text.hexdigest()])], schema=schema)

    return (ends.repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(run, "key binary, ends_sha256 string"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every different beginning of the conversations: which share it, and what sharing saves.

    ``turns`` has (conv_id, turn, role, text), other columns are ignored; ids are whole numbers.
    ``conversations`` (conv_id) may name more, without turns. Turns are ordered by number, those
    without one first, ties by role and text; repeated rows are repeated turns. Null roles and
    texts are empty. Rows without ``conv_id`` are left out, and no conversations make no tree.

    Returns, per node, ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved_tokens``
    (over its subtree, each node's bytes of text times its members but one) and ``ends_sha256``
    (of the members that end there). Tasks build trees of the conversations they have, those
    that begin alike side by side; equal nodes are then merged. A task keeps about 100 bytes for
    every turn of a conversation, never its texts.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).where("conv_id IS NOT NULL")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    said = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    rows = rows.select("conv_id", F.struct(F.row_number().over(order).alias("at"), F.unhex(F.md5(said.cast("binary"))).alias("digest"),
                                           F.octet_length("text").cast("long").alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
                                .where("conv_id IS NOT NULL").distinct(), allowMissingColumns=True)
    sequences = (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
                 .select("conv_id", F.col("said.digest").alias("digests"), F.col("said.size").alias("sizes"))
                 .repartitionByRange(F.slice("digests", 1, 3), "conv_id")
                 .sortWithinPartitions(F.slice("digests", 1, 3), "conv_id"))
    shards = saved(_shards(sequences), "trees")
    nodes = saved(shards.groupBy("key").agg(
        F.min("depth").alias("depth"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.max("inner").alias("inner"), F.min("shard").alias("owner")), "nodes")
    known = shards.select("shard", "place", "parent", "key", "size").join(nodes, "key").withColumn(
        "owned", F.col("shard") == F.col("owner"))
    below = known.groupBy("shard").applyInArrow(
        _below, "key binary, parent_conv_id long, n_children long, n_leaves long, saved_tokens long")
    below = below.groupBy("key").agg(
        F.min("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")))
    ends = _hashed_ends(shards.select("key", F.explode("ends").alias("conv_id")))
    return nodes.join(below, "key").join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
