"""Pack token sequences into as few fixed-size training sequences as possible."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.common import map_slices, saved
from inboxlens.llm.tokens import word_encoder

# Pieces that one task packs. More pieces fill sequences better, fewer spread the work.
TASK_PIECES = 200_000


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole texts and cut those that exceed one sequence.

    Returns (id, piece, start, length, ids) per piece: its number in the document, the
    document's ids before it, and its ids as little-endian unsigned 32-bit numbers. Every
    document ends with ``end_id``; a null or empty one has nothing else. Of a long document,
    the first piece is the short one. Repeated rows give repeated pieces.
    """
    end = end_id.to_bytes(4, "little")

    def start():
        encoder = word_encoder(tokenizer_file)

        def cut(keys: list, texts: list[str | None]) -> dict[str, list]:
            made = {name: [] for name in ("key", "piece", "start", "length", "ids")}
            for key, text in zip(keys, texts):
                ids = encoder.encode(text) + end
                length = len(ids) // 4
                edges = [0, *range((length - 1) % capacity + 1, length + 1, capacity)]
                for piece, (at, to) in enumerate(zip(edges, edges[1:])):
                    for name, value in zip(made, (key, piece, at, to - at, ids[4 * at:4 * to])):
                        made[name].append(value)
            return made
        return cut

    kind = docs.schema[id_column].dataType.typeName()
    return map_slices(docs, [id_column, text_column],
                      {"key": kind, "piece": "integer", "start": "long", "length": "long", "ids": "binary"},
                      start).withColumnRenamed("key", id_column)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of each length, and the room left per bin."""
    bins, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, room_left = 0, []  # a bit per room size that some bin has
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            own, room = len(room_left), capacity
            room_left.append(capacity)
        bins[at], offsets[at], left = own, capacity - room, room - length
        room_left[own] = left
        with_room[left].append(own)
        rooms |= 1 << left
    return bins, offsets, np.array(room_left, "i8")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing needs, from dual feasible functions.

    Such a function changes lengths so that what fits in one bin still does; the changed
    total over the capacity is then a bound. Two families are tried: one lifts lengths
    above ``capacity - small`` to full bins and drops those below ``small``, the other
    rounds to multiples of ``capacity / k``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    for small in range(1, capacity // 2 + 1):
        large = number[-1] - number[capacity - small]
        middle = total[capacity - small] - total[small - 1]
        best = max(best, int(large) - (-int(middle) // capacity))
    for k in range(1, 100):
        scaled = (k + 1) * sizes
        changed = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ changed) // (k * capacity)))
    return best


def _pack_tasks(pieces: DataFrame, capacity: int, tasks: int, turn: int) -> DataFrame:
    """Pack in each of ``tasks`` even parts; ``open`` marks what a part with a gap gives away."""
    def run(batches):
        frames = [batch.to_pandas() for batch in batches]
        rows = pd.concat(frames, ignore_index=True) if frames else None
        if rows is None or rows.empty:
            return
        lengths = rows["length"].to_numpy()
        bins, offsets, left = best_fit(lengths, capacity)
        spare = len(left) - fewest_bins(lengths, capacity)
        # The emptiest bins go, with room for as many bins as may be spared.
        emptiest = np.argsort(-left, kind="stable")
        gone = np.zeros(len(left), bool)
        if spare:
            gone[emptiest[:np.searchsorted(np.cumsum(left[emptiest]), (spare + 1) * capacity) + 1]] = True
        first = (turn << 52) + (TaskContext.get().partitionId() << 28)
        rows["sequence_id"], rows["offset"], rows["open"] = bins + first, offsets, gone[bins]
        yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "open")]
    pieces = pieces.select(names)
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long").add("open", "boolean")
    return saved(pieces.repartition(tasks).mapInArrow(run, schema), "packed")


def pack(pieces: DataFrame, capacity: int = 2048, task_pieces: int = TASK_PIECES) -> DataFrame:
    """Place pieces of 1 to ``capacity`` tokens (column ``length``) in as few sequences as possible.

    Even random parts of the pieces are packed by best-fit decreasing. A lower bound certifies
    the parts that need no fewer sequences. The others give the pieces of their emptiest
    sequences into one pool, which is packed again in fewer parts, as long as that saves
    sequences. Returns the columns of ``pieces`` with ``sequence_id`` and ``offset``, replacing
    columns of these names and of the name ``open``. Pass narrow rows: they are shuffled.
    """
    pieces = saved(pieces, "pieces")
    count = pieces.count()
    tasks = max(1, -(-count // task_pieces))
    packed, turn = _pack_tasks(pieces, capacity, tasks, 0), 0
    while tasks > 1:
        pool = packed.where("open")
        count, before = pool.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        tasks, turn = min(tasks - 1, -(-count // task_pieces)), turn + 1
        if not count:
            break
        again = _pack_tasks(pool, capacity, tasks, turn)
        if again.select("sequence_id").distinct().count() >= before:
            break
        packed = packed.where("NOT open").unionByName(again)
    return packed.drop("open")


def sequences(pieces: DataFrame, placed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The ids of every sequence: join placed pieces with their ids (both from this module).

    Documents that repeat, as after a mix of sources, have the same pieces, each placed on its own.
    """
    keys = [id_column, "piece"]
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda made, part: F.concat(made, part["ids"]))
    return (placed.select(*keys, "sequence_id", "offset").join(pieces.select(*keys, "ids").dropDuplicates(keys), keys)
            .groupBy("sequence_id").agg(ids.alias("ids")))
