"""An adaptive range coder for token ids that works on many lanes of a block at once.

A block's ids are cut into equal lanes that are coded side by side, one id of each per
step, so that numpy works on whole columns. All lanes share one model, which learns from
every step. It gives each id a share from the counts so far (order 0), and adds the ids that
followed the last id (order 1) and the last two (order 2) before, weighted by how often
such predictions were right. Every block starts anew and carries a checksum.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 8192  # at most
LANE_IDS = 64  # at least, where there are several lanes
CONTEXTS = 20  # bits of the hashed last two ids
TRUST = 16  # levels of trust in a prediction
HEAD = struct.Struct("<IIIII")  # ids, lanes, largest id, bytes that follow, their checksum
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)


class Prediction:
    """For each context, the id expected next and the trust in it."""

    def __init__(self, contexts: int):
        self.ids, self.trust = np.zeros(contexts, "i4"), np.zeros(contexts, "i1")
        self.right, self.wrong = np.ones(TRUST, "i8"), np.full(TRUST, 2, "i8")

    def look(self, context: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
        """The expected ids and their weights, where order 0 weighs 2 ** ``scale``."""
        self.level = self.trust[context]
        odds = np.minimum((self.right << scale) // self.wrong, 1 << (scale + 5))
        self.expected = self.ids[context]
        return self.expected, odds[self.level]

    def learn(self, context: np.ndarray, ids: np.ndarray) -> None:
        """Trust grows with a right prediction and halves with a wrong one; at 0 the id is replaced."""
        right = self.expected == ids
        seen = np.bincount(self.level, minlength=TRUST)
        hits = np.bincount(self.level[right], minlength=TRUST)
        self.right += hits
        self.wrong += seen - hits
        self.ids[context] = np.where(right | (self.level > 1), self.expected, ids)
        self.trust[context] = np.where(right, np.minimum(self.level + 1, TRUST - 1), self.level >> 1)


class Model:
    """The shares of a step: order 0 in [0, 2 ** scale), then order 1, then order 2."""

    def __init__(self, lanes: int, largest: int):
        self.scale = max(20, largest.bit_length() + 3)
        self.counts = np.zeros(largest + 1, "i8")
        self.one, self.two = Prediction(largest + 1), Prediction(1 << CONTEXTS)
        self.last, self.before = np.zeros(lanes, "i8"), np.zeros(lanes, "i8")
        self.steps, self.fresh = 0, []
        self.share()

    def share(self) -> None:
        """Deal the slots of order 0 out by the counts so far, at least one to every id."""
        for ids in self.fresh:
            self.counts += np.bincount(ids, minlength=len(self.counts))
        self.fresh = []
        spare = (1 << self.scale) - len(self.counts)
        shares = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        shares[shares.argmax()] += (1 << self.scale) - int(shares.sum())
        self.ends = np.cumsum(shares)
        self.shares, self.starts = shares, self.ends - shares
        self.slots = np.repeat(np.arange(len(shares), dtype="i4"), shares)

    def look(self) -> None:
        self.context = (self.before * 0x9E3779B1 + self.last * 0x85EBCA6B >> 9) & (1 << CONTEXTS) - 1
        self.id1, self.weight1 = self.one.look(self.last, self.scale)
        self.id2, self.weight2 = self.two.look(self.context, self.scale)
        self.start2 = self.weight1 + (1 << self.scale)
        self.total = self.start2 + self.weight2

    def place(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and share of each lane's id."""
        first, second = self.id1 == ids, self.id2 == ids
        start = np.where(second, self.start2, np.where(first, 1 << self.scale, self.starts[ids]))
        return start, np.where(second, self.weight2, np.where(first, self.weight1, self.shares[ids]))

    def find(self, slots: np.ndarray) -> np.ndarray:
        """The id at a slot of each lane."""
        counted = self.slots[np.minimum(slots, (1 << self.scale) - 1)]
        return np.where(slots >= self.start2, self.id2, np.where(slots >> self.scale, self.id1, counted))

    def learn(self, ids: np.ndarray) -> None:
        self.one.learn(self.last, ids)
        self.two.learn(self.context, ids)
        self.before, self.last = self.last, ids
        self.fresh.append(ids)
        self.steps += 1
        if self.steps & self.steps - 1 == 0 or self.steps % 64 == 0:
            self.share()


def _moved(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Lanes whose next word is settled; ranges that are too small to wait for it are cut."""
    settled = (low ^ low + size) >> WORD == 0
    small = size <= LOW_WORD
    if (cut := np.flatnonzero(small & ~settled)).size:
        size[cut] = -low[cut] & LOW_WORD
    return np.flatnonzero(small | settled)


def encode_block(ids: np.ndarray) -> bytes:
    """Code a non-empty array of ids below 2 ** 23 with its header."""
    lanes = min(LANES, -(-len(ids) // LANE_IDS))
    steps, largest = -(-len(ids) // lanes), int(ids.max())
    columns = np.zeros(lanes * steps, "i8")
    columns[:len(ids)] = ids
    columns = np.ascontiguousarray(columns.reshape(lanes, steps).T)
    model = Model(lanes, largest)
    low, size = np.zeros(lanes, "u8"), np.full(lanes, 2**64 - 1, "u8")
    words, used = np.zeros((lanes, 2 * steps + 4), "<u4"), np.zeros(lanes, "i8")
    for column in columns:
        model.look()
        start, share = model.place(column)
        size //= model.total.astype("u8")
        low += size * start.astype("u8")
        size *= share.astype("u8")
        while (moved := _moved(low, size)).size:
            words[moved, used[moved]] = low[moved] >> WORD
            used[moved] += 1
            low[moved] <<= WORD
            size[moved] <<= WORD
        model.learn(column)
    for _ in range(2):
        words[np.arange(lanes), used] = low >> WORD
        used += 1
        low <<= WORD
    body = used.astype("<u4").tobytes() + words[np.arange(words.shape[1]) < used[:, None]].tobytes()
    return HEAD.pack(len(ids), lanes, largest, len(body), zlib.crc32(body)) + body


def decode_block(data: bytes, at: int = 0) -> tuple[np.ndarray, int]:
    """The ids of the block at a position of ``data``, and where the next one starts."""
    count, lanes, largest, length, checksum = HEAD.unpack_from(data, at)
    body = data[at + HEAD.size:at + HEAD.size + length]
    if len(body) != length or zlib.crc32(body) != checksum:
        raise ValueError(f"damaged block at byte {at}")
    used = np.frombuffer(body, "<u4", lanes).astype("i8")
    words = np.append(np.frombuffer(body, "<u4", offset=4 * lanes), [0]).astype("u8")
    next_word = np.cumsum(used) - used
    steps = -(-count // lanes)
    columns = np.zeros((steps, lanes), "i8")
    model = Model(lanes, largest)
    low, size = np.zeros(lanes, "u8"), np.full(lanes, 2**64 - 1, "u8")
    code = words[next_word] << WORD | words[next_word + 1]
    next_word += 2
    for step in range(steps):
        model.look()
        size //= model.total.astype("u8")
        slots = np.minimum(((code - low) // size).astype("i8"), model.total - 1)
        columns[step] = column = model.find(slots).astype("i8")
        start, share = model.place(column)
        low += size * start.astype("u8")
        size *= share.astype("u8")
        while (moved := _moved(low, size)).size:
            code[moved] = code[moved] << WORD | words[np.minimum(next_word[moved], len(words) - 1)]
            next_word[moved] += 1
            low[moved] <<= WORD
            size[moved] <<= WORD
        model.learn(column)
    return columns.T.reshape(-1)[:count].astype("<u4"), at + HEAD.size + length
