"""Documents that share most of their word shingles, found by prefixes under several token orders."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.common import map_slices, number_filter, passes, saved
from inboxlens.operators.components import connected_components
from inboxlens.operators.sequence import number_rows

BLOCK_SHARES = 512  # documents that a task compares with each other; long ones count for several
SHARE_SHINGLES = 20_000
WORDS_KEPT = 200_000  # words whose hashes a task keeps
MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_hasher(size: int) -> Callable[[str | None], np.ndarray]:
    """A function from a text to the ascending 64-bit hashes of its distinct shingles of ``size`` words.

    A-Z are lower-cased first. A text with fewer words is one shingle, one without words has none.
    """
    hashes = _WordHashes()

    def shingles(text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, "i8")
        of_words = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
        width = min(size, len(words))
        mixed = np.full(len(words) - width + 1, width, "u8")
        for k in range(width):
            mixed = (mixed ^ mixed >> np.uint64(29)) * MIX + of_words[k:len(words) - width + 1 + k]
        mixed = (mixed ^ mixed >> np.uint64(32)) * MIX
        return np.unique((mixed ^ mixed >> np.uint64(29)).view("i8"))

    return shingles


def overlap(size, percent: int):
    """The fewest shingles that a set of ``size`` shares with any set at least ``percent`` similar to it."""
    return -(-size * percent // 100)


def spare(size, percent: int):
    """How many shared shingles are asked for, less one, in the first screening of whole documents."""
    return (size - overlap(size, percent)) // 2


def _map_sets(docs: DataFrame, text_column: str, size: int, makes: dict[str, str], of_set: Callable,
              keep: list[str] | None = None) -> DataFrame:
    """Columns made from the shingles of every row; lists of them come as the bytes of their numbers."""
    def start():
        shingles = shingle_hasher(size)

        def make(texts: list[str | None]) -> dict[str, list]:
            made = [of_set(shingles(text)) for text in texts]
            return {name: [row[at] for row in made] for at, name in enumerate(makes)}
        return make

    return map_slices(docs, [text_column], makes, start, keep)


def _print(found: np.ndarray) -> int:
    """A 64-bit number that stands for a set."""
    return int(np.uint64(xxhash.xxh64_intdigest(found.tobytes())).view("i8"))


def _exploded(sets: DataFrame, column: str) -> DataFrame:
    """Rows (token, print) from rows (print, the bytes of many tokens)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                lists = [np.frombuffer(value, "i8") for value in part.column(1).to_pylist()]
                prints = np.repeat(part.column(0).to_numpy(), [len(tokens) for tokens in lists])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lists)), pa.array(prints)],
                                                 names=["token", "print"])
    return sets.select("print", column).mapInArrow(run, "token long, print long")


def _sharing(docs: DataFrame, sets: DataFrame, text_column: str, size: int, percent: int) -> DataFrame:
    """The prints of all sets that may have a similar one: a screening by the order of the hashes.

    Of two similar sets, each has its first ``spare + 1`` shared shingles within its prefix. So a
    set stays only if other prefixes hold that many shingles of its own.
    """
    def prefix(found: np.ndarray) -> tuple[int, bytes]:
        n = len(found)
        return _print(found), found[:n - overlap(n, percent) + spare(n, percent) + 1].tobytes()

    prefixes = (_map_sets(docs, text_column, size, {"print": "long", "prefix": "binary"}, prefix)
                .groupBy("print").agg(F.first("prefix").alias("prefix")))
    shared = (_exploded(prefixes, "prefix")
              .withColumn("holders", F.count("*").over(Window.partitionBy("token"))).where("holders > 1")
              .groupBy("print").agg(F.count("*").alias("shared")))
    # A partner may be smaller, and then shows fewer of the shared shingles.
    least = F.expr(f"ceil(n_shingles * {percent} / 100)").cast("long")
    asked = F.expr("1 + (least - ceil(least * {0} / 100)) div 2".format(percent))
    return (shared.join(sets.select("print", "n_shingles").distinct(), "print")
            .withColumn("least", least).where(F.col("shared") >= asked).select("print"))


def _rare_prefixes(tokens: DataFrame, percent: int) -> DataFrame:
    """Rows (token, print): the prefixes of sets when rare shingles come first, without unshared ones."""
    held = _exploded(tokens, "tokens").withColumn("holders", F.count("*").over(Window.partitionBy("token")))
    order = Window.partitionBy("print").orderBy("holders", "token")
    common = F.count("*").over(Window.partitionBy("print"))
    ranked = (held.where("holders > 1").withColumns({"place": F.row_number().over(order), "common": common})
              .join(tokens.select("print", "n_shingles"), "print"))
    # Shingles that no other set has come before all of these.
    place = F.col("n_shingles") - F.col("common") + F.col("place")
    return ranked.where(place <= F.col("n_shingles") - F.expr(f"ceil(n_shingles * {percent} / 100)") + 1).select(
        "token", "print")


def _tokens(docs: DataFrame, prints: DataFrame, text_column: str, size: int) -> DataFrame:
    """Rows (print, n_shingles, tokens) of the sets with these prints, from a scan of all texts."""
    wanted = number_filter(prints, "print")

    def start():
        shingles, table = shingle_hasher(size), wanted.value

        def make(texts: list[str | None]) -> dict[str, list]:
            sets = [shingles(text) for text in texts]
            own = [_print(found) for found in sets]
            kept = np.flatnonzero(passes(table, np.array(own, "i8").view("u8")))
            return {"print": [own[k] for k in kept], "n_shingles": [len(sets[k]) for k in kept],
                    "tokens": [sets[k].tobytes() for k in kept]}
        return make

    return (map_slices(docs, [text_column], {"print": "long", "n_shingles": "long", "tokens": "binary"}, start)
            .join(prints, "print", "left_semi").dropDuplicates(["print"]))


def _common(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many members of ``own`` (ascending, not empty) each of the others (not empty) has."""
    every = np.concatenate(others)
    hits = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    return np.add.reduceat(hits, np.cumsum([0, *map(len, others[:-1])]), dtype="i8")


def similar(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``others`` are at least ``percent`` similar to ``own``.

    Those too small or too large go first, then those without a common shingle in the prefixes
    by ascending hashes, then by descending ones. Only what passes all orders is compared whole.
    """
    sizes = np.array([len(other) for other in others])
    left = np.flatnonzero(100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own)))

    def ends(tokens: np.ndarray, first: bool) -> np.ndarray:
        length = len(tokens) - overlap(len(tokens), percent) + 1
        return tokens[:length] if first else tokens[-length:]

    for first in (True, False):
        if len(left):
            left = left[_common(ends(own, first), [ends(others[k], first) for k in left]) > 0]
    if len(left):
        both = _common(own, [others[k] for k in left])
        left = left[100 * both >= percent * (sizes[left] + len(own) - both)]
    return left


def _links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between the documents of one or two blocks, enough to connect all that similarity connects."""
    def link(rows: pa.Table) -> pa.Table:
        prints, blocks = rows.column("print").to_numpy(), rows.column("block").to_numpy()
        sets = [np.frombuffer(value, "i8") for value in rows.column("tokens").to_pylist()]
        within = blocks.min() == blocks.max()
        group = np.unique(rows.column("label").to_numpy(), return_inverse=True)[1]
        keys = rows.column("keys").combine_chunks()
        holder = np.repeat(np.arange(len(prints)), np.asarray(keys.value_lengths()))
        order = np.lexsort((holder, keys.flatten().to_numpy()))
        starts = np.flatnonzero(np.diff(keys.flatten().to_numpy()[order])) + 1
        known = np.eye(len(prints), dtype=bool)  # pairs already compared
        found = []
        for members in np.split(holder[order], starts):
            for at, own in enumerate(members[:-1]):
                others = members[at + 1:]
                others = others[(group[others] != group[own]) & ~known[own, others]]
                if not within:
                    others = others[blocks[others] != blocks[own]]
                if not len(others):
                    continue
                known[own, others] = known[others, own] = True
                for other in others[similar(sets[own], [sets[k] for k in others], percent)]:
                    if group[other] != group[own]:
                        found.append((prints[own], prints[other]))
                        group[group == group[other]] = group[own]
        a, b = np.array(found, "i8").reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return link


def _compare(held: DataFrame, tokens: DataFrame, partners: Column, percent: int) -> DataFrame:
    """Compare documents that share a prefix token, in pairs of blocks: each block with its ``partners``."""
    rows = (held.withColumn("partner", F.explode(partners))
            .groupBy(F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
                     "print", "block", "label").agg(F.collect_list("token").alias("keys")))
    return (rows.join(tokens.select("print", "tokens"), "print").groupBy("low", "high")
            .applyInArrow(_links(percent), "a long, b long"))


def linked_sets(tokens: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between prints that connect the same sets as all similar pairs do.

    ``tokens`` has (print, n_shingles, tokens). Sets with a common token in their prefixes,
    rare tokens first, are candidates. They are laid in blocks, those with common tokens side by
    side; each block is compared with itself and with the first block of every common token.
    Tokens found in more blocks than two are then compared block by block where they still hold
    sets that are not connected. So near copies by the thousand need no thousand-fold comparisons.
    """
    held = saved(_rare_prefixes(tokens, percent), "prefixes")
    sizes = held.groupBy("token").agg(F.count("*").alias("size")).where("size > 1")
    held = saved(held.join(sizes, "token"), "shared")
    anchors = (held.groupBy("print").agg(F.max(F.struct("size", "token")).alias("anchor"))
               .join(tokens.select("print", "n_shingles"), "print")
               .withColumn("share", F.explode(F.expr(f"sequence(0, n_shingles div {SHARE_SHINGLES})"))))
    blocks = (number_rows(anchors.select("anchor", "print", "share"), [F.col("anchor"), F.col("print"), F.col("share")])
              .groupBy("print").agg(F.floor(F.min("position") / BLOCK_SHARES).alias("block")))
    held = held.join(blocks, "print").select("token", "print", "block")
    spread = held.groupBy("token").agg(F.array_sort(F.collect_set("block")).alias("blocks"))
    held = saved(held.join(spread, "token").withColumn("label", F.col("print")), "blocks")
    first = F.col("blocks")[0]
    partners = F.when(F.col("block") == first, F.col("blocks")).otherwise(F.array("block", first))
    links = saved(_compare(held, tokens, partners, percent), "links")
    wide = held.where(F.size("blocks") > 2)
    if wide.isEmpty():
        return links
    label = connected_components(links).withColumnRenamed("node", "print")
    wide = wide.drop("label").join(label, "print", "left").withColumn("label", F.coalesce("component", "print"))
    apart = wide.groupBy("token").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    wide = saved(wide.join(apart, "token", "left_semi"), "wide")
    others = F.filter("blocks", lambda block: block != F.col("block"))
    return links.unionByName(saved(_compare(wide, tokens, others, percent), "links"))


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The group of documents that share most of their shingles, for every document.

    Two documents are linked when their sets of distinct shingles of ``size`` words have a Jaccard
    similarity of at least ``percent`` in a hundred; links carry over. Returns the id,
    ``n_shingles`` and ``component_id``, the smallest id of the group. Null and blank texts have
    no shingles and are linked with nothing. Repeated rows stay repeated; rows without an id are
    grouped too, but name no group unless it has no other row. Shingles and sets are compared by 64-bit hashes.
    """
    sets = saved(_map_sets(docs, text_column, size, {"print": "long", "n_shingles": "long"},
                           lambda found: (_print(found), len(found)), [id_column]).toDF("id", "print", "n_shingles"), "sets")
    full = sets.where("n_shingles > 0")
    several = full.groupBy("print").agg(F.min("id").alias("first"))
    may = saved(_sharing(docs, full, text_column, size, percent), "sharing")
    tokens = saved(_tokens(docs, may, text_column, size), "tokens")
    groups = connected_components(linked_sets(tokens, percent)).withColumnRenamed("node", "print")
    label = several.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    lowest = label.groupBy("component").agg(F.min("first").alias("component_id"))
    label = saved(label.join(lowest, "component").select("print", "component_id"), "groups")
    return sets.join(label, "print", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
