"""Near-duplicate groups by SimHash fingerprints, linked through one-wildcard segment variants."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.common import map_slices, saved
from inboxlens.operators.components import connected_components

BITS = 64
# Up to this many shared index keys are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 500_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: each bit is set if most shingle hashes have it set.

    Shingles are ``shingle`` words in a row, repeats included, after lower-casing A-Z; a
    shorter text is one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[at:at + shingle]), 42) for at in range(count)),
                         "<u8", count)
    ones = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """The id and ``fingerprint`` (its 64 bits as a signed long) of every row."""
    def start():
        def make(texts: list[str | None]) -> dict[str, np.ndarray]:
            return {"fingerprint": np.array([fingerprint(t, shingle) for t in texts], "u8").view("i8")}
        return make

    return map_slices(docs, [text_column], {"fingerprint": "long"}, start, [id_column])


def variants(prints: np.ndarray, keys: np.ndarray, free: int, segments: int) -> list[tuple[np.ndarray, int]]:
    """Index keys of fingerprints whose bits outside ``free`` are already covered by ``keys``.

    ``free`` is cut into segments. Each segment gives one key per bit: the segment with that
    bit as a wildcard. Returns (keys, bits that remain free) per segment and wildcard.
    """
    bits = [bit for bit in range(BITS) if free >> bit & 1]
    made = []
    for part in np.array_split(bits, segments):
        segment = sum(1 << int(bit) for bit in part)
        for bit in part:
            fixed = np.uint64(segment & ~(1 << int(bit)))
            salt = np.uint64((segment * 31 + int(bit) + 1) * 0x9E3779B97F4A7C15 % 2**64)
            key = (keys ^ salt ^ prints & fixed) * np.uint64(0xD6E8FEB86659FD93)
            made.append(((key ^ key >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93), free & ~segment))
    return made


def _index(rows: DataFrame, segments: int) -> DataFrame:
    """Rows (print, key, free) become one row per index key of the next level."""
    def run(batches):
        for batch in batches:
            prints, keys, masks = (batch.column(k).to_numpy(zero_copy_only=False).view("u8") for k in range(3))
            for mask in np.unique(masks):
                of = masks == mask
                for key, free in variants(prints[of], keys[of], int(mask), segments):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(prints[of].view("i8")), pa.array(key.view("i8")),
                         pa.array(np.full(len(key), free, "u8").view("i8"))], names=["print", "key", "free"])

    # Each row becomes many, so the few bytes of the input are spread over all partitions first.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.select("print", "key", "free").repartition(partitions, "print", "key")
            .mapInArrow(run, "print bigint, key bigint, free bigint"))


def linked_fingerprints(prints: DataFrame, max_bits: int = 3, largest_bucket: int = 64) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one column. Of ``max_bits // 2 + 1`` segments, one differs by at most one
    bit, so a pair shares a key among the variants of each segment with one bit left out.
    Rows are joined by that key and verified. A key that over ``largest_bucket`` fingerprints
    share is not joined: its fingerprints are indexed again by their other bits, until the
    groups are small. No pair is lost, as those bits obey the same rule.
    """
    segments = max_bits // 2 + 1
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    rows = (prints.toDF("print").where("print IS NOT NULL").distinct()
            .withColumns({"key": F.lit(0).cast("bigint"), "free": F.lit(-1).cast("bigint")}))
    found = None
    while True:
        index = _index(rows, segments)
        shared = saved(index.groupBy("key", "free").agg(
            F.count("*").alias("size"), F.min("print").alias("a"), F.max("print").alias("b")).where("size > 1"), "keys")
        pairs = shared.where("size = 2").select("a", "b").where(near)
        crowded = shared.where("size > 2").select("key", "free", "size")
        if crowded.count() <= BROADCAST_KEYS:
            crowded = F.broadcast(crowded)
        more = saved(index.join(crowded, ["key", "free"]), "buckets")
        small = more.where((F.col("size") <= largest_bucket) | (F.col("free") == 0))
        pairs = pairs.unionByName(
            small.select("key", "free", F.col("print").alias("a"))
            .join(small.select("key", "free", F.col("print").alias("b")), ["key", "free"])
            .where("a < b").where(near).select("a", "b"))
        found = pairs if found is None else found.unionByName(pairs)
        rows = more.where((F.col("size") > largest_bucket) & (F.col("free") != 0))
        if rows.isEmpty():
            return found.distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and links
    carry over. Returns the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest id of the group. Null, empty and blank texts have fingerprint 0 and are
    linked like any others. Repeated rows stay repeated and share a group. Exact copies
    count as one fingerprint, so a huge group of them costs no more than one document.
    """
    checked, label = _groups(docs, id_column, text_column, shingle, max_bits)
    return checked.join(label, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _groups(docs: DataFrame, id_column: str, text_column: str, shingle: int,
            max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The (id, print) of every row, and the (print, group, component_id) of every fingerprint.

    ``group`` is a fingerprint of the group, so it tells groups apart whose smallest ids are equal.
    """
    checked = saved(fingerprints(docs, id_column, text_column, shingle).toDF("id", "print"), "fingerprints")
    first = checked.groupBy("print").agg(F.min("id").alias("first"))
    groups = connected_components(linked_fingerprints(checked.select("print"), max_bits))
    first = first.join(groups.withColumnRenamed("node", "print"), "print", "left")
    # Groups of several fingerprints take the smallest id among them.
    several = first.where("component IS NOT NULL").select("print", "component")
    several = several.unionByName(several.select(F.col("component").alias("print"), "component")).distinct()
    lowest = (several.join(first.select("print", "first"), "print")
              .groupBy("component").agg(F.min("first").alias("lowest")))
    label = saved(first.join(lowest.withColumnRenamed("component", "own"),
                             F.coalesce("component", "print") == F.col("own"), "left")
                  .select("print", F.coalesce("component", "print").alias("group"),
                          F.coalesce("lowest", "first").alias("component_id")), "groups")
    return checked, label


def keep_one(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
             max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without all but one document of each near-duplicate group.

    The document with the smallest id stays; of several rows with that id, one stays. A row
    without an id stays only if no row of its group has one. Groups may share ids, or have
    none: each still keeps one document.
    """
    checked, label = _groups(docs, id_column, text_column, shingle, max_bits)
    is_first = F.col("id").eqNullSafe(F.col("component_id"))
    first = saved(checked.join(label, "print").groupBy(F.col("id").alias("first"))
                  .agg(F.count("*").alias("rows"), F.max(is_first).alias("stays")).where("stays"), "first")
    first = first.select(F.col("first").alias("_first_id"), "rows")  # a name that no column of docs has
    has_id = F.col(id_column).eqNullSafe(F.col("_first_id"))
    kept = docs.join(first.where("rows = 1"), has_id, "left_semi")
    if first.where("rows > 1").isEmpty():
        return kept
    # Rows that share an id are told apart by their fingerprints.
    several = docs.join(first.where("rows > 1"), has_id, "left_semi").select(
        F.struct("*").alias("row"), F.col(text_column).alias("text"))
    several = (fingerprints(several, "row", "text", shingle).toDF("row", "print")
               .withColumn("id", F.col("row")[id_column]).dropDuplicates(["id", "print"])
               .join(label, "print").where(is_first).dropDuplicates(["group"]))
    return kept.unionByName(several.select("row.*"))
