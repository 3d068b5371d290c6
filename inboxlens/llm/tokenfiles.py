"""Store the token ids of a corpus in compressed files, in order of document ids, and read them back."""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.llm.common import make_folder, open_input, open_output, saved
from inboxlens.llm.tokencoder import decode_block, encode_block
from inboxlens.llm.tokens import word_encoder
from inboxlens.session import scratch_path

# Ids in a block. A group of documents ends when it has as many.
BLOCK_IDS = 1 << 21
# A group: its documents, ids, and the length of its packed list of documents and of its blocks.
GROUP = struct.Struct("<4sQQQQ")
MAGIC = b"TIDS"


def pack_group(keys: list[int | None], texts_ids: list[bytes]) -> bytes:
    """Documents' keys and lengths, then all their ids in blocks."""
    counts = np.array([len(ids) // 4 for ids in texts_ids], "<i8")
    ids = np.frombuffer(b"".join(texts_ids), "<u4")
    null = np.array([key is None for key in keys], "u1")
    listed = zlib.compress(null.tobytes() + np.array([key or 0 for key in keys], "<i8").tobytes() + counts.tobytes())
    blocks = b"".join(encode_block(ids[at:at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS))
    return GROUP.pack(MAGIC, len(keys), len(ids), len(listed), len(blocks)) + listed + blocks


def read_groups(stream):
    """Yield (keys, counts, ids) of each group in an open file."""
    while head := stream.read(GROUP.size):
        magic, documents, total, listed, length = GROUP.unpack(head)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        raw = zlib.decompress(stream.read(listed))
        keys, counts = np.frombuffer(raw, "<i8", offset=documents).reshape(2, documents)
        data, at, parts = stream.read(length), 0, []
        while at < length:
            part, at = decode_block(data, at)
            parts.append(part)
        ids = np.concatenate([*parts, np.zeros(0, "<u4")])
        if len(ids) != total:
            raise ValueError("a group lacks ids")
        yield [None if null else key for null, key in zip(raw[:documents], keys.tolist())], counts, ids


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Tokenize whole texts and write their ids, each document's followed by ``end_id``.

    Files follow each other in ascending order of the ids in ``id_column`` (a long; nulls come
    first), and so do the documents in each. A null text has only the end id. Returns the list of
    files: (file, path, n_tokens), the files of attempts that failed are not in it.
    """
    folder, end = scratch_path(docs.sparkSession, "token-files"), end_id.to_bytes(4, "little")
    make_folder(folder)

    def write(batches):
        encoder, keys, ids, size, total, stream = word_encoder(tokenizer_file), [], [], 0, 0, None
        path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                stream = stream or open_output(path)
                keys.append(key.as_py())
                ids.append(encoder.encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    stream.write(pack_group(keys, ids))
                    keys, ids, size, total = [], [], 0, total + size
        if stream:
            if keys:
                stream.write(pack_group(keys, ids))
            stream.close()
            yield pa.RecordBatch.from_pydict({"file": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                              "path": [path], "n_tokens": pa.array([total + size], pa.int64())})

    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    return saved(ordered.mapInArrow(write, "file long, path string, n_tokens long"), "token-file-list")


def read_token_files(spark: SparkSession, files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Read the files that ``write_token_files`` listed.

    Returns per document (doc_id, start, n_tokens, ids_crc32, ids): the ids of all documents before
    it, and its own as little-endian unsigned 32-bit numbers with their checksum. Damaged files
    raise an error. Without ``with_ids``, the last column is left out.
    """
    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def read(batches):
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_input(path) as stream:
                    for keys, counts, ids in read_groups(stream):
                        ends = np.cumsum(counts)
                        raw = memoryview(ids.tobytes())
                        own = [raw[4 * (end - n):4 * end] for end, n in zip(ends.tolist(), counts.tolist())]
                        columns = [pa.array(keys, pa.int64()), pa.array(before + ends - counts), pa.array(counts),
                                   pa.array([zlib.crc32(x) for x in own], pa.int64())]
                        if with_ids:
                            columns.append(pa.array([bytes(x) for x in own], pa.binary()))
                        yield pa.RecordBatch.from_arrays(columns, names=names)
                        before += len(ids)

    # One row per file: few.
    before = F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return listed.repartition(max(1, files.count())).mapInArrow(read, schema)
