"""Helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxlens.session import scratch_path

# Rows that a task turns into Python objects at a time.
SLICE_ROWS = 256
# The size of filters that every task gets: 8 MB.
FILTER_BITS = 1 << 26

ARROW_TYPES = {
    "long": pa.int64(), "integer": pa.int32(), "double": pa.float64(),
    "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
}


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the folder all executors share and read it back.

    Cuts the lineage, so that a lost executor costs no recomputation of ``frame``.
    """
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def map_slices(frame: DataFrame, uses: list[str], makes: dict[str, str],
               start: Callable[[], Callable[..., dict]], keep: list[str] | None = None) -> DataFrame:
    """Apply a Python function to slices of at most ``SLICE_ROWS`` rows.

    ``start`` runs once per task and returns the function. The function gets the columns
    ``uses`` as lists and returns lists for the columns ``makes`` (name to type, of
    ``ARROW_TYPES``). With ``keep``, these columns of ``frame`` come first and the function
    must return one value per row; a column named like a new one is replaced by it.
    """
    kept = [name for name in keep or [] if name not in makes]
    frame = frame.select(*dict.fromkeys([*kept, *uses]))
    schema = T.StructType([frame.schema[name] for name in kept])
    for name, kind in makes.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                made = function(*(part.column(name).to_pylist() for name in uses))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in kept),
                     *(pa.array(made[name], ARROW_TYPES[kind]) for name, kind in makes.items())],
                    names=[*kept, *makes])

    return frame.mapInArrow(run, schema)


def number_filter(numbers: DataFrame, column: str) -> Broadcast:
    """A filter of hashes (longs) for all tasks; ask it with ``passes``.

    What is in ``column`` passes, and little else unless it holds many millions. The size is
    fixed: with more, more passes, so callers check exactly what is left.
    """
    slot = F.col(column).bitwiseAND(FILTER_BITS - 1)
    bits = (numbers.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, "i8")
    table[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()
    return numbers.sparkSession.sparkContext.broadcast(table.view("u8"))


def passes(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the hashes (unsigned) pass the filter with this table."""
    slot = numbers & np.uint64(FILTER_BITS - 1)
    return (table[(slot >> np.uint64(6)).astype("i8")] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _located(path: str):
    from pyarrow.fs import FileSystem
    return FileSystem.from_uri(path)


def make_folder(path: str) -> None:
    """Create a folder in the store that its address names."""
    store, place = _located(path)
    store.create_dir(place, recursive=True)


def open_output(path: str):
    """A new file for writing, in the store that its address names."""
    store, place = _located(path)
    return store.open_output_stream(place, compression=None)


def open_input(path: str):
    """A file for reading at any position."""
    store, place = _located(path)
    return store.open_input_file(place)
