"""Durable outputs: snapshots, idempotent appends and text exports.

Parquet files are immutable, so an update of the log is a new snapshot in a
new folder, never a write over the folder being read. Appends are keyed by a
batch label: writing the same batch again replaces that batch's files only,
so a retried or replayed batch never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BATCH_COLUMN = "batch"
# So many batches are merged into one, and so many of those into a larger one.
BRANCH = 8


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new table at ``path``; fails if the path exists."""
    df.write.mode("errorifexists").parquet(path)
    return path


def append_batch(df: DataFrame, table_path: str, batch: str | int) -> None:
    """Write ``df`` as batch ``batch`` of the table at ``table_path``.

    Each batch lives in its own partition folder and is overwritten
    dynamically, so writing the same batch twice leaves one copy.
    """
    (df.withColumn(BATCH_COLUMN, F.lit(str(batch)))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COLUMN).parquet(table_path))


def read_batches(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """All batches appended to ``table_path``, without the batch column.

    Returns an empty frame of ``schema`` when nothing was appended yet.
    """
    try:
        df = spark.read.parquet(table_path)
    except Exception as err:  # a missing table reads as empty
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[f.name for f in schema.fields])


def _label(level: int, first: int) -> str:
    return f"merged{level}_{first}" if level else str(first)


def append_merged(df: DataFrame, table_path: str, batch: int, schema: StructType,
                  merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``df`` like ``append_batch``, and merge the last ``BRANCH`` batches when so many are full.

    Merged batches are merged again by the same rule, so a reader meets at most ``BRANCH`` of each
    size. Which batches are merged depends on their numbers alone: a repeated batch repeats its merges.
    """
    append_batch(df, table_path, batch)
    level, size = 1, BRANCH
    while (batch + 1) % size == 0:
        first, part = batch + 1 - size, size // BRANCH
        labels = [_label(level - 1, first + k * part) for k in range(BRANCH)]
        parts = _batches(df.sparkSession, table_path, schema).where(F.col(BATCH_COLUMN).isin(labels)).drop(BATCH_COLUMN)
        append_batch(merge(parts), table_path, _label(level, first))
        level, size = level + 1, size * BRANCH


def _batches(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, StringType())])).parquet(table_path)


def read_merged(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """What ``append_merged`` wrote: the merged batches, and single ones that are in none of them."""
    try:
        rows = _batches(spark, table_path, schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    spans = {}
    for (label,) in rows.select(BATCH_COLUMN).distinct().collect():
        level, _, first = label.removeprefix("merged").rpartition("_")
        spans[label] = (int(first), int(first) + BRANCH ** int(level or 0))
    top = [label for label, (start, end) in spans.items()
           if not any(s <= start and end <= e and e - s > end - start for s, e in spans.values())]
    return rows.where(F.col(BATCH_COLUMN).isin(top)).drop(BATCH_COLUMN)


def export_text(df: DataFrame, column: str, path: str) -> str:
    """Write one string column as plain text lines to a new folder."""
    df.select(column).write.mode("errorifexists").text(path)
    return path
