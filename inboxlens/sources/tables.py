"""Typed readers for the inbox tables.

Each reader enforces the declared schema at read time: every declared column
must exist in the files under a type that converts without loss, otherwise
the read fails instead of producing nulls. Extra columns are dropped, zoned
timestamps are converted to UTC wall time, and no row is changed or dropped.
Column pruning and filters still reach the Parquet scan, because the
enforcement is a plain projection over the file schema.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxlens.sources import schemas

# Source types that may be read as each declared type without losing values.
_COMPATIBLE = {
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType,
                   T.ByteType),
    T.BooleanType: (T.BooleanType,),
    T.TimestampNTZType: (T.TimestampNTZType, T.TimestampType),
}

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it under an unreadable type."""


def utc_wall_time(col: Column) -> Column:
    """A zoned timestamp as UTC wall time without zone, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(_EPOCH_NTZ))


def conform(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``, failing on missing or mistyped columns."""
    by_name = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{what}: column {field.name!r} is missing")
        source = by_name[field.name]
        allowed = _COMPATIBLE[type(field.dataType)]
        if not isinstance(source, allowed):
            raise SchemaMismatch(
                f"{what}: column {field.name!r} has type {source.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
        col = F.col(field.name)
        if isinstance(source, T.TimestampType):
            col = utc_wall_time(col)
        elif type(source) is not type(field.dataType):
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


# What a missing column reads as: values that no table holds. A Boolean has none, so a file without
# such a column reads as nulls.
_MISSING = {
    T.StringType: "'\uffff missing column 0c5d77e1-3f0a-4a55-9a55-6d0d0d7f2b1e'",
    T.LongType: "-9223372036854775807L",
    T.IntegerType: "-2147483647",
    T.DoubleType: "-1.7976931348623157E308D",
    T.TimestampNTZType: "TIMESTAMP_NTZ'0001-01-01 00:00:00.000001'",
    T.TimestampType: "TIMESTAMP'0001-01-01 00:00:00.000001+00:00'",
}


def with_missing_marked(schema: T.StructType) -> T.StructType:
    """``schema`` for a Parquet reader, so that columns that a file lacks hold a mark instead of nulls."""
    marks = {field.name: _MISSING.get(type(field.dataType)) for field in schema.fields}
    return T.StructType([
        T.StructField(field.name, field.dataType, True,
                      {"EXISTS_DEFAULT": marks[field.name], "CURRENT_DEFAULT": marks[field.name]}
                      if marks[field.name] else {})
        for field in schema.fields])


def is_missing(field: T.StructField) -> Column:
    """Whether a value of ``field``, read with ``with_missing_marked``, stands for a missing column."""
    mark = _MISSING.get(type(field.dataType))
    return F.col(field.name) == F.expr(mark) if mark else F.lit(False)


def _check_files(found: DataFrame, path: str, schema: T.StructType, what: str) -> None:
    """Fail if a file of the table lacks a declared column.

    Tasks do the looking. The marks lie outside all values, so the statistics in a file's footer
    rule out each column that it has, and its rows are not read.
    """
    held = T.StructType([found.schema[field.name] for field in schema.fields])
    lacks = F.coalesce(*(F.when(is_missing(field), field.name) for field in held.fields))
    absent = reduce(or_, (is_missing(field) for field in held.fields))
    file, column = (found.sparkSession.read.schema(with_missing_marked(held)).parquet(path).where(absent)
                    .select(F.min(F.struct("_metadata.file_path", lacks.alias("column"))).alias("first"))
                    .select("first.*").first())
    if file:
        raise SchemaMismatch(f"{what}: column {column!r} is missing in {file}")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table at ``path`` under the declared schema of ``name``.

    The schema of a table of several files is that of one of them, so the others are checked too.
    """
    found = spark.read.parquet(path)
    table = conform(found, schemas.TABLES[name], name)
    if len(found.inputFiles()) > 1:
        _check_files(found, path, schemas.TABLES[name], name)
    return table


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The typed message log."""
    return read_table(spark, path, "sms_messages")


def read_contacts(spark: SparkSession, path: str) -> DataFrame:
    """The typed contact book."""
    return read_table(spark, path, "contacts")


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """Send requests."""
    return read_table(spark, path, "outbox")


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Gateway responses to send requests."""
    return read_table(spark, path, "responses")


def read_mark_requests(spark: SparkSession, path: str) -> DataFrame:
    """Logged mark-read requests."""
    return read_table(spark, path, "mark_requests")


def read_thread_requests(spark: SparkSession, path: str) -> DataFrame:
    """Logged thread-view requests."""
    return read_table(spark, path, "thread_requests")


class Tables:
    """Typed access to the inbox tables, wherever they are.

    A table is read from ``NAME.parquet`` in ``folder``, unless ``sources`` gives its catalog
    table name or a DataFrame.
    """

    def __init__(self, spark: SparkSession, folder: str = "",
                 sources: Mapping[str, str | DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.sources = sources or {}

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def read(self, name: str) -> DataFrame:
        source = self.sources.get(name)
        if source is None:
            return read_table(self.spark, self.path(name), name)
        found = self.spark.read.table(source) if isinstance(source, str) else source
        return conform(found, schemas.TABLES[name], name)

    @property
    def messages(self) -> DataFrame:
        return self.read("sms_messages")

    @property
    def contacts(self) -> DataFrame:
        return self.read("contacts")

    @property
    def outbox(self) -> DataFrame:
        return self.read("outbox")

    @property
    def responses(self) -> DataFrame:
        return self.read("responses")

    @property
    def delivery_events(self) -> DataFrame:
        return self.read("delivery_events")

    @property
    def mark_requests(self) -> DataFrame:
        return self.read("mark_requests")

    @property
    def thread_requests(self) -> DataFrame:
        return self.read("thread_requests")
