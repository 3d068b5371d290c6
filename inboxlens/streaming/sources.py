"""Streaming sources: inbox tables read as streams of landing Parquet files."""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.sources import schemas
from inboxlens.sources.tables import is_missing, with_missing_marked


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` at ``path`` as a stream under its declared schema.

    ``path`` is a folder that files land in, whatever its name, or a single file, which is read
    as the only file of its folder that matches its name. Progress over files is kept in the
    query's checkpoint, so a restarted query never reads a processed file again. A file that
    lacks a declared column, or holds it under another type, fails the query in the task that reads it.
    """
    schema = with_missing_marked(schemas.TABLES[name])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, file_name = posixpath.split(path.rstrip("/"))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and posixpath.basename(unquote(files[0])) == file_name:
        stream = reader.option("pathGlobFilter", file_name).parquet(folder)
    else:
        stream = reader.parquet(path)
    file = F.col("_metadata.file_path")
    return stream.select(*(
        F.when(is_missing(field), F.raise_error(F.concat(F.lit(f"{name}: column {field.name!r} is missing in "), file)))
        .otherwise(F.col(field.name)).alias(field.name) for field in schema.fields))
