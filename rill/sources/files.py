"""Streams of files that land in a folder.

These read real landed files: text lines, headerless CSV and JSON lines,
each with a declared schema (file streams require one). Every row carries
the file it came from and the file's modification time, taken from
Spark's hidden ``_metadata`` column, so later operators can skip files that
were present before a cut-off. Rows of CSV and JSON files also have
``corrupt``: null, or the whole line if a value in it doesn't fit the schema,
so that :func:`rill.streaming.sinks.quarantine_sink` can set it aside with
its file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "corrupt"


def _with_file(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("modified_at"))


def text_lines_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """One ``value`` row per line of every text file in ``path``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_file(reader.text(path))


def csv_stream(spark: SparkSession, path: str, schema: T.StructType | str, *,
               date_format: str = "MMM d yyyy") -> DataFrame:
    """Headerless CSV files with a declared schema and date pattern."""
    reader = spark.readStream.schema(_with_corrupt(schema)).option("columnNameOfCorruptRecord", CORRUPT)
    return _with_file(reader.option("header", False).option("dateFormat", date_format).csv(path))


def json_lines_stream(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON-lines files with a declared schema."""
    return _with_file(spark.readStream.schema(_with_corrupt(schema)).option("columnNameOfCorruptRecord", CORRUPT).json(path))


def _with_corrupt(schema: T.StructType | str) -> T.StructType:
    fields = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return T.StructType([*fields.fields, T.StructField(CORRUPT, T.StringType())])


def landed_after(df: DataFrame, start: dt.datetime, *, modified: str = "modified_at") -> DataFrame:
    """Keep rows of files modified strictly after ``start``.

    ``start`` is a fixed parameter rather than the wall clock at start-up,
    so a restarted job keeps the same cut-off.
    """
    return df.filter(F.col(modified) > F.lit(start))
