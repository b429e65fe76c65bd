"""Parquet tables read statically or as a stream.

A table is ``<folder>/<name>.parquet``: one Parquet file or a folder of
them. As a stream, the table's files are picked up as they land, and
``max_files_per_trigger`` bounds how much one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: A thousand years, as a file stream's option.
ANY_AGE = "365000d"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def table_schema(spark: SparkSession, folder: str, name: str) -> T.StructType:
    """The table's schema, from the Parquet footers only."""
    return read_table(spark, folder, name).schema


def stream_table(spark: SparkSession, folder: str, name: str, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``name`` of ``folder``.

    The stream lists ``folder`` and takes ``<name>.parquet`` itself, or the
    files inside it when it is a folder, so later files are picked up too.
    """
    schema = table_schema(spark, folder, name)
    # A file older than maxFileAge before the newest one would be skipped: no landed file is too old.
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    files, where = hadoop_path(spark, path)
    return bool(files.getFileStatus(where).isDirectory())


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path in it, as Hadoop objects."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has finished writing the folder ``path``."""
    files, marker = hadoop_path(spark, f"{path}/_SUCCESS")
    return bool(files.exists(marker))
