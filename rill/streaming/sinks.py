"""Sinks for streaming DataFrames, and readers for what they wrote.

Each ``*_sink`` function returns a configured ``DataStreamWriter``; start it
with :func:`rill.streaming.jobs.drain` (or ``.start()``). The sinks are
idempotent per micro-batch so that at-least-once delivery of
``foreachBatch`` still leaves exactly one copy of each batch:

* append sinks use Spark's file sink, whose metadata log commits each batch
  exactly once;
* per-batch sinks write ``<root>/batch_id=<n>`` with overwrite, so a retried
  batch replaces its own folder;
* per-value sinks write ``<root>/<column>=<value>``, gathering the rows of one
  value from all micro-batches that had some;
* complete-mode sinks overwrite the result table with the whole aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from rill.sources.tables import hadoop_path
from rill.streaming.text_folders import read_text_folders, write_text_folders

BatchFn = Callable[[DataFrame, int], None]


def append_sink(df: DataFrame, path: str, *, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> DataStreamWriter:
    """Append each new row once to a file table (exactly-once file sink)."""
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def complete_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Re-emit the whole aggregate after every batch into a Parquet table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return df.writeStream.outputMode("complete").foreachBatch(write)


def batch_sink(df: DataFrame, fn: BatchFn, *, mode: str = "append") -> DataStreamWriter:
    """Run a caller's static-table job on each micro-batch and its id."""
    return df.writeStream.outputMode(mode).foreachBatch(fn)


def batch_folder_sink(df: DataFrame, root: str, *, fmt: str = "parquet",
                      transform: Callable[[DataFrame], DataFrame] | None = None,
                      mode: str = "append") -> DataStreamWriter:
    """Write each micro-batch into its own folder ``<root>/batch_id=<n>``.

    Rewriting a batch replaces its folder. ``transform`` runs on the batch
    as a static DataFrame first (for example a per-batch aggregate).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").format(fmt).save(f"{root}/batch_id={batch_id}")

    return df.writeStream.outputMode(mode).foreachBatch(write)


def count_batch_folders(spark: SparkSession, root: str) -> int:
    """The number of micro-batches that :func:`batch_folder_sink` has written under ``root``."""
    files, folder = hadoop_path(spark, root)
    return sum(s.getPath().getName().startswith("batch_id=") for s in files.listStatus(folder)) if files.exists(folder) else 0


def value_folder_sink(df: DataFrame, root: str, column: str, *, fmt: str = "parquet") -> DataStreamWriter:
    """Write the rows of each value of ``column`` into one folder, however many micro-batches they come in."""
    return df.writeStream.foreachBatch(lambda batch, batch_id: write_value_folders(batch, batch_id, root, column, fmt=fmt))


def write_value_folders(batch: DataFrame, batch_id: int, root: str, column: str, *, fmt: str = "parquet") -> None:
    """Bring the folders ``<root>/<column>=<value>`` of the values in ``batch`` up to date.

    Every micro-batch is kept in a hidden folder under ``root``. A folder is
    written anew from all micro-batches that have its value, so a late row
    joins those written before, and a micro-batch that is written again
    replaces what it left. Each folder has one file, written by one task;
    the folders are dealt to one task per core. Other folders stay as they are.
    """
    kept = _micro_batches(root)
    batch.write.mode("overwrite").parquet(f"{kept}/micro_batch={batch_id}")
    schema = T.StructType([*batch.schema.fields, T.StructField("micro_batch", T.LongType())])
    rows = batch.sparkSession.read.schema(schema).parquet(kept).where(F.col("micro_batch") <= batch_id)
    values = rows.where(F.col("micro_batch") == batch_id).select(F.col(column).alias("_value")).distinct()
    low, high, any_row = values.agg(F.min("_value"), F.max("_value"), F.count(F.lit(1))).first()
    if not any_row:
        return
    near = F.col(column).isNull() | F.col(column).between(low, high)  # skips files of other times
    out = rows.where(near).join(values, F.col(column).eqNullSafe(F.col("_value")), "left_semi").select(batch.columns)
    if fmt == "text":
        write_text_folders(out, root, column, spark_cores(out))
        return
    # A fixed number, as adaptive execution may fold a small batch into one task, which then writes every folder alone.
    (out.repartition(spark_cores(out), column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).format(fmt).save(root))


def read_value_text(spark: SparkSession, root: str, column: str, kind: str) -> DataFrame:
    """Every line (``value``) of the text folders that :func:`value_folder_sink` wrote, with its folder's value of ``column``."""
    values = read_table(spark, _micro_batches(root), f"`{column}` {kind}")
    return read_text_folders(values, root, spark_cores(values))


def _micro_batches(root: str) -> str:
    return f"{root}/_micro_batches"


def spark_cores(df: DataFrame) -> int:
    """The number of cores the session's executors offer."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def quarantine_sink(df: DataFrame, accepted: Column, kept_root: str, rejected_root: str, *,
                    kept_columns: Sequence[str | Column], rejected_columns: Sequence[str | Column],
                    fmt: str = "parquet") -> DataStreamWriter:
    """Split every micro-batch into kept rows and quarantined rows.

    Rows where ``accepted`` is true go to ``kept_root`` with
    ``kept_columns``; the others to ``rejected_root`` with
    ``rejected_columns``. Both are written per batch folder, so a retried
    batch replaces its own output on both sides.
    """
    flag = "__accepted"

    def write(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn(flag, F.coalesce(accepted, F.lit(False))).persist()
        try:
            (marked.filter(F.col(flag)).select(*kept_columns)
             .write.mode("overwrite").format(fmt).save(f"{kept_root}/batch_id={batch_id}"))
            (marked.filter(~F.col(flag)).select(*rejected_columns)
             .write.mode("overwrite").format(fmt).save(f"{rejected_root}/batch_id={batch_id}"))
        finally:
            marked.unpersist()

    return df.writeStream.outputMode("append").foreachBatch(write)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str, *,
               fmt: str = "parquet") -> DataFrame:
    """Read a table a sink wrote; an empty table when nothing was written yet.

    ``schema`` names the columns to return (extra columns such as
    ``batch_id`` folders are dropped unless listed).
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    try:
        reader = spark.read.format(fmt)
        if fmt != "parquet":
            reader = reader.schema(schema)
        with listing_tasks(spark, spark.sparkContext.defaultParallelism):
            df = reader.load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Bound the folder-listing job of a read to ``tasks`` tasks.

    A per-batch sink leaves one folder per batch (and sub-folder per
    partition value); Spark lists many folders with a job of one task per
    folder up to 10,000, so tens of thousands of tiny folders cost
    thousands of tasks. One listing task per core lists them just as fast.
    """
    before = spark.conf.get(_LISTING_PARALLELISM, None)
    spark.conf.set(_LISTING_PARALLELISM, str(max(1, tasks)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_LISTING_PARALLELISM)
        else:
            spark.conf.set(_LISTING_PARALLELISM, before)
