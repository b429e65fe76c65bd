"""Shared steps of the ready-made jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rill.streaming import sinks
from rill.streaming.jobs import Run, drain


def run_append(run: Run, df: DataFrame, schema: T.StructType | str, *, name: str = "out",
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Append the stream to a Parquet table, drain it, and read the table."""
    path = run.output(name)
    drain(sinks.append_sink(df, path, partition_by=partition_by), run.checkpoint(name),
          query_name=None)
    return sinks.read_table(run.spark, path, schema)


def run_complete(run: Run, df: DataFrame, schema: T.StructType | str, *, name: str = "out") -> DataFrame:
    """Keep the whole aggregate in a table rewritten after every batch."""
    path = run.output(name)
    drain(sinks.complete_sink(df, path), run.checkpoint(name))
    return sinks.read_table(run.spark, path, schema)


def schema_of(ddl: str) -> T.StructType:
    return T._parse_datatype_string(ddl)


def empty(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)


def run_per_batch(run: Run, df: DataFrame, agg, keys: Sequence[str], counts: Sequence[str],
                  schema: T.StructType | str, *, name: str = "partials",
                  total: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Aggregate each micro-batch on its own, then add the partials per key.

    ``agg`` turns one micro-batch (a static DataFrame) into partial counts by
    ``keys``. Each batch's partials go to their own folder, so a retried
    batch replaces them; no state is kept between batches. The result adds
    the partials of equal keys, which covers a data-defined batch (say, one
    second of arrivals) that reached the job in several micro-batches.
    ``total`` joins the partials of equal keys where adding isn't right.
    """
    from rill.operators.aggregates import sum_partials

    root = run.output(name)
    drain(sinks.batch_folder_sink(df, root, transform=agg), run.checkpoint(name))
    partials = sinks.read_table(run.spark, root, schema)
    whole = total(partials) if total else sum_partials(partials, keys, counts, sinks.count_batch_folders(run.spark, root))
    return whole.select(*[f.name for f in _struct(schema).fields])


def _struct(schema: T.StructType | str) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
