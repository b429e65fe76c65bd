"""The history of a value per key, cut into the periods in which it stayed the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rill.streaming.jobs import shared_root


def value_periods(observed: DataFrame, key: str, value: str, time: str, ties: Sequence[str] = ()) -> DataFrame:
    """One row per period of each ``key``: ``version`` from 1, ``value``, ``valid_from`` and ``valid_to``.

    A period is a run of consecutive observations, by ``time`` and then
    ``ties``, with the same value, null equal to null. It lasts until the
    next one begins; the last is open and ends with null. The order of the
    rows changes nothing.

    Observations are sorted into ranges by key and time, so one with very
    many is spread over several tasks. Periods are cut within each range;
    one row per key and range then tells which of them go on from the range
    before, how many came earlier, and when the next one begins.
    """
    shared_root(observed.sparkSession)
    order = [time, *ties]
    rows = (observed.select(F.col(key).alias("key"), F.struct(F.col(value).alias("value")).alias("now"), F.struct(*order).alias("at"))
            .repartitionByRange("key", "at").withColumn("range", F.spark_partition_id()).checkpoint())
    part = Window.partitionBy("key", "range")
    ranges = Window.partitionBy("key").orderBy("range")

    ends = (rows.groupBy("key", "range").agg(F.max_by("now", "at").alias("last"))
            .select(F.col("key").alias("_key"), F.col("range").alias("_range"), F.lag("last").over(ranges).alias("carried")))
    before = F.coalesce(F.lag("now").over(part.orderBy("at")), F.col("carried"))
    starts = (rows.join(ends, F.col("key").eqNullSafe(F.col("_key")) & (F.col("range") == F.col("_range")))
              .withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
              .select("key", "range", "now", "at"))

    counts = (starts.groupBy("key", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
              .select(F.col("key").alias("_key"), F.col("range").alias("_range"), F.lead("first").over(ranges).alias("next"),
                      F.coalesce(F.sum("n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")))
    within = part.orderBy("at")
    return (starts.join(counts, F.col("key").eqNullSafe(F.col("_key")) & (F.col("range") == F.col("_range")))
            .select(F.col("key").alias(key), (F.col("earlier") + F.row_number().over(within)).alias("version"),
                    F.col("now.value").alias(value), F.col("at")[time].alias("valid_from"),
                    F.coalesce(F.lead("at").over(within), F.col("next"))[time].alias("valid_to")))
