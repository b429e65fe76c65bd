"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rill.llm.held import held
from rill.sources.tables import read_table

#: Bytes that a stored document takes besides its text.
ROW_BYTES = 16


def balanced_shards(rows: DataFrame, shards: int, size: str = "size",
                    order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Cut ``rows``, in the order of ``order``, into ``shards`` runs of nearly equal ``size``.

    Adds ``shard`` (0 to ``shards - 1``, ascending with the order) and
    ``slot`` (the row's place in its shard, from 0). A row belongs to the
    shard in which its first byte falls when all sizes are laid end to end,
    so a shard differs from the mean by less than its largest row at each
    end. Columns named ``shard`` or ``slot`` are replaced.

    Rows are sorted into ranges; each range's total and row count give the
    offset at which the next one starts, so no task sees more than a range.
    Null order values come first; rows equal in ``order`` are told apart by
    their size and otherwise stand in any order. A null size counts as 0.
    An empty table gives an empty result.
    """
    keys = [F.col(c) for c in dict.fromkeys([*order, size])]
    total = F.coalesce(F.col(size), F.lit(0)).cast("long")
    ranged = held(rows.drop("shard", "slot").repartitionByRange(*keys)
                  .select("*", F.spark_partition_id().alias("_range"), total.alias("_size")))
    ranges = ranged.groupBy("_range").agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before")
                                       for c in ("_bytes", "_rows")),
                           F.sum("_bytes").over(Window.partitionBy()).alias("_all"))
    within = Window.partitionBy("_range").orderBy(*keys)
    placed = (ranged.withColumns({"_start": F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, 0))
                                  - F.col("_size"),
                                  "_place": F.row_number().over(within) - 1})
              .join(F.broadcast(starts), "_range")
              .withColumn("shard", _shard(F.col("_bytes_before") + F.col("_start"), F.col("_all"), shards))
              .withColumn("_place", F.col("_rows_before") + F.col("_place")))
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select(*(c for c in ranged.columns if c not in ("_range", "_size")), "shard",
                    (F.col("_place") - F.col("_first")).alias("slot")))


def _shard(start: Column, total: Column, shards: int) -> Column:
    """The shard of the byte at ``start``; rows without bytes at the very end join the last one."""
    cut = F.floor(start.cast("decimal(28,0)") * shards / F.greatest(total, F.lit(1)))
    return F.least(cut, F.lit(shards - 1)).cast("int")


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All documents placed in shards of nearly equal bytes, contiguous by id.

    A document's size is its text in UTF-8 plus a fixed amount per row; a
    null text has no bytes. ``law`` names what the shards keep even;
    ``grown_shard`` is null, as adding a shard moves every cut.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"))
    return balanced_shards(sizes, shards).withColumn("grown_shard", F.lit(None).cast("int"))
