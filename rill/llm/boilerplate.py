"""Lines that many sites share, cut from documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.held import BROADCAST_LISTS, held, sized
from rill.sources.tables import read_table

#: Sites from which on a line is boilerplate.
LEAST_SITES = 10
#: Log2 of the sketch's registers; its estimates have a standard error of 1.04 / sqrt(registers).
SKETCH_BITS = 12


def shared_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """The distinct ``line`` values of ``lines`` found on at least ``least_sites`` different ``site`` values.

    A HyperLogLog sketch per line estimates its number of sites; sketches
    merge before the shuffle, so a line on every page costs one per task.
    Lines within four standard errors of the limit are counted exactly. Rows
    without a site add nothing.
    """
    spread = held(lines.where("site is not null").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= least_sites * (1 - _MARGIN) - 1))
    sure = F.col("sites") > least_sites * (1 + _MARGIN) + 1
    near = (lines.where("site is not null").join(sized(spread.where(~sure).select("line")), "line", "left_semi")
            .groupBy("line", "site").count().groupBy("line").count().where(F.col("count") >= least_sites))
    return spread.where(sure).select("line").union(near.select("line"))


_MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def without_boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES, text: str = "text",
                        site: str = "source") -> DataFrame:
    """``docs`` with the lines that at least ``least_sites`` sites share cut from ``text``.

    Lines are equal if they are the same but for case and white space at the
    ends; blank lines stay. A text that was copied whole counts for one site,
    the first by name, so copies alone make no boilerplate. A document that
    has nothing but shared lines is left without text. All rows and columns
    are returned; documents with a null text stay as they are, those without
    a site lose lines but don't count as one.
    """
    pieces = F.split(text, "\n")
    prints = docs.where(F.col(text).isNotNull()).select(
        F.xxhash64(text).alias("print"), F.col(site).cast("string").alias("site"),
        F.transform(pieces, lambda x: F.xxhash64(F.lower(F.trim(x)))).alias("lines"))
    copied = held(prints.groupBy("print").agg(F.min("site").alias("first"), F.max("site").alias("last"))
                  .where("first != last").select("print", "first"))
    lines = held(prints.join(sized(copied), "print", "left")
                 .select("print", F.coalesce("first", "site").alias("site"), F.posexplode("lines").alias("at", "line"))
                 .where(F.col("line") != F.xxhash64(F.lit(""))))
    shared = held(shared_lines(lines.select("line", "site"), least_sites))
    cut = held(lines.join(sized(shared), "line", "left_semi").groupBy("print").agg(F.collect_set("at").alias("_cut")))
    kept = F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains("_cut", i)), "\n")
    cut = sized(cut.withColumnRenamed("print", "_print"), BROADCAST_LISTS)
    return (docs.withColumn("_print", F.xxhash64(text)).join(cut, "_print", "left")
            .withColumn(text, F.when(F.col("_cut").isNotNull(), kept).otherwise(F.col(text))).select(docs.columns))


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    docs = read_table(spark, folder, "documents")
    return without_boilerplate(docs.withColumn("before", F.length("text"))).select(
        "doc_id", "text", (F.col("before") - F.length("text")).alias("removed_chars"))
