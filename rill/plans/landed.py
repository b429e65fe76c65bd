"""An account of every landed file: how many of its lines are new, repeated or rejected.

Input: a folder holding ``price_lines``, ``person_lines`` and ``car_lines``,
one row per line of each landed file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.json import parse
from rill.operators import records as R
from rill.plans.cars import CAR_REJECTS_SQL
from rill.plans.people import PERSON_REJECTS_SQL
from rill.plans.prices import PRICE_REJECTS_SQL
from rill.sources.tables import read_table

# DuckDB statement of what the job returns, over the input tables as views.
LANDED_FILES_SQL = " UNION ALL ".join(f"""
SELECT '{kind}' AS kind, file_name, max(modified_at) AS modified_at, count(*) AS n_lines,
       count(*) FILTER (rejected) AS n_rejected, count(*) FILTER (NOT rejected AND place > 1) AS n_repeated,
       count(*) FILTER (NOT rejected AND place = 1) AS n_new
FROM (SELECT *, (file_name, line_no) IN (SELECT (file_name, line_no) FROM ({rejects})) AS rejected,
             row_number() OVER (PARTITION BY line ORDER BY modified_at, file_name, line_no) AS place
      FROM {kind}_lines)
GROUP BY file_name
""" for kind, rejects in [("price", PRICE_REJECTS_SQL), ("person", PERSON_REJECTS_SQL), ("car", CAR_REJECTS_SQL)])


def landed_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file and how many of them were rejected, stood on an earlier line of the kind, or were new.

    A text is new in the file that has its earliest line, so counting the
    distinct texts by that file needs no join of the lines with each other.
    """
    place = ["modified_at", "file_name", "line_no"]

    def lines(kind: str) -> DataFrame:
        return read_table(spark, folder, f"{kind}_lines").select(F.lit(kind).alias("kind"), *place, "line")

    kept = ["kind", *place, "line"]
    cars = lines("car").select(*kept, F.explode(F.array(parse("line"))).alias("json"))  # Parses each line once.
    marked = reduce(DataFrame.unionByName, [
        R.mark_price_lines(lines("price"), keep=kept).select(*kept, (~F.coalesce("strict", F.lit(False))).alias("rejected")),
        R.mark_person_lines(lines("person"), keep=kept).select(*kept, (~F.coalesce("decoded", F.lit(False))).alias("rejected")),
        cars.select(*kept, R.car_reject_reason("json").isNotNull().alias("rejected")),
    ])
    files = marked.groupBy("kind", "file_name").agg(
        F.max("modified_at").alias("modified_at"), F.count(F.lit(1)).alias("n_lines"), F.count_if("rejected").alias("n_rejected"))
    first = marked.where("NOT rejected").groupBy("kind", "line").agg(F.min(F.struct(*place)).alias("first"))
    new = first.groupBy("kind", F.col("first.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("n_new"))
    n_new = F.coalesce("n_new", F.lit(0))
    return files.join(new, ["kind", "file_name"], "left").select(
        "kind", "file_name", "modified_at", "n_lines", "n_rejected",
        (F.col("n_lines") - F.col("n_rejected") - n_new).alias("n_repeated"), n_new.alias("n_new"))
