"""Jobs over landed colon-separated person files.

Input: a folder holding ``person_lines`` (``file_name``, ``modified_at``,
``line_no``, ``line``). Lines decode strictly into eight typed columns;
lines that fail are quarantined with their file and line number. A
*batch* here is the set of lines whose file was modified in the same
second (``batch_start``), the interval at which person files arrive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions import completed_years, epoch_second, second_start
from rill.operators import aggregates as A
from rill.operators import records as R
from rill.operators import transforms as X
from rill.plans import _sql as Q
from rill.plans._common import run_append, run_per_batch
from rill.sources.tables import read_table, stream_table
from rill.streaming import sinks
from rill.streaming.jobs import Run, drain

PERSON_DDL = ("id INT, firstName STRING, middleName STRING, lastName STRING, gender STRING, "
              "birthDate DATE, ssn STRING, salary INT")
REJECT_DDL = "file_name STRING, line_no INT, line STRING"
# The date the ages report is computed for unless another is given.
AGES_AS_OF = dt.date(2024, 3, 8)

# DuckDB statements of what the jobs return, over the input tables as views.
_MARKED_PEOPLE_SQL = f"""
SELECT file_name, line_no, line, date_trunc('second', modified_at) AS batch_start,
       {Q.person_select("line")}
FROM person_lines
"""

DECODED_PEOPLE_SQL = f"""
SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary
FROM ({_MARKED_PEOPLE_SQL}) WHERE decoded
"""

PERSON_REJECTS_SQL = f"SELECT file_name, line_no, line FROM ({_MARKED_PEOPLE_SQL}) WHERE NOT decoded"

# Whole years from birthDate to the as-of date, counted toward zero either way.
_AGE_SQL = """CAST(CASE WHEN d >= b
                 THEN year(d) - year(b) - CASE WHEN (month(d), day(d)) < (month(b), day(b)) THEN 1 ELSE 0 END
                 ELSE -(year(b) - year(d) - CASE WHEN (month(b), day(b)) < (month(d), day(d)) THEN 1 ELSE 0 END)
            END AS INTEGER)"""

PEOPLE_AGES_SQL = f"""
WITH p AS (SELECT firstName, lastName, birthDate AS b, DATE '{AGES_AS_OF.isoformat()}' AS d
           FROM ({DECODED_PEOPLE_SQL}))
SELECT firstName || ' ' || lastName AS fullName, {_AGE_SQL} AS age
FROM p
"""

SALARY_BY_AGE_GROUP_SQL = f"""
WITH p AS (SELECT DISTINCT *, birthDate AS b, DATE '{AGES_AS_OF.isoformat()}' AS d FROM ({DECODED_PEOPLE_SQL}))
SELECT gender, CAST(floor({_AGE_SQL} / 10.0) * 10 AS INTEGER) AS age_group, count(*) AS n_people,
       avg(salary) AS avg_salary, median(salary) AS median_salary
FROM p GROUP BY ALL
"""

SMALL_NAMES_SQL = f"""
SELECT firstName AS name FROM ({DECODED_PEOPLE_SQL})
UNION ALL
SELECT middleName AS name FROM ({DECODED_PEOPLE_SQL})
"""

HIGH_INCOME_SQL = f"SELECT * FROM ({DECODED_PEOPLE_SQL}) WHERE salary > 80000"

BATCH_PEOPLE_COUNT_SQL = f"""
SELECT batch_start, count(*) FILTER (WHERE decoded) AS n_people
FROM ({_MARKED_PEOPLE_SQL}) GROUP BY batch_start
"""

BATCH_FIRST_NAME_COUNTS_SQL = f"""
SELECT batch_start, firstName, count(*) AS count
FROM ({_MARKED_PEOPLE_SQL}) WHERE decoded GROUP BY batch_start, firstName
"""

BATCH_NAME_REDUCE_SQL = f"""
SELECT batch_start, firstName, sum(1)::BIGINT AS total
FROM ({_MARKED_PEOPLE_SQL}) WHERE decoded GROUP BY batch_start, firstName
"""


def people_decode(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Person lines that decode, as eight typed columns; the rest are quarantined."""
    run = Run(spark, "people_decode", run_id)
    marked = R.mark_person_lines(stream_table(spark, folder, "person_lines"),
                                 keep=["file_name", "line_no", "line"])
    kept, rejected = run.output("people"), run.output("rejects")
    drain(sinks.quarantine_sink(marked, F.col("decoded"), kept, rejected,
                                kept_columns=R.PERSON_COLUMNS,
                                rejected_columns=["file_name", "line_no", "line"]),
          run.checkpoint())
    return sinks.read_table(spark, kept, PERSON_DDL)


def person_line_rejects(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The person lines that don't decode, with file and line number."""
    marked = R.mark_person_lines(stream_table(spark, folder, "person_lines"), keep=["file_name", "line_no", "line"])
    return run_append(Run(spark, "person_line_rejects", run_id),
                      marked.where("NOT decoded").select("file_name", "line_no", "line"), REJECT_DDL)


def people_stream(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return R.decode_person_lines(stream_table(spark, folder, "person_lines"), keep=keep)


def people_ages(spark: SparkSession, folder: str, as_of: dt.date = AGES_AS_OF,
                run_id: str | None = None) -> DataFrame:
    """Each person's full name and age in completed years on ``as_of``."""
    run = Run(spark, "people_ages", run_id)
    return run_append(run, X.full_name_and_age(people_stream(spark, folder), as_of), "fullName STRING, age INT")


def salary_by_age_group(spark: SparkSession, folder: str, as_of: dt.date = AGES_AS_OF) -> DataFrame:
    """People, mean and median salary per gender and ten-year age group on ``as_of``.

    A person whose line was sent again counts once. The median is exact;
    each task first counts equal salaries, so a group takes as much memory
    as it has different salaries.
    """
    people = R.decode_person_lines(read_table(spark, folder, "person_lines")).distinct()
    group = (F.floor(completed_years("birthDate", as_of) / 10) * 10).cast("int")
    return people.groupBy("gender", group.alias("age_group")).agg(
        F.count("*").alias("n_people"), F.avg("salary").alias("avg_salary"), F.median("salary").alias("median_salary"))


def people_small_names(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """First and middle name of each person, as two rows."""
    run = Run(spark, "people_small_names", run_id)
    names = X.columns_as_rows(people_stream(spark, folder), ["firstName", "middleName"], alias="name")
    return run_append(run, names, "name STRING")


def high_income_people(spark: SparkSession, folder: str, threshold: int = 80000,
                       run_id: str | None = None) -> DataFrame:
    run = Run(spark, "high_income_people", run_id)
    return run_append(run, X.keep_above(people_stream(spark, folder), "salary", threshold), PERSON_DDL)


def batch_people_count(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Decoded people per one-second batch; 0 for a batch where none decodes."""
    run = Run(spark, "batch_people_count", run_id)
    marked = R.mark_person_lines(stream_table(spark, folder, "person_lines"), keep=["modified_at"])

    def agg(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(second_start("modified_at").alias("batch_start"))
                .agg(F.count_if(F.col("decoded")).alias("n_people")))

    return run_per_batch(run, marked, agg, ["batch_start"], ["n_people"],
                         "batch_start TIMESTAMP, n_people BIGINT")


def batch_first_name_counts(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Count of each exact first name within each one-second batch."""
    run = Run(spark, "batch_first_name_counts", run_id)

    def agg(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(second_start("modified_at").alias("batch_start"), "firstName")
                .agg(F.count(F.lit(1)).alias("count")))

    return run_per_batch(run, people_stream(spark, folder, keep=["modified_at"]), agg,
                         ["batch_start", "firstName"], ["count"],
                         "batch_start TIMESTAMP, firstName STRING, count BIGINT")


def batch_name_reduce(spark: SparkSession, folder: str, run_id: str | None = None, *,
                      combine: Callable[[int, int], int] | None = None) -> DataFrame:
    """(firstName, 1) pairs reduced by key within each one-second batch: summed, or joined by ``combine``."""
    run = Run(spark, "batch_name_reduce", run_id)
    pairs = people_stream(spark, folder, keep=["modified_at"]).select(
        second_start("modified_at").alias("batch_start"), "firstName", F.lit(1).alias("one"))

    keys = ["batch_start", "firstName"]

    def agg(batch: DataFrame) -> DataFrame:
        if combine:
            return A.combine_by_key(batch.withColumnRenamed("one", "total"), keys, "total", combine)
        return batch.groupBy(*keys).agg(F.sum("one").alias("total"))

    return run_per_batch(run, pairs, agg, keys, ["total"], "batch_start TIMESTAMP, firstName STRING, total BIGINT",
                         total=combine and (lambda partials: A.combine_by_key(partials, keys, "total", combine)))


def people_json_batches(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Write each batch of people as JSON lines, one folder per batch second.

    Folders are ``batch=<epoch second>``, whatever micro-batches the people
    came in. Returns the rows read back.
    """
    run = Run(spark, "people_json_batches", run_id)
    people = people_stream(spark, folder, keep=["modified_at"]).select(
        epoch_second("modified_at").alias("batch"), *R.PERSON_COLUMNS)
    root = run.output("json")
    drain(sinks.value_folder_sink(people, root, "batch", fmt="json"), run.checkpoint())
    back = sinks.read_table(spark, root, PERSON_DDL + ", batch BIGINT", fmt="json")
    return back.select(F.timestamp_seconds("batch").alias("batch_start"), *R.PERSON_COLUMNS)
