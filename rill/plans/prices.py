"""Jobs over landed headerless stock price CSV files.

Input: a folder holding ``price_lines`` (``file_name``, ``modified_at``,
``line_no``, ``line``), lines ``TICKER,Mmm d yyyy,price``. Lenient decoding
keeps every non-empty line with bad fields null; strict decoding keeps
only lines whose date and price both read and quarantines the rest.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import BinaryIO

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from rill.operators import records as R
from rill.plans import _sql as Q
from rill.plans._common import empty, run_append, run_complete
from rill.sources.files import landed_after
from rill.sources.tables import read_table, stream_table
from rill.streaming import partitions, sinks
from rill.streaming.jobs import Run, Service, drain, run_every
from rill.streaming.keyed import KeyedTable

PRICE_DDL = "company STRING, date DATE, value DOUBLE"
REJECT_DDL = "file_name STRING, line_no INT, line STRING"
# Files landing strictly after this instant count as new unless another is given.
NEW_FILES_AFTER = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)

# DuckDB statements of what the jobs return, over the input tables as views.
_MARKED_PRICES_SQL = f"""
SELECT file_name, line_no, line, modified_at, {Q.price_select("line")}
FROM price_lines
"""

PRICE_ROWS_SQL = f"SELECT company, date, value FROM ({_MARKED_PRICES_SQL}) WHERE line <> ''"

NEW_PRICE_FILES_SQL = f"""
SELECT company, date, value FROM ({_MARKED_PRICES_SQL})
WHERE strict AND modified_at > TIMESTAMP '{NEW_FILES_AFTER.strftime("%Y-%m-%d %H:%M:%S")}'
"""

PRICE_REJECTS_SQL = f"SELECT file_name, line_no, line FROM ({_MARKED_PRICES_SQL}) WHERE NOT strict"

PRICE_COMPANY_STATS_SQL = f"""
SELECT company, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS sum_value, min(date) AS first_date, max(date) AS last_date
FROM ({PRICE_ROWS_SQL}) WHERE value IS NOT NULL GROUP BY company
"""

PRICE_ROWS_DISTINCT_SQL = f"SELECT DISTINCT company, date, value FROM ({PRICE_ROWS_SQL})"

LATEST_PRICES_SQL = f"""
SELECT company, date, value FROM ({_MARKED_PRICES_SQL}) WHERE strict
QUALIFY row_number() OVER (PARTITION BY company ORDER BY date DESC, modified_at DESC, file_name DESC, line_no DESC) = 1
"""

PRICE_MONTHLY_CHANGES_SQL = f"""
WITH closes AS (
    SELECT company, CAST(date_trunc('month', date) AS DATE) AS month, value AS close
    FROM ({_MARKED_PRICES_SQL}) WHERE strict
    QUALIFY row_number() OVER (PARTITION BY company, date_trunc('month', date)
                               ORDER BY date DESC, modified_at DESC, file_name DESC, line_no DESC) = 1)
SELECT company, month, close,
       close / nullif(lag(close) OVER (PARTITION BY company ORDER BY month), 0) - 1 AS change
FROM closes
"""

_DAILY_PRICES_SQL = f"""
SELECT company, date, value FROM ({_MARKED_PRICES_SQL}) WHERE strict
QUALIFY row_number() OVER (PARTITION BY company, date ORDER BY modified_at DESC, file_name DESC, line_no DESC) = 1
"""

COMPANY_FILES_SQL = f"""
SELECT company, row_number() OVER (PARTITION BY company ORDER BY date) AS line_no, date, value FROM ({_DAILY_PRICES_SQL})
"""

PRICE_DRAWDOWNS_SQL = f"""
WITH falls AS (
    SELECT *, max(value) OVER (PARTITION BY company ORDER BY date) AS high, 1 - value / high AS fall
    FROM ({_DAILY_PRICES_SQL}) WHERE value > 0),
lows AS (SELECT company, date AS low_date, high, fall FROM falls
         QUALIFY row_number() OVER (PARTITION BY company ORDER BY fall DESC, date) = 1)
SELECT company, l.fall AS max_fall,
       max(f.date) FILTER (l.fall > 0 AND f.date <= low_date AND f.value = l.high) AS high_date,
       max(low_date) FILTER (l.fall > 0) AS low_date,
       min(f.date) FILTER (l.fall > 0 AND f.date > low_date AND f.value >= l.high) AS recovered_date
FROM falls f JOIN lows l USING (company) GROUP BY company, l.fall
"""


def price_stream(spark: SparkSession, folder: str) -> DataFrame:
    return R.decode_price_lines(stream_table(spark, folder, "price_lines"))


def price_files_stream(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Every non-empty price line, present or landing later, as (company, date, value)."""
    run = Run(spark, "price_files_stream", run_id)
    return run_append(run, price_stream(spark, folder), PRICE_DDL)


def new_price_files(spark: SparkSession, folder: str, start: dt.datetime = NEW_FILES_AFTER,
                    run_id: str | None = None) -> DataFrame:
    """Strictly decoded lines of files modified strictly after ``start``; the rest are quarantined."""
    run = Run(spark, "new_price_files", run_id)
    lines = landed_after(stream_table(spark, folder, "price_lines"), start)
    marked = R.mark_price_lines(lines, keep=["file_name", "line_no", "line"])
    kept, rejected = run.output("prices"), run.output("rejects")
    drain(sinks.quarantine_sink(marked, F.col("strict"), kept, rejected,
                                kept_columns=R.PRICE_COLUMNS,
                                rejected_columns=["file_name", "line_no", "line"]),
          run.checkpoint())
    return sinks.read_table(spark, kept, PRICE_DDL)


def price_line_rejects(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """All price lines that strict decoding rejects, empty lines included."""
    marked = R.mark_price_lines(stream_table(spark, folder, "price_lines"), keep=["file_name", "line_no", "line"])
    return run_append(Run(spark, "price_line_rejects", run_id),
                      marked.where("NOT coalesce(strict, false)").select("file_name", "line_no", "line"), REJECT_DDL)


def price_company_stats(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Running count, min, max and sum of price, first and last date, per company."""
    run = Run(spark, "price_company_stats", run_id)
    prices = price_stream(spark, folder).filter(F.col("value").isNotNull())
    agg = prices.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.sum("value").alias("sum_value"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return run_complete(run, agg, "company STRING, n_rows BIGINT, min_value DOUBLE, max_value DOUBLE, "
                                  "sum_value DOUBLE, first_date DATE, last_date DATE")


def price_rows_distinct(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Each distinct (company, date, value) once, emitted when first seen.

    Spark keeps the rows seen so far in its state store; with no event time
    to bound them, that state grows with the number of distinct rows.
    """
    run = Run(spark, "price_rows_distinct", run_id)
    return run_append(run, price_stream(spark, folder).dropDuplicates(R.PRICE_COLUMNS), PRICE_DDL)


def keep_latest_prices(spark: SparkSession, folder: str, interval: str = "1 second", run_id: str | None = None,
                       max_files: int = 1000) -> Service:
    """Start a service that keeps each company's latest price in a table.

    Every ``interval`` it takes the files that have landed, at most
    ``max_files`` of them, and merges one row per company into the table. A
    late file with older dates replaces no price.
    """
    run = Run(spark, "latest_price_per_company", run_id)
    store = KeyedTable(spark, run.output("prices"), ["company"], order="_order")
    landed = ["modified_at", "file_name", "line_no"]
    lines = stream_table(spark, folder, "price_lines", max_files_per_trigger=max_files)
    prices = R.mark_price_lines(lines, keep=landed).where("strict").select(
        *R.PRICE_COLUMNS, F.struct("date", *landed).alias("_order"))
    query = run_every(sinks.batch_sink(prices, lambda batch, _: store.merge(batch)), run.checkpoint(), interval)
    return Service(run, query, lambda: store.read().select(*R.PRICE_COLUMNS) if store.exists() else empty(spark, PRICE_DDL))


def latest_price_per_company(spark: SparkSession, folder: str, interval: str = "1 second",
                             run_id: str | None = None) -> DataFrame:
    """Each company's latest price once the service has taken every file that has landed."""
    service = keep_latest_prices(spark, folder, interval, run_id)
    try:
        service.catch_up()
    finally:
        service.stop()
    return service.table()


def price_monthly_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's closing price per month, and its relative change from the company's month before.

    Of several lines for one date, the one that landed last counts. Lines
    are reduced to one per company and month before the months are compared.
    ``change`` is null in the first month and after a close of 0.
    """
    keep = ["modified_at", "file_name", "line_no"]
    marked = R.mark_price_lines(read_table(spark, folder, "price_lines"), keep=keep).where("strict")
    closes = marked.groupBy("company", F.trunc("date", "month").alias("month")).agg(
        F.max_by("value", F.struct("date", *keep)).alias("close"))
    before = F.lag("close").over(Window.partitionBy("company").orderBy("month"))
    return closes.withColumn("change", F.col("close") / F.nullif(before, F.lit(0.0)) - 1)


def daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One price per company and date: of several lines for a date, the one that landed last."""
    keep = ["modified_at", "file_name", "line_no"]
    marked = R.mark_price_lines(read_table(spark, folder, "price_lines"), keep=keep).where("strict")
    return marked.groupBy("company", "date").agg(F.max_by("value", F.struct(*keep)).alias("value"))


def price_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's deepest fall from an earlier high, the dates of both, and when the high was reached again.

    A company has one row per date by then, so each is put in order by one
    task however many lines it has.
    """
    company = Window.partitionBy("company")
    falls = (daily_prices(spark, folder).where("value > 0")
             .withColumn("high", F.max("value").over(company.orderBy("date")))
             .withColumn("fall", 1 - F.col("value") / F.col("high")))
    # The greatest fall, on its first date.
    deepest = F.max(F.struct("fall", (-F.unix_date("date")).alias("day"), "date", "high")).over(company)
    low = F.col("low.date")
    fell = F.col("low.fall") > 0
    return (falls.withColumn("low", deepest).groupBy("company", F.col("low.fall").alias("max_fall"))
            .agg(F.max(F.when(fell & (F.col("date") <= low) & (F.col("value") == F.col("low.high")), F.col("date"))).alias("high_date"),
                 F.max(F.when(fell, low)).alias("low_date"),
                 F.min(F.when(fell & (F.col("date") > low) & (F.col("value") >= F.col("low.high")), F.col("date")))
                 .alias("recovered_date")))


def price_company_files(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write each company's prices to a CSV file of its own under ``path``, a line per date; return what the files hold.

    Lines are ``company,Mmm d yyyy,price`` in order of date. All files
    appear together when the last is done; until then, and if the job
    fails, readers see those of the run before.
    """
    path = path or Run(spark, "price_company_files").output()
    line = F.concat_ws(",", "company", F.date_format("date", "MMM d yyyy"), F.col("value").cast("string"))
    lines = daily_prices(spark, folder).repartition("company").sortWithinPartitions("company", "date").select(
        "company", line.alias("line"))
    partitions.write_partitions(lines, path, _one_file_each)
    files = partitions.published_files(spark, path)
    lines = files.select(F.posexplode(F.split(F.rtrim("text", F.lit("\n")), "\n")).alias("place", "line"))
    fields = F.split("line", ",")
    return lines.select(fields[0].alias("company"), (F.col("place") + 1).alias("line_no"),
                        F.to_date(fields[1], "MMM d yyyy").alias("date"), fields[2].cast("double").alias("value"))


def _one_file_each(rows: Iterator[Row], create: Callable[[str], BinaryIO]) -> None:
    """Write the lines of each company, which come together, to a file that is named after it."""
    for company, lines in groupby(rows, lambda row: row.company):
        # Names may be long or differ in case only, which some file systems don't tell apart.
        digest = hashlib.sha256(company.encode()).hexdigest()[:16]
        with create(f"{re.sub('[^A-Za-z0-9]+', '-', company)[:50]}-{digest}.csv") as out:
            for row in lines:
                out.write(f"{row.line}\n".encode())
