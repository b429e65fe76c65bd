"""Jobs over landed car JSON lines.

Input: a folder holding ``car_lines`` (``file_name``, ``modified_at``,
``line_no``, ``line``: one row per line of each landed JSON-lines file) and
``car_registry`` (``Name``, ``Horsepower``: the current keyed store). Each
job streams the lines, decodes them strictly by the nine-field car schema,
and delivers to its sink; the function returns the sink's content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rill.functions.json import parse
from rill.operators import aggregates as A
from rill.operators import records as R
from rill.operators import transforms as X
from rill.plans import _sql as Q
from rill.plans._common import run_append, run_complete
from rill.sources.tables import read_table, stream_table
from rill.streaming import jdbc, rows, sinks
from rill.streaming.closing import EndOfInput, drain_and_close
from rill.streaming.jobs import Run, drain
from rill.streaming.keyed import KeyedTable
from rill.streaming.topics import topic_sink

LINE_KEYS = ["file_name", "modified_at", "line_no"]
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# DuckDB statements of what the jobs return, over the input tables as views.
DECODED_CARS_SQL = f"""
SELECT {Q.json_columns("line", Q.CAR_FIELDS)}
FROM car_lines
WHERE {Q.not_blank("line")}
"""

CAR_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM (
  SELECT file_name, line_no, line,
         CASE WHEN NOT {Q.is_object("line")} THEN 'not_json'
              WHEN {Q.json_kind("line", "Name")} IS DISTINCT FROM 'VARCHAR' THEN 'no_name'
              WHEN {" OR ".join(Q.json_wrong_type("line", k, t) for k, t in Q.CAR_FIELDS[1:])} THEN 'bad_type'
         END AS reason
  FROM car_lines)
WHERE reason IS NOT NULL
"""

CAR_NAMES_SQL = f"SELECT Name FROM ({DECODED_CARS_SQL})"

POWERFUL_CARS_SQL = f"SELECT * FROM ({DECODED_CARS_SQL}) WHERE coalesce(Horsepower, 0) > 140"

AVG_POWERFUL_HORSEPOWER_SQL = f"""
SELECT avg(Horsepower)::DOUBLE AS avg_horsepower FROM ({DECODED_CARS_SQL}) WHERE coalesce(Horsepower, 0) > 140
"""

CARS_BY_ORIGIN_SQL = f"SELECT Origin, count(*) AS count FROM ({DECODED_CARS_SQL}) GROUP BY Origin"

CARS_TABLE_SQL = DECODED_CARS_SQL

CARS_PER_ORIGIN_WINDOW_SQL = f"""
SELECT CAST(time_bucket(INTERVAL 1 DAY, modified_at AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01') AT TIME ZONE 'UTC' AS TIMESTAMPTZ) AS window_start,
       window_start + INTERVAL 1 DAY AS window_end, Origin, count(*) AS count
FROM (SELECT modified_at, {Q.json_field("line", "Origin", "string")} AS Origin FROM car_lines WHERE {Q.not_blank("line")})
GROUP BY window_start, Origin
"""

HORSEPOWER_STORE_SQL = f"""
WITH fed AS (
  SELECT {Q.json_field("line", "Name", "string")} AS Name,
         {Q.json_field("line", "Horsepower", "bigint")} AS Horsepower,
         modified_at, file_name, line_no
  FROM car_lines WHERE {Q.not_blank("line")}),
latest AS (
  SELECT Name, Horsepower FROM fed
  WHERE Name IS NOT NULL AND (Horsepower IS NULL OR Horsepower BETWEEN {-(2**31)} AND {2**31 - 1})
  QUALIFY row_number() OVER (PARTITION BY Name ORDER BY modified_at DESC, file_name DESC, line_no DESC) = 1)
SELECT Name, CAST(Horsepower AS INTEGER) AS Horsepower FROM latest
UNION ALL
SELECT Name, Horsepower FROM car_registry WHERE Name NOT IN (SELECT Name FROM latest)
"""

CAR_CATALOG_SQL = f"""
SELECT lower(trim(Name, ' ')) AS Name, count(*) AS n_records,
       {", ".join(f"""arg_max({k}, (modified_at, file_name, line_no)) FILTER ({f"trim({k}, ' ') <> ''" if k in ("Year", "Origin")
                      else f"{k} IS NOT NULL"}) AS {k}""" for k, _ in Q.CAR_FIELDS[1:])}
FROM (SELECT modified_at, file_name, line_no, {Q.json_columns("line", Q.CAR_FIELDS)} FROM car_lines WHERE {Q.not_blank("line")})
WHERE trim(Name, ' ') <> '' GROUP BY lower(trim(Name, ' '))
"""


def car_stream(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """Decoded cars as a stream."""
    return R.decode_car_lines(stream_table(spark, folder, "car_lines"), keep=keep)


def car_records_decode(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Every non-blank car line as one typed car row."""
    run = Run(spark, "car_records_decode", run_id)
    return run_append(run, R.conform(car_stream(spark, folder), R.CAR_SCHEMA), R.CAR_SCHEMA)


def car_line_rejects(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Car lines set aside with ``not_json``, ``no_name`` or ``bad_type``."""
    run = Run(spark, "car_line_rejects", run_id)
    # As the one element of an array, the parsed line is computed once; a plain column would be copied into the filter.
    lines = stream_table(spark, folder, "car_lines").select("file_name", "line_no", "line",
                                                            F.explode(F.array(parse("line"))).alias("json"))
    rejects = lines.withColumn("reason", R.car_reject_reason("json")).where("reason IS NOT NULL").drop("json")
    return run_append(run, rejects, "file_name STRING, line_no INT, line STRING, reason STRING")


def car_names(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    run = Run(spark, "car_names", run_id)
    return run_append(run, car_stream(spark, folder).select("Name"), "Name STRING")


def powerful_cars(spark: SparkSession, folder: str, threshold: float = 140, run_id: str | None = None) -> DataFrame:
    """Cars above ``threshold`` horsepower, a missing horsepower counting as 0."""
    run = Run(spark, "powerful_cars", run_id)
    cars = X.keep_above(car_stream(spark, folder), "Horsepower", threshold, missing_as=0)
    return run_append(run, cars, R.CAR_SCHEMA)


def avg_powerful_horsepower(spark: SparkSession, folder: str, threshold: float = 140,
                            run_id: str | None = None) -> DataFrame:
    """Running mean horsepower of the cars above ``threshold`` (null while none)."""
    run = Run(spark, "avg_powerful_horsepower", run_id)
    cars = X.keep_above(car_stream(spark, folder), "Horsepower", threshold, missing_as=0)
    agg = A.running_aggregate(cars, "Horsepower", F.avg, "avg_horsepower")
    return run_complete(run, agg, "avg_horsepower DOUBLE")


def cars_by_origin(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Running count of cars per exact ``Origin`` text; null is its own group."""
    run = Run(spark, "cars_by_origin", run_id)
    agg = A.group_count(car_stream(spark, folder), ["Origin"], "count")
    return run_complete(run, agg, "Origin STRING, count BIGINT")


def cars_per_origin_window(spark: SparkSession, folder: str, length: str = "1 day", delay: str = "7 days",
                           run_id: str | None = None) -> DataFrame:
    """Cars per origin and window of their file's landing, each window once, after it closed.

    A window closes, and its state goes, when a file landed ``delay`` after
    its end, or at the end of the input. Windows are counted from 1970 in
    UTC.
    """
    run = Run(spark, "cars_per_origin_window", run_id)
    end = EndOfInput(run, car_stream(spark, folder, keep=["modified_at"]).select("modified_at", "Origin"), "modified_at")
    counts = (end.rows().withWatermark("modified_at", delay)
              .groupBy(F.window("modified_at", length).alias("window"), "Origin").agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "Origin", "count"))
    drain_and_close(sinks.append_sink(counts, run.output()), run.checkpoint(), end)
    return sinks.read_table(spark, run.output(), "window_start TIMESTAMP, window_end TIMESTAMP, Origin STRING, count BIGINT")


def car_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per car model, each field with the latest value that is known for it.

    Names that differ in case or surrounding spaces only are one model.
    Null and blank text are not known values. Every field is reduced before
    the shuffle, so a model with most of the records costs a row per task.
    """
    cars = R.decode_car_lines(read_table(spark, folder, "car_lines"), keep=LINE_KEYS)
    order = F.struct("modified_at", "file_name", "line_no")

    def latest(field: T.StructField) -> Column:
        value = F.col(field.name)
        known = F.trim(value) != "" if isinstance(field.dataType, T.StringType) else value.isNotNull()
        return F.max_by(value, F.when(known, order)).alias(field.name)

    fields = [f for f in R.CAR_SCHEMA.fields if f.name != "Name"]
    return (cars.where("trim(Name) <> ''").groupBy(F.lower(F.trim("Name")).alias("model"))
            .agg(F.count(F.lit(1)).alias("n_records"), *[latest(f) for f in fields]).withColumnRenamed("model", "Name"))


def local_database(run: Run) -> str:
    """The URL of an embedded database in the run's folder, which only a session on a local master can use."""
    if not run.spark.sparkContext.master.startswith("local"):
        raise ValueError("pass the URL of a database that every executor reaches")
    base = run.path("db")
    base = base[len("file:"):] if base.startswith("file:") else base
    return f"jdbc:derby:{base};create=true"


def cars_to_jdbc(spark: SparkSession, folder: str, *, url: str | None = None,
                 table: str = "cars", run_id: str | None = None) -> DataFrame:
    """Append every batch of cars, nine columns, to a relational table.

    ``url`` defaults to an embedded Derby database in the run folder, which
    only a local-mode session can reach; on a cluster pass the URL of the
    database every executor can reach.
    """
    run = Run(spark, "cars_to_jdbc", run_id)
    url = url or local_database(run)
    drain(jdbc.append_sink(car_stream(spark, folder), url, table), run.checkpoint())
    return jdbc.read(spark, url, table, split_by="Weight_in_lbs").select(
        *[F.col(f.name).cast(f.dataType) for f in R.CAR_SCHEMA.fields])


def cars_to_jdbc_idempotent(spark: SparkSession, folder: str, *, url: str | None = None,
                            table: str = "cars_tagged", query_id: str = "cars-to-jdbc",
                            run_id: str | None = None) -> DataFrame:
    """Append cars tagged with ``query_id`` and ``batch_id``; a retried batch replaces its rows."""
    run = Run(spark, "cars_to_jdbc_idempotent", run_id)
    url = url or local_database(run)
    drain(jdbc.replace_batch_sink(car_stream(spark, folder), url, table, query_id), run.checkpoint())
    return jdbc.read(spark, url, table, split_by="Weight_in_lbs").select(
        *[F.col(f.name).cast(f.dataType) for f in R.CAR_SCHEMA.fields],
        F.col("query_id").cast("string"), F.col("batch_id").cast("long"))


def horsepower_updates(cars: DataFrame, order: list[str]) -> DataFrame:
    """(Name, Horsepower, order) rows that may be applied to the store.

    Null names are rejected, and so is a horsepower that does not fit an
    INT column; a null horsepower is applied as null.
    """
    hp = F.col("Horsepower")
    fits = hp.isNull() | hp.between(INT_MIN, INT_MAX)
    return (cars.filter(F.col("Name").isNotNull() & fits)
            .select("Name", hp.cast("int").alias("Horsepower"),
                    F.struct(*[F.col(c) for c in order]).alias("_order")))


def merge_into_registry(spark: SparkSession, run: Run, registry: DataFrame, cars: DataFrame, order: list[str],
                        order_type: str) -> DataFrame:
    """Merge each batch of a stream of ``cars`` into a keyed copy of ``registry``; return the store.

    Rows that may not be applied are dropped from the decoded batch. A
    filter on the stream would move in front of the decoder, and each
    column it names would then parse the JSON text of every record anew.
    """
    store = KeyedTable(spark, run.output("store"), ["Name"], order="_order")
    if not store.exists():
        store.create(registry.select("Name", F.col("Horsepower").cast("int"),
                                     F.lit(None).cast(order_type).alias("_order")))
    decoded = cars.select("Name", "Horsepower", *order)
    drain(sinks.batch_sink(decoded, lambda batch, batch_id: store.merge(horsepower_updates(batch, order))), run.checkpoint())
    return store.read()


def car_horsepower_upsert(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The car store after merging every car's horsepower, latest line winning."""
    run = Run(spark, "car_horsepower_upsert", run_id)
    cars = car_stream(spark, folder, keep=LINE_KEYS)
    order_type = "struct<modified_at:timestamp,file_name:string,line_no:int>"
    return merge_into_registry(spark, run, read_table(spark, folder, "car_registry"), cars,
                               ["modified_at", "file_name", "line_no"], order_type)


def car_horsepower_upsert_rows(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The same store, written one row at a time with bound parameters."""
    run = Run(spark, "car_horsepower_upsert_rows", run_id)
    db = run.path("store.sqlite")
    import os

    os.makedirs(os.path.dirname(db[len("file:"):] if db.startswith("file:") else db), exist_ok=True)
    connect = rows.sqlite_connect(db)
    order = [("o_modified", "INTEGER"), ("o_file", "TEXT"), ("o_line", "INTEGER")]
    rows.create_keyed_table(connect, "cars", "Name", [("Horsepower", "INTEGER")], order)
    writer = rows.KeyedRowWriter(connect, "cars", "Name", ["Horsepower"], [o for o, _ in order])
    registry = read_table(spark, folder, "car_registry").select(
        "Name", F.col("Horsepower").cast("int"),
        F.lit(None).cast("long").alias("o_modified"), F.lit(None).cast("string").alias("o_file"),
        F.lit(None).cast("int").alias("o_line"))
    registry.foreachPartition(_write_partition(writer))
    hp = F.col("Horsepower")
    feed = (car_stream(spark, folder, keep=LINE_KEYS)
            .filter(hp.isNull() | hp.between(INT_MIN, INT_MAX))
            .select("Name", hp.cast("int").alias("Horsepower"),
                    F.unix_micros("modified_at").alias("o_modified"), F.col("file_name").alias("o_file"),
                    F.col("line_no").alias("o_line")))
    drain(feed.writeStream.foreach(writer), run.checkpoint())
    return rows.read_sqlite_table(spark, db, "cars", "Name STRING, Horsepower INT")


def _write_partition(writer: rows.KeyedRowWriter):
    def write(it) -> None:
        writer.open(0, 0)
        error = None
        try:
            for row in it:
                writer.process(row)
        except Exception as e:
            error = e
            raise
        finally:
            writer.close(error)

    return write


def cars_to_kafka_keyed(spark: SparkSession, folder: str, *, topic: str = "cars",
                        bootstrap_servers: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish each car: key the upper-cased name, value the name."""
    run = Run(spark, "cars_to_kafka_keyed", run_id)
    recs = car_stream(spark, folder).select(F.upper("Name").alias("key"), F.col("Name").alias("value"))
    out = run.output("topic")
    drain(topic_sink(recs, topic, bootstrap_servers=bootstrap_servers, archive_path=out), run.checkpoint())
    return sinks.read_table(spark, out, "key STRING, value STRING")


def cars_to_kafka_json(spark: SparkSession, folder: str, *, topic: str = "cars-json",
                       bootstrap_servers: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish each car keyed by name, the value the whole record as JSON."""
    run = Run(spark, "cars_to_kafka_json", run_id)
    recs = car_stream(spark, folder).select(
        F.col("Name").alias("key"), F.to_json(F.struct(*R.CAR_COLUMNS)).alias("value"))
    out = run.output("topic")
    drain(topic_sink(recs, topic, bootstrap_servers=bootstrap_servers, archive_path=out), run.checkpoint())
    return sinks.read_table(spark, out, "key STRING, value STRING")
