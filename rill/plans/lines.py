"""Jobs over received text lines.

Input: a folder holding ``text_lines`` (``received_at``, ``channel``,
``value``): lines typed into sockets or dropped as text files, in arrival
order or not. Running aggregates cover every line so far and are re-emitted
after each batch; per-batch jobs treat the lines received in the same
second (``batch_start``) as one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions import epoch_second, lenient_int, second_start
from rill.operators import aggregates as A
from rill.operators import transforms as X
from rill.plans import _sql as Q
from rill.plans._common import run_append, run_complete, run_per_batch
from rill.sources.tables import stream_table
from rill.streaming import sinks
from rill.streaming.jobs import Run, drain
from rill.streaming.keyed import KeyedTable
from rill.streaming.topics import topic_sink


#: Text that a task splits into words and counts.
TASK_BYTES = 8 << 20

# DuckDB statements of what the jobs return, over the input tables as views.
SHORT_LINES_SQL = "SELECT value FROM text_lines WHERE length(value) <= 5"

LINE_COUNT_SQL = "SELECT count(*) AS lineCount FROM text_lines"

_NUMBERS_SQL = f"SELECT {Q.lenient_int('value')} AS n FROM text_lines"

NUMBER_SUM_SQL = f"SELECT sum(n)::BIGINT AS agg_so_far FROM ({_NUMBERS_SQL})"

NUMBER_STATS_SQL = f"""
SELECT count(n) AS n_numbers, min(n) AS min_value, max(n) AS max_value, avg(n)::DOUBLE AS avg_value
FROM ({_NUMBERS_SQL})
"""

NAME_COUNTS_SQL = "SELECT value AS name, count(*) AS count FROM text_lines GROUP BY value"

_TOKENS_SQL = f"""
SELECT date_trunc('second', received_at) AS batch_start, unnest({Q.java_tokens("value")}) AS word
FROM text_lines
"""

WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS_SQL}) WHERE word <> '' GROUP BY word"

WORD_BATCHES_SQL = f"SELECT batch_start, word FROM ({_TOKENS_SQL})"

BATCH_WORD_COUNTS_SQL = f"""
SELECT batch_start, word, count(*) AS count FROM ({_TOKENS_SQL}) WHERE word <> '' GROUP BY batch_start, word
"""


def lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "text_lines")


def short_lines(spark: SparkSession, folder: str, max_chars: int = 5, run_id: str | None = None) -> DataFrame:
    """Lines of at most ``max_chars`` code points, appended as they arrive."""
    run = Run(spark, "short_lines", run_id)
    return run_append(run, X.keep_short(lines_stream(spark, folder), "value", max_chars).select("value"),
                      "value STRING")


def running_line_count(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    run = Run(spark, "running_line_count", run_id)
    return run_complete(run, A.running_count(lines_stream(spark, folder), "lineCount"), "lineCount BIGINT")


def running_number_sum(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Running sum of the lines that read as lenient integers."""
    run = Run(spark, "running_number_sum", run_id)
    agg = A.running_aggregate(lines_stream(spark, folder), lenient_int("value"), F.sum, "agg_so_far")
    return run_complete(run, agg, "agg_so_far BIGINT")


def running_number_stats(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Running count, min, max and mean of the lines that read as lenient integers."""
    run = Run(spark, "running_number_stats", run_id)
    n = lenient_int("value")
    agg = lines_stream(spark, folder).agg(
        F.count(n).alias("n_numbers"), F.min(n).alias("min_value"),
        F.max(n).alias("max_value"), F.avg(n).alias("avg_value"))
    return run_complete(run, agg, "n_numbers BIGINT, min_value INT, max_value INT, avg_value DOUBLE")


def running_name_counts(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Running count of each exact line."""
    run = Run(spark, "running_name_counts", run_id)
    agg = A.group_count(lines_stream(spark, folder), [F.col("value").alias("name")], "count")
    return run_complete(run, agg, "name STRING, count BIGINT")


def running_name_counts_update(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Per-line counts in update mode, upserted by name into a keyed table.

    Only the names a batch changed are emitted and merged, so a batch costs
    what it touched rather than the whole table.
    """
    run = Run(spark, "running_name_counts_update", run_id)
    store = KeyedTable(spark, run.output("store"), ["name"])
    agg = A.group_count(lines_stream(spark, folder), [F.col("value").alias("name")], "count")
    drain(sinks.batch_sink(agg, lambda batch, batch_id: store.merge(batch), mode="update"), run.checkpoint())
    if not store.exists():
        return spark.createDataFrame([], "name STRING, count BIGINT")
    return store.read().select("name", "count")


def running_word_counts(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Running count of each word, words split at single spaces, empty ones dropped."""
    run = Run(spark, "running_word_counts", run_id)
    words = X.tokens(lines_stream(spark, folder), "value", drop_empty=True)
    return run_complete(run, A.group_count(words, ["word"], "count"), "word STRING, count BIGINT")


def word_batches_to_text(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Write each batch's words as text, one folder per batch second, one token per line.

    Folders are ``batch=<epoch second>``. A second's lines may arrive in
    several micro-batches; a second without input gets no folder.
    """
    run = Run(spark, "word_batches_to_text", run_id)
    words = X.tokens(lines_stream(spark, folder), "value", keep=[epoch_second("received_at").alias("batch")])
    root = run.output("text")
    drain(sinks.value_folder_sink(words.select("word", "batch"), root, "batch", fmt="text"), run.checkpoint())
    back = sinks.read_value_text(spark, root, "batch", "BIGINT")
    return back.select(F.timestamp_seconds("batch").alias("batch_start"), F.col("value").alias("word"))


def batch_word_counts(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Count of each non-empty word within each one-second batch."""
    run = Run(spark, "batch_word_counts", run_id)

    def agg(batch: DataFrame) -> DataFrame:
        words = X.tokens(_spread(batch), "value", drop_empty=True, keep=[second_start("received_at").alias("batch_start")])
        return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))

    return run_per_batch(run, lines_stream(spark, folder).select("received_at", "value"), agg, ["batch_start", "word"], ["count"],
                         "batch_start TIMESTAMP, word STRING, count BIGINT")


def _spread(lines: DataFrame) -> DataFrame:
    """``lines`` in as many partitions as their text calls for.

    A small file can hold very many words. Most are new to their second, so
    a task that counts the words of a file holds nearly all of them.
    """
    tasks = -(-(lines.agg(F.sum(F.octet_length("value"))).first()[0] or 0) // TASK_BYTES)
    return lines.repartition(tasks) if tasks > lines.rdd.getNumPartitions() else lines


def lines_upper_to_kafka(spark: SparkSession, folder: str, *, topic: str = "lines-upper",
                         bootstrap_servers: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish every line upper-cased (full Unicode rules) with a null key."""
    run = Run(spark, "lines_upper_to_kafka", run_id)
    recs = lines_stream(spark, folder).select(F.lit(None).cast("string").alias("key"),
                                              F.upper("value").alias("value"))
    out = run.output("topic")
    drain(topic_sink(recs, topic, bootstrap_servers=bootstrap_servers, archive_path=out), run.checkpoint())
    return sinks.read_table(spark, out, "key STRING, value STRING")
