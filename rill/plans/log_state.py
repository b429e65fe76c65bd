"""Jobs that watch a message log: its current state, how late records arrive, and nodes that fall silent.

Input: a folder holding ``topic_records``, records with Kafka's columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.functions import utf8_text
from rill.sources.tables import read_table, stream_table
from rill.streaming import sinks
from rill.streaming.jobs import Run, drain
from rill.streaming.keyed import KeyedTable

#: Offsets of a partition that are put in order by one task.
OFFSETS_TOGETHER = 1_000_000
#: A node is silent after this time without a heartbeat, unless another is given.
SILENCE = dt.timedelta(minutes=30)

# DuckDB statements of what the jobs return, over the input tables as views.
CURRENT_STATE_SQL = """
SELECT topic, partition, key, value, "offset", timestamp FROM (
    SELECT * FROM topic_records WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) = 1)
WHERE value IS NOT NULL
"""

DELAY_PROFILE_SQL = """
WITH delays AS (
    SELECT topic, greatest(0, coalesce(max(epoch_us(timestamp)) OVER (
        PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - epoch_us(timestamp), 0)) AS delay
    FROM topic_records),
ranked AS (SELECT *, cume_dist() OVER (PARTITION BY topic ORDER BY delay) AS share FROM delays)
SELECT topic, count(*) AS n_records, count(*) FILTER (delay > 0) AS n_late, max(delay) / 1e6 AS max_delay_s,
       min(delay) FILTER (share >= 0.99) / 1e6 AS delay_99_s
FROM ranked GROUP BY topic
"""

NODE_OUTAGES_SQL = f"""
WITH beats AS (SELECT DISTINCT decode(key) AS node, timestamp FROM topic_records
               WHERE topic = 'ops.heartbeat' AND key IS NOT NULL),
pauses AS (SELECT node, timestamp AS outage_start, lead(timestamp) OVER (PARTITION BY node ORDER BY timestamp) AS outage_end,
                  max(timestamp) OVER () AS input_end FROM beats)
SELECT node, outage_start, outage_end FROM pauses
WHERE coalesce(outage_end, input_end) - outage_start > INTERVAL {int(SILENCE.total_seconds())} SECONDS
"""


def topic_current_state(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The latest value of every key of each topic and partition, without the keys that a tombstone deleted.

    Each micro-batch is merged into a stored table by offset. Of a deleted
    key the table holds nothing but the offset, so that an older value that
    is read later stays deleted.
    """
    run = Run(spark, "topic_current_state", run_id)
    state = KeyedTable(spark, run.output("state"), ["topic", "partition", "key"], order="offset")
    versions = stream_table(spark, folder, "topic_records").where("key IS NOT NULL").select(
        "topic", "partition", "key", "offset", "value",
        F.when(F.col("value").isNotNull(), F.col("timestamp")).alias("timestamp"))
    drain(sinks.batch_sink(versions, lambda batch, _: state.merge(batch)), run.checkpoint())
    columns = ["topic", "partition", "key", "value", "offset", "timestamp"]
    if not state.exists():
        return spark.createDataFrame([], versions.select(*columns).schema)
    return state.read(keep_order=True).where("value IS NOT NULL").select(*columns)


def topic_delay_profile(spark: SparkSession, folder: str, percent: int = 99,
                        offsets_together: int = OFFSETS_TOGETHER) -> DataFrame:
    """Per topic, how far records lag behind the latest time that arrived before them in their partition.

    ``delay_<percent>_s`` is the smallest delay that ``percent`` of the
    records don't exceed. A partition is cut into blocks of offsets: the
    latest time before a block comes from the blocks' own maxima, so no
    task puts a whole partition in order. The percentile is exact: it is
    found among whole seconds first, then within one second.
    """
    block = ["topic", "partition", "block"]
    records = read_table(spark, folder, "topic_records").select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("time"),
        F.floor(F.col("offset") / F.lit(offsets_together)).alias("block"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = records.groupBy(*block).agg(F.max("time").alias("latest")).select(
        *block, F.max("latest").over(earlier_blocks).alias("before"))
    in_block = Window.partitionBy(*block).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("before", F.max("time").over(in_block))  # Passes over nulls.
    delays = records.join(before, block).select(
        "topic", F.greatest(F.coalesce(latest - F.col("time"), F.lit(0)), F.lit(0)).alias("delay"))

    counts = delays.groupBy("topic", "delay").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "second", F.floor(F.col("delay") / 1_000_000))
    so_far = Window.partitionBy("topic").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    seconds = counts.groupBy("topic", "second").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("delay") > 0, F.col("n")).otherwise(0)).alias("late"),
        F.max("delay").alias("longest")).withColumn("n_so_far", F.sum("n").over(so_far))
    topics = seconds.groupBy("topic").agg(F.sum("n").alias("n_records"), F.sum("late").alias("n_late"),
                                          F.max("longest").alias("max_delay"))
    topics = topics.withColumn("wanted", F.ceil(F.col("n_records") * percent / 100))
    reached = seconds.join(topics, "topic").where("n_so_far >= wanted AND n_so_far - n < wanted").select(
        "topic", "second", "n_records", "n_late", "max_delay", (F.col("wanted") - F.col("n_so_far") + F.col("n")).alias("still"))
    within = Window.partitionBy("topic").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.join(reached, ["topic", "second"]).withColumn("n_within", F.sum("n").over(within))
            .where("n_within >= still").groupBy("topic", "n_records", "n_late", (F.col("max_delay") / 1e6).alias("max_delay_s"))
            .agg((F.min("delay") / 1e6).alias(f"delay_{percent}_s")))


def node_outages(spark: SparkSession, folder: str, limit: dt.timedelta = SILENCE, topic: str = "ops.heartbeat",
                 run_id: str | None = None) -> DataFrame:
    """When each node fell silent for more than ``limit``, and when it came back (null while it hasn't).

    Each micro-batch leaves the first and last heartbeat of every node and
    stretch of time as long as ``limit``. No pause within a stretch can be
    an outage, so these rows give all outages after any batch, the open
    ones too, whatever order the heartbeats arrived in.
    """
    run = Run(spark, "node_outages", run_id)
    length = limit // dt.timedelta(microseconds=1)
    beats = stream_table(spark, folder, "topic_records").where(
        (F.col("topic") == topic) & F.col("key").isNotNull()).select(utf8_text("key").alias("node"), "timestamp")

    def stretches(batch: DataFrame) -> DataFrame:
        return batch.groupBy("node", F.expr(f"unix_micros(timestamp) div {length}").alias("stretch")).agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))

    drain(sinks.batch_folder_sink(beats, run.output(), transform=stretches), run.checkpoint())
    seen = sinks.read_table(spark, run.output(), "node STRING, stretch BIGINT, first TIMESTAMP, last TIMESTAMP")
    seen = seen.groupBy("node", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    input_end = seen.agg(F.max(F.unix_micros("last"))).first()[0]
    back = F.lead("first").over(Window.partitionBy("node").orderBy("stretch"))
    return (seen.select("node", F.col("last").alias("outage_start"), back.alias("outage_end"))
            .where(F.coalesce(F.unix_micros("outage_end"), F.lit(input_end)) - F.unix_micros("outage_start") > length))
