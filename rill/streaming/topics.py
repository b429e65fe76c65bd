"""Publishing records to a message-log topic.

Records are shaped as ``key`` and ``value`` text columns (``key`` may be
null). :func:`topic_sink` sends them to Kafka when ``bootstrap_servers`` is
given, one producer per task as Spark's Kafka sink does. Without servers it
appends them, with the topic name, to a Parquet topic archive; the archive
is also what a later job replays with :mod:`rill.sources.log`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def topic_sink(records: DataFrame, topic: str, *, bootstrap_servers: str | None = None,
               archive_path: str | None = None) -> DataStreamWriter:
    shaped = records.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if bootstrap_servers:
        return (shaped.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).outputMode("append"))
    if not archive_path:
        raise ValueError("give bootstrap_servers or archive_path")
    return (shaped.withColumn("topic", F.lit(topic)).writeStream.format("parquet")
            .option("path", archive_path).outputMode("append"))
