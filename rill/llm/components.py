"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.held import held

#: Links that one task handles.
TASK_LINKS = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of comparable ids; null ids and links of a node
    to itself add nothing. Returns ``node, component`` for every linked node
    but those that are the smallest of their component; an empty table gives
    an empty result.

    Each pass hangs the larger neighbours of every node on its smallest
    neighbour, then does the same among the smaller ones, until each
    component is a star around its smallest node. Only minima are gathered
    per node, so a node with very many links costs no more than its rows.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = held(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before = None
    while (now := _signature(pairs)) != before:
        before, tasks = now, 1 + now[0] // TASK_LINKS
        pairs = pairs.coalesce(tasks)  # few links in many partitions would leave as many small files for each shuffle
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(tasks)
        large = (both.join(lowest, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().coalesce(tasks))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        rest = (large.join(lowest, "u").where(F.col("v") != F.col("m"))
                .select(F.col("v").alias("u"), F.col("m").alias("v")))
        pairs = held(rest.unionByName(lowest.withColumnRenamed("m", "v")).coalesce(tasks).distinct().coalesce(tasks))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
