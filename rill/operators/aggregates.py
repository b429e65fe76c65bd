"""Running and per-batch aggregates.

*Running* aggregates cover everything a stream has delivered so far; on a
stream they keep their groups in Spark's state store and are emitted in
complete or update mode. *Per-batch* aggregates restart with every
micro-batch; they are stateless and run inside ``foreachBatch`` (see
:func:`per_batch`). All of them combine map-side before the shuffle, so a
key holding a large share of the rows still costs one partial row per
input partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def running_count(df: DataFrame, alias: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def running_aggregate(df: DataFrame, value: Column | str, fn: Callable[[Column], Column],
                      alias: str) -> DataFrame:
    """Apply a caller-chosen aggregate (``F.sum``, ``F.max``...) to ``value``."""
    v = F.col(value) if isinstance(value, str) else value
    return df.agg(fn(v).alias(alias))


def group_count(df: DataFrame, keys: Sequence[Column | str], alias: str = "count") -> DataFrame:
    """Rows per group; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: Column | str,
                  fn: Callable[[Column], Column], alias: str) -> DataFrame:
    """Combine the values of equal keys with ``fn`` (``F.sum`` for addition)."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(fn(v).alias(alias))


def per_batch(agg: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], DataFrame]:
    """Turn a static aggregate into one over a single micro-batch, tagged
    with its ``batch_id``."""

    def run(batch: DataFrame, batch_id: int) -> DataFrame:
        return agg(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))

    return run


def sum_partials(partials: DataFrame, keys: Sequence[str], counts: Sequence[str], batches: int | None = None) -> DataFrame:
    """Add up per-batch partial counts of the same keys.

    A data-defined batch (rows of the same second, say) may reach the job in
    several micro-batches; its final count is the sum of their partials.
    ``batches`` says how many micro-batches they come from, if known: one
    has a single row per key, so its partials are the sums.
    """
    if batches == 1:
        return partials.select(*keys, *[F.col(c).cast("long").alias(c) for c in counts])
    return partials.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts])


#: Keys that a task holds while it combines; with more it hands on what it has and begins anew.
HELD_KEYS = 100_000


def combine_by_key(df: DataFrame, keys: Sequence[str], value: str, fn: Callable[[Any, Any], Any]) -> DataFrame:
    """Combine the values of equal keys with a caller's own Python function.

    For what Spark's aggregates cannot state. ``fn`` must give the same
    result in any order and grouping. Each partition combines its rows
    first, so a key that holds most of the rows sends one value per
    partition (one more for every ``HELD_KEYS`` other keys there). Nulls
    are left out; a key that has only nulls gets null. A null key is a key.
    """
    def joined(a: Any, b: Any) -> Any:
        return b if a is None else a if b is None else fn(a, b)

    def within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, schema = {}, None
        for batch in batches:
            schema = batch.schema
            for *key, new in _rows(batch):
                key = tuple(key)
                held[key] = joined(held.get(key), new)
            if len(held) >= HELD_KEYS:
                yield _batch(((*key, v) for key, v in held.items()), schema)
                held = {}
        if held:
            yield _batch(((*key, v) for key, v in held.items()), schema)

    def across_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, schema = None, None
        for batch in batches:
            schema, done = batch.schema, []
            for key, rows in groupby(_rows(batch), lambda row: row[:-1]):
                total = reduce(joined, (row[-1] for row in rows))
                if last and last[:-1] == key:
                    total = joined(last[-1], total)
                elif last:
                    done.append(last)
                last = (*key, total)
            yield _batch(done, schema)
        if last:
            yield _batch([last], schema)

    pairs = df.select(*keys, value)
    partials = pairs.mapInArrow(within_partition, pairs.schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(across_partitions, pairs.schema)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _batch(rows: Iterator[tuple] | list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
