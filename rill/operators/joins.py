"""Equi-joins between tables and streams, with side-prefixed columns.

Both sides' columns are renamed ``<prefix>_<column>`` before joining, so a
result never holds two ``id`` or two ``name`` columns and can go to any
file sink. The join strategy is left to Spark: a static side small enough
by its measured size is broadcast (AQE re-plans static joins at runtime),
anything larger is shuffled on the key.

What Spark allows in append mode: a stream joins a static table as inner,
left outer, left semi or left anti without keeping state. Two streams
join as inner without watermarks (both sides kept in state for ever), and
as outer or semi when both sides carry watermarks and the condition
bounds the time distance, which also bounds the state.

Spark re-plans skewed joins of tables only. Where two streams meet on a key
that very many left rows share, :func:`spread` deals those rows to several
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in df.columns])


def join_on(left: DataFrame, right: DataFrame, left_key: str, right_key: str, *,
            how: str = "inner") -> DataFrame:
    """Join on ``left_key == right_key``; null keys never match."""
    return left.join(right, left[left_key] == right[right_key], how)


#: Tasks that the left rows of one key are dealt to in a join of two streams.
PARTS = 8


def spread(left: DataFrame, right: DataFrame, parts: int = PARTS) -> tuple[DataFrame, DataFrame]:
    """Both sides with a part number to join on besides the key: ``left_part`` and ``right_part``.

    A left row gets one part by a hash of its columns, a right row is
    repeated for all of them, so each pair meets exactly once. Made for a
    small right side; its state grows by the number of parts.
    """
    part = F.pmod(F.xxhash64(*left.columns), F.lit(parts)).cast("int")
    return (left.withColumn("left_part", part),
            right.withColumn("right_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))


def join_within(left: DataFrame, right: DataFrame, left_key: str, right_key: str, *,
                left_time: str, right_time: str, within: str, left_delay: str, right_delay: str,
                how: str = "left", parts: int = PARTS) -> DataFrame:
    """Stream-stream join on a key and a bounded time distance.

    A right row matches when its time lies at most ``within`` before or
    after the left row's. Both sides are watermarked, so state is dropped
    once no later row can match, and outer joins emit unmatched rows when
    the watermark passes them. Left rows of one key are spread over
    ``parts`` tasks. Rows without a key match nothing; keep them out of an
    outer join, where they would all wait in one task.
    """
    lw, rw = spread(left.withWatermark(left_time, left_delay), right.withWatermark(right_time, right_delay), parts)
    cond = ((lw[left_key] == rw[right_key]) & (lw["left_part"] == rw["right_part"])
            & (rw[right_time] >= lw[left_time] - F.expr(f"INTERVAL {within}"))
            & (rw[right_time] <= lw[left_time] + F.expr(f"INTERVAL {within}")))
    return lw.join(rw, cond, how).drop("left_part", "right_part")
