"""Stateless row operators: projections, filters and explodes.

All take and return DataFrames (static or streaming) and are written with
column expressions, so filters reach the scan and everything stays in
whole-stage code generation. ``apply_python`` is the one exit to Python,
for a caller's opaque per-batch function, and goes through Arrow.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rill.functions import char_length, completed_years, split_keep_inner


def keep_short(df: DataFrame, col: str = "value", max_chars: int = 5) -> DataFrame:
    """Rows whose text has at most ``max_chars`` code points (empty included)."""
    return df.filter(char_length(col) <= max_chars)


def keep_above(df: DataFrame, col: str, threshold: float, *, missing_as: float | None = None) -> DataFrame:
    """Rows whose ``col`` is strictly above ``threshold``.

    With ``missing_as`` a null counts as that value; without it a null row
    is dropped (a comparison with null is not true).
    """
    c = F.col(col) if missing_as is None else F.coalesce(F.col(col), F.lit(missing_as))
    return df.filter(c > F.lit(threshold))


def tokens(df: DataFrame, col: str = "value", *, sep: str = " ", keep: Sequence[str] = (),
           drop_empty: bool = False, alias: str = "word") -> DataFrame:
    """One row per token of ``col``, split as Java's ``String.split``.

    Leading and inner empty tokens are kept unless ``drop_empty``.
    """
    out = df.select(*keep, F.explode(split_keep_inner(col, sep)).alias(alias))
    return out.filter(F.col(alias) != F.lit("")) if drop_empty else out


def columns_as_rows(df: DataFrame, cols: Sequence[str], *, alias: str = "name",
                    keep: Sequence[str] = ()) -> DataFrame:
    """One row per listed column of every row, in order, duplicates kept."""
    return df.select(*keep, F.explode(F.array(*[F.col(c) for c in cols])).alias(alias))


def full_name_and_age(df: DataFrame, as_of: dt.date | Column | None = None, *,
                      first: str = "firstName", last: str = "lastName",
                      birth: str = "birthDate") -> DataFrame:
    """``fullName`` (first, a space, last) and ``age`` in completed years on ``as_of``.

    ``as_of`` defaults to the current date of the query.
    """
    when = F.current_date() if as_of is None else as_of
    return df.select(F.concat_ws(" ", F.col(first), F.col(last)).alias("fullName"),
                     completed_years(birth, when).alias("age"))


def apply_python(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: T.StructType | str) -> DataFrame:
    """Apply an opaque pandas function to every Arrow batch of ``df``.

    For logic that column expressions cannot state. Works on streams too.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)

    return df.mapInPandas(run, schema)
