"""Decoders that turn raw lines into typed records.

Each decoder is a column-expression ``select`` over a DataFrame holding a
text column, so it runs the same on static tables, file streams and
message-log values, entirely inside the JVM.

* JSON lines are decoded strictly by a declared schema
  (:mod:`rill.functions.json`): exact keys, wrong JSON types null,
  non-objects all null, blank lines dropped.
* Delimited lines are split without quoting. Person lines decode strictly:
  a line that does not decode is flagged so a job can quarantine it.
  Price lines decode leniently (bad fields null) and also carry a strict
  verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rill.functions import (
    decimal_number,
    field,
    is_blank,
    iso_date,
    month_day_year,
    split_all,
    strict_int,
)
from rill.functions import json as J



def _record(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
CAR_SCHEMA = _record(("Name", _S), ("Miles_per_Gallon", _D), ("Cylinders", _L), ("Displacement", _D),
                     ("Horsepower", _L), ("Weight_in_lbs", _L), ("Acceleration", _D), ("Year", _S),
                     ("Origin", _S))
PERSON_SCHEMA = _record(("id", _I), ("firstName", _S), ("middleName", _S), ("lastName", _S),
                        ("gender", _S), ("birthDate", T.DateType()), ("ssn", _S), ("salary", _I))
PRICE_SCHEMA = _record(("company", _S), ("date", T.DateType()), ("value", _D))
BAND_SCHEMA = _record(("id", _L), ("name", _S), ("hometown", _S), ("year", _L))
PLAYER_SCHEMA = _record(("id", _L), ("name", _S), ("guitars", T.ArrayType(_L, True)), ("band", _L))

CAR_COLUMNS = [f.name for f in CAR_SCHEMA.fields]
PERSON_COLUMNS = [f.name for f in PERSON_SCHEMA.fields]
PRICE_COLUMNS = [f.name for f in PRICE_SCHEMA.fields]

_V = "__json"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind rows to a record type by name; raise if a column is missing.

    ``DataFrame.to`` would silently add a missing nullable column, which
    hides an upstream mistake, so names are checked first. Lookup ignores
    case, as Spark's resolution does.
    """
    have = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise ValueError(f"rows lack the record columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# JSON lines --------------------------------------------------------------

def decode_json_lines(df: DataFrame, schema: T.StructType, *, line: str = "line",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Decode each non-blank JSON line into the columns of ``schema``.

    ``keep`` names input columns to carry along (file name, offsets...).
    """
    parsed = df.filter(~is_blank(line)).select(*keep, J.parse(line).alias(_V))
    v = F.col(_V)
    return parsed.select(*keep, *[J.typed_member(v, f.name, f.dataType).alias(f.name) for f in schema.fields])


def decode_car_lines(df: DataFrame, *, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Car JSON lines to the nine declared car columns."""
    return decode_json_lines(df, CAR_SCHEMA, line=line, keep=keep)


def car_reject_reason(parsed: Column | str) -> Column:
    """Why a car line, parsed as JSON, is not a usable record; null when it is.

    ``not_json`` when it is not a complete JSON object (blank lines
    included); ``no_name`` when ``Name`` is absent, null or not text;
    ``bad_type`` when another car key holds a value of the wrong JSON type.
    """
    v = F.col(parsed) if isinstance(parsed, str) else parsed
    others = [f for f in CAR_SCHEMA.fields if f.name != "Name"]
    bad = F.lit(False)
    for f in others:
        bad = bad | J.wrong_type(v, f.name, f.dataType)
    return (F.when(~J.is_object(v), F.lit("not_json"))
            .when(J.typed_member(v, "Name", T.StringType()).isNull(), F.lit("no_name"))
            .when(bad, F.lit("bad_type")))


# Person lines ------------------------------------------------------------

def person_fields(line: Column | str) -> dict[str, Column]:
    """The eight typed person fields of a colon-separated line, and its verdict.

    Fields after the eighth are ignored. ``id`` and ``salary`` must be an
    optional sign and ASCII digits within 32 bits; ``birthDate`` a real
    ``yyyy-m-d`` date. Text fields are kept exactly (empty stays empty).
    Java's split drops trailing empty fields, which can only shorten a line
    whose eighth field (salary) is empty, and such a line fails anyway.
    """
    f = split_all(line, ":")
    cols = {
        "id": strict_int(field(f, 0)),
        "firstName": field(f, 1),
        "middleName": field(f, 2),
        "lastName": field(f, 3),
        "gender": field(f, 4),
        "birthDate": iso_date(field(f, 5)),
        "ssn": field(f, 6),
        "salary": strict_int(field(f, 7)),
    }
    cols["__decoded"] = ((F.size(f) >= 8) & cols["id"].isNotNull() & cols["birthDate"].isNotNull()
                         & cols["salary"].isNotNull())
    return cols


def mark_person_lines(df: DataFrame, *, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Every line with its eight person columns and ``decoded`` (true or false)."""
    cols = person_fields(line)
    decoded = cols.pop("__decoded")
    return df.select(*keep, *[c.alias(n) for n, c in cols.items()], decoded.alias("decoded"))


def decode_person_lines(df: DataFrame, *, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Only the lines that decode, as the eight person columns."""
    return mark_person_lines(df, line=line, keep=keep).filter("decoded").drop("decoded")


# Price lines -------------------------------------------------------------

def price_fields(line: Column | str) -> dict[str, Column]:
    """``company``, ``date``, ``value`` of a headerless CSV price line.

    Split at ``,`` with no quoting; missing fields are null and fields after
    the third are ignored. ``date`` reads ``Mmm d yyyy``; ``value`` is a
    plain decimal number with surrounding spaces ignored. ``strict`` is true
    when the line has three fields and both date and value read.
    """
    f = split_all(line, ",")
    cols = {
        "company": field(f, 0),
        "date": month_day_year(field(f, 1)),
        "value": decimal_number(field(f, 2), trim=" "),
    }
    cols["strict"] = (F.size(f) >= 3) & cols["date"].isNotNull() & cols["value"].isNotNull()
    return cols


def mark_price_lines(df: DataFrame, *, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    cols = price_fields(line)
    return df.select(*keep, *[c.alias(n) for n, c in cols.items()])


def decode_price_lines(df: DataFrame, *, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Lenient decoding: every non-empty line gives a row, bad fields null."""
    return (mark_price_lines(df.filter(F.col(line) != F.lit("")), line=line, keep=keep)
            .drop("strict"))
