"""Column functions against plain-Python statements of the same rules, on odd inputs."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from rill.functions import (
    completed_years,
    decimal_number,
    epoch_second,
    iso_date,
    lenient_int,
    month_day_year,
    split_keep_inner,
    strict_int,
    utc_date,
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def py_lenient_int(s):
    if s is None:
        return None
    t = s.strip(" \t")
    m = re.fullmatch(r"([+-]?)([0-9]*)\.[0-9]*", t)
    if m:
        v = int(m.group(1) + "0" + m.group(2))
    elif re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
    else:
        return None
    return v if INT_MIN <= v <= INT_MAX else None


def py_java_split(s, sep=" "):
    if s is None:
        return None
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


NUMBER_TEXTS = [
    "7", " 7 ", "+7", "-7", "3.7", "-3.7", ".5", ".", "1e3", "7L", "2147483647", "2147483648",
    "-2147483648", "-2147483649", "0x1F", "12,5", "٧", "abc", "", " ", "\t8\t", "+", "-.",
    "007", None,
]

SPLIT_TEXTS = ["a b", "a  b", " a b", "a b  ", "   ", "", "one", "\tx y", "a b c", None,
               " lead  and  trail "]


def test_lenient_int(spark):
    df = spark.createDataFrame([(t,) for t in NUMBER_TEXTS], "v STRING")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [py_lenient_int(t) for t in NUMBER_TEXTS]


def test_strict_int(spark):
    df = spark.createDataFrame([(t,) for t in NUMBER_TEXTS], "v STRING")
    got = [r[0] for r in df.select(strict_int("v")).collect()]
    want = []
    for t in NUMBER_TEXTS:
        ok = t is not None and re.fullmatch(r"[+-]?[0-9]+", t) and INT_MIN <= int(t) <= INT_MAX
        want.append(int(t) if ok else None)
    assert got == want


def test_decimal_number(spark):
    texts = ["12", "-3.5", ".5", " 4.25 ", "1e3", "NaN", "Infinity", "1,000", "", "n/a", "5.", None]
    df = spark.createDataFrame([(t,) for t in texts], "v STRING")
    got = [r[0] for r in df.select(decimal_number("v")).collect()]
    want = []
    for t in texts:
        u = None if t is None else t.strip(" ")
        ok = u is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", u)
        want.append(float(u) if ok else None)
    assert got == want


def test_split_keep_inner_matches_java_split(spark):
    df = spark.createDataFrame([(t,) for t in SPLIT_TEXTS], "v STRING")
    got = [r[0] for r in df.select(split_keep_inner("v", " ")).collect()]
    assert got == [py_java_split(t) for t in SPLIT_TEXTS]


def test_month_day_year(spark):
    texts = ["Jan 5 2004", "jan 5 2004", "FEB 28 2001", "Feb 29 2004", "Feb 29 2001", "Feb 30 2001",
             "January 1 2000", "Jan 05 2004", "Jan 5 04", " Jan 5 2004", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v STRING")
    got = [r[0] for r in df.select(month_day_year("v")).collect()]

    def py(t):
        if t is None or not re.fullmatch(r"[A-Za-z]{3} [0-9]{1,2} [0-9]{4}", t):
            return None
        try:
            return dt.datetime.strptime(t.title(), "%b %d %Y").date()
        except ValueError:
            return None

    assert got == [py(t) for t in texts]


def test_iso_date(spark):
    texts = ["1990-01-31", "1990-1-5", "1990-02-30", "2000-02-29", "1900-02-29", "0000-01-01",
             "1990/01/31", "19900131", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v STRING")
    got = [r[0] for r in df.select(iso_date("v")).collect()]

    def py(t):
        if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", t):
            return None
        y, m, d = (int(x) for x in t.split("-"))
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    assert got == [py(t) for t in texts]


@pytest.mark.parametrize("as_of", [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2023, 3, 1),
                                   dt.date(1950, 6, 15)])
def test_completed_years(spark, as_of):
    births = [dt.date(2000, 2, 29), dt.date(1990, 3, 1), dt.date(1990, 2, 28), dt.date(2024, 2, 29),
              dt.date(1960, 6, 16), dt.date(1960, 6, 15), dt.date(2030, 1, 1)]
    df = spark.createDataFrame([(b,) for b in births], "b DATE")
    got = [r[0] for r in df.select(completed_years("b", as_of)).collect()]

    def py(b):
        if as_of >= b:
            return as_of.year - b.year - (1 if (as_of.month, as_of.day) < (b.month, b.day) else 0)
        return as_of.year - b.year + (1 if (as_of.month, as_of.day) > (b.month, b.day) else 0)

    assert got == [py(b) for b in births]


def test_time_buckets_ignore_session_zone(spark):
    instants = [dt.datetime(2024, 3, 1, 23, 59, 59, 999999), dt.datetime(2024, 3, 2, 0, 0, 0),
                dt.datetime(1969, 12, 31, 23, 59, 59, 500000)]
    df = spark.createDataFrame([(t,) for t in instants], "t TIMESTAMP")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(df.select(epoch_second("t"), utc_date("t").cast("string")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
    assert [r[0] for r in results[0]] == [1709337599, 1709337600, -1]
    assert [r[1] for r in results[0]] == ["2024-03-01", "2024-03-02", "1969-12-31"]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1",)], "v STRING")
    plan = df.select(lenient_int("v"), split_keep_inner("v", " "), F.col("v"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
