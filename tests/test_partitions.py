"""Files written by a caller's function, and values combined by one. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rill.operators.aggregates import combine_by_key
from rill.plans import people, prices
from support import land

LINES = "file_name string, modified_at timestamp, line_no int, line string"


def one_file(rows, create):
    """Write a partition's numbers to one file, which is named after the first; 13 cannot be written."""
    rows = iter(rows)
    first = next(rows, None)
    if first is None:
        return
    with create(f"from-{first.id}.txt") as out:
        for row in [first, *rows]:
            if row.id == 13:
                raise ValueError("13 cannot be written")
            out.write(f"{row.id} ".encode())


# Functions of this file reach the workers by value, as they cannot import it.
@pytest.fixture(autouse=True)
def by_value():
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    yield
    cloudpickle.unregister_pickle_by_value(sys.modules[__name__])


def test_company_files_are_replaced_as_a_whole(spark, tmp_path):
    when = dt.datetime(2024, 3, 1)
    out = str(tmp_path / "files")
    land(spark, tmp_path, "price_lines", [("a.csv", when, 1, "A/b,Mar 5 2024,10.25"), ("a.csv", when, 2, "A/b,Mar 4 2024,12345678.9"),
                                          ("a.csv", when, 3, "a/b,Mar 5 2024,3"), ("a.csv", when, 4, "A/b,Feb 30 2024,1")], LINES)
    rows = {tuple(r) for r in prices.price_company_files(spark, str(tmp_path), out).collect()}
    assert rows == {("A/b", 1, dt.date(2024, 3, 4), 12345678.9), ("A/b", 2, dt.date(2024, 3, 5), 10.25),
                    ("a/b", 1, dt.date(2024, 3, 5), 3.0)}
    later = when + dt.timedelta(days=1)
    land(spark, tmp_path, "price_lines", [("b.csv", later, 1, "A/b,Mar 5 2024,11"), ("b.csv", later, 2, "A/b,Mar 1 2024,9")], LINES)
    again = prices.price_company_files(spark, str(tmp_path), out).orderBy("company", "line_no").collect()
    assert [(r.company, r.line_no, r.date.day, r.value) for r in again] == [
        ("A/b", 1, 1, 9.0), ("A/b", 2, 4, 12345678.9), ("A/b", 3, 5, 11.0), ("a/b", 1, 5, 3.0)]


def test_a_hot_key_sends_one_value_per_partition(spark):
    calls = spark.sparkContext.accumulator(0)

    def longer(a, b):
        calls.add(1)
        return max(a, b, key=lambda text: (len(text), text))

    rows = spark.range(0, 4000, 1, 4).select(
        F.when(F.col("id") % 10 > 0, "hot").when(F.col("id") % 20 > 0, F.col("id").cast("string")).alias("key"),
        F.when(F.col("id") % 3 > 0, F.repeat(F.lit("x"), (F.col("id") % 50).cast("int"))).alias("text"))
    got = {r.key: r.text for r in combine_by_key(rows, ["key"], "text", longer).collect()}
    want = {}
    for key, text in rows.collect():
        want[key] = max(filter(lambda t: t is not None, [want.get(key), text]), key=len, default=None)
    assert got == want and None in want and None in want.values()
    filled = rows.where("text IS NOT NULL").count()
    # Every call joins two values; all but one value of each key are joined away, most of them before the shuffle.
    assert calls.value == filled - sum(v is not None for v in want.values())
    assert combine_by_key(rows.limit(0), ["key"], "text", longer).collect() == []


def test_names_are_reduced_by_the_callers_function(spark, tmp_path):
    when = dt.datetime(2024, 3, 1)
    land(spark, tmp_path, "person_lines",
         [("p.txt", when, n, f"{n}:{name}::B:F:1990-01-01:900-00-0000:5") for n, name in enumerate("AABAA")], LINES)
    summed = people.batch_name_reduce(spark, str(tmp_path)).collect()
    assert {(r.firstName, r.total) for r in summed} == {("A", 4), ("B", 1)}
    added = people.batch_name_reduce(spark, str(tmp_path), combine=lambda a, b: a + b).collect()
    assert sorted(added) == sorted(summed)
    assert {r.total for r in people.batch_name_reduce(spark, str(tmp_path), combine=max).collect()} == {1}
