"""Jobs that keep running, begin at a chosen place, or meet records late and twice. All rows are made up."""

import datetime as dt
import random
import threading

import pytest
from pyspark.sql import functions as F

from rill.operators.history import value_periods
from rill.plans import cars, prices
from rill.streaming.jobs import ask_to_stop
from rill.streaming.keyed import KeyedTable
from support import land

NOW = dt.datetime(2024, 3, 1)
LINES = "file_name string, modified_at timestamp, line_no int, line string"
RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def price(company, day, value, landed):
    return (f"stocks/{landed}.csv", NOW + dt.timedelta(days=landed), 1, f"{company},Mar {day} 2024,{value}")


def test_prices_are_kept_while_files_land_and_after_a_restart(spark, tmp_path):
    land(spark, tmp_path, "price_lines", [price("A", 5, 10, 0), price("B", 5, 7, 0), price("A", 31, "n/a", 0)], LINES)
    run = f"prices-{tmp_path.name}"

    def latest(service):
        return {r.company: r.value for r in service.table().collect()}

    service = prices.keep_latest_prices(spark, str(tmp_path), run_id=run)
    try:
        service.catch_up()
        assert latest(service) == {"A": 10, "B": 7}
        land(spark, tmp_path, "price_lines", [price("A", 6, 11, 1), price("C", 1, 1, 1)], LINES)
        service.catch_up()
        assert latest(service) == {"A": 11, "B": 7, "C": 1} and service.query.isActive
        threading.Timer(1, ask_to_stop, [service.run]).start()
        service.serve(poll=0.2)
        assert not service.query.isActive
    finally:
        service.stop()
    # Landed while nothing runs: an old date, which replaces no price, and the same date again, later.
    land(spark, tmp_path, "price_lines", [price("A", 1, 99, 2), price("B", 5, 8, 2)], LINES)
    assert latest(service) == {"A": 11, "B": 7, "C": 1}
    again = prices.latest_price_per_company(spark, str(tmp_path), run_id=run)
    assert {r.company: r.value for r in again.collect()} == {"A": 11, "B": 8, "C": 1}


def test_each_window_is_emitted_once(spark, tmp_path):
    def car(origin, day):
        return (f"cars/{day}.json", NOW + dt.timedelta(days=day), 1, f'{{"Name": "a", "Origin": "{origin}"}}')

    land(spark, tmp_path, "car_lines", [car("USA", 0), car("USA", 0), car("Japan", 0), car("USA", 40)], LINES)
    got = cars.cars_per_origin_window(spark, str(tmp_path)).collect()
    assert sorted((r.window_start.day, r.Origin, r["count"]) for r in got) == [(1, "Japan", 1), (1, "USA", 2), (10, "USA", 1)]


def record(value, offset, hours=0, partition=0, key=b"a"):
    return (key, value, "feed.cars", partition, offset, NOW + dt.timedelta(hours=hours), 0)


def test_periods_over_many_ranges_match_a_plain_scan(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot", "hot", "hot", "b", None]), rng.choice([1, 1, 1, 2, None]), t) for t in range(3000)]
    want = []
    for name in ("hot", "b", None):
        mine = [(v, t) for k, v, t in rows if k == name]
        starts = [(v, t) for i, (v, t) in enumerate(mine) if i == 0 or mine[i - 1][0] != v]
        want += [(name, i + 1, v, t, starts[i + 1][1] if i + 1 < len(starts) else None) for i, (v, t) in enumerate(starts)]
    data = spark.createDataFrame(rows, "name string, n int, t int").orderBy(F.rand(1))
    aqe = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(aqe, "false")  # keeps the ranges apart, so that periods cross them
    try:
        got = list(map(tuple, value_periods(data, "name", "n", "t").collect()))
    finally:
        spark.conf.unset(aqe)
    assert sorted(got, key=str) == sorted(want, key=str)


def test_keyed_table_is_divided_anew_as_it_grows(spark, tmp_path):
    store = KeyedTable(spark, str(tmp_path / "store"), ["k"], bucket_rows=10)
    want = {}
    for size in (3, 60, 61, 300):
        want |= {k: size for k in range(size)}
        store.merge(spark.createDataFrame([(k, size) for k in range(size)], "k int, v int"))
        assert dict(map(tuple, store.read().select("k", "v").collect())) == want
    assert 30 <= store._files()[2] < 60
