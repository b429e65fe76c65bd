"""The log's current state, delays and outages, whatever order records arrive in. All records are made up."""

import datetime as dt
import random

import pytest

import support
from rill.plans import log_state
from support import land

START = dt.datetime(2024, 3, 1)
RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def record(key, value, offset, minute=0, topic="t", partition=0):
    return (key, value, topic, partition, offset, START + dt.timedelta(minutes=minute), 0)


def test_deleted_keys_stay_deleted_when_older_values_come_late(spark, tmp_path):
    run = f"state-{tmp_path.name}"

    def state():
        return {(r.partition, bytes(r.key)): (bytes(r.value), r.offset)
                for r in log_state.topic_current_state(spark, str(tmp_path), run).collect()}

    land(spark, tmp_path, "topic_records", [record(b"a", b"1", 1), record(b"a", None, 5), record(b"b", b"", 2), record(None, b"x", 3),
                                            record(b"", b"e", 4), record(b"a", b"other", 1, partition=1)], RECORDS)
    first = {(0, b"b"): (b"", 2), (0, b""): (b"e", 4), (1, b"a"): (b"other", 1)}
    assert state() == first
    assert state() == first
    land(spark, tmp_path, "topic_records", [record(b"a", b"older", 3), record(b"b", None, 9)], RECORDS)
    assert state() == {(0, b""): (b"e", 4), (1, b"a"): (b"other", 1)}
    land(spark, tmp_path, "topic_records", [record(b"a", b"back", 10)], RECORDS)
    assert state()[0, b"a"] == (b"back", 10)


def test_outages_open_and_close_whatever_arrives_first(spark, tmp_path):
    run = f"outages-{tmp_path.name}"

    def outages():
        return {(r.node, *((t - START).total_seconds() / 60 if t else None for t in (r.outage_start, r.outage_end)))
                for r in log_state.node_outages(spark, str(tmp_path), run_id=run).collect()}

    def beats(node, *minutes):
        return [record(node, None, int(n), n, "ops.heartbeat") for n in minutes]

    land(spark, tmp_path, "topic_records", beats(b"a", 0, 30, 60, 60) + beats(b"b", 10) + beats(b"c", 29.5), RECORDS)
    assert outages() == {("b", 10, None), ("c", 29.5, None)}
    land(spark, tmp_path, "topic_records", beats(b"b", 100, 39) + beats(None, 500), RECORDS)
    assert outages() == {("a", 60, None), ("b", 39, 100), ("c", 29.5, None)}


@pytest.mark.parametrize("together", [1, 7, 1000])
def test_delays_do_not_depend_on_how_offsets_are_divided(spark, tmp_path, together):
    chance = random.Random(together)
    rows = [record(b"k", None, 3 * n, n + chance.choice([0, 0, -5, -90.5]), topic, partition)
            for topic, size in [("one", 1), ("many", 230)] for partition in (0, 1) for n in range(size)]
    chance.shuffle(rows)
    land(spark, tmp_path, "topic_records", rows, RECORDS)
    got = log_state.topic_delay_profile(spark, str(tmp_path), offsets_together=together)
    files = str(tmp_path / "topic_records.parquet" / "*.parquet")
    sql = log_state.DELAY_PROFILE_SQL.replace("topic_records", f"read_parquet('{files}')")
    _, want = support.sql_rows(support.duckdb.connect(), sql)
    assert not support.diff(support.spark_rows(got), want)
