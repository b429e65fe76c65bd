"""Jobs that stop and go on, files that land late, and input that is slightly wrong. All rows are made up."""

import datetime as dt
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import support
from support import land
from rill.functions import decimal_number, lenient_int, strict_int, utf8_text
from rill.functions import json as J
from rill.plans import bands, cars
from rill.plans.lines import short_lines
from rill.streaming.jobs import run_continuous, run_every
from rill.streaming.keyed import KeyedTable

NOW = dt.datetime(2024, 3, 1)


def car(name, power, line):
    return ("cars/a.json", NOW + dt.timedelta(days=line), line, f'{{"Name": "{name}", "Horsepower": {power}}}')


CAR_LINES = "file_name string, modified_at timestamp, line_no int, line string"


def test_resumed_job_takes_late_old_files_once(spark, tmp_path):
    schema = "received_at timestamp, channel string, value string"
    land(spark, tmp_path, "text_lines", [(NOW, "c", "one"), (NOW, "c", "two")], schema)
    run = f"late-{tmp_path.name}"
    assert short_lines(spark, str(tmp_path), run_id=run).count() == 2
    land(spark, tmp_path, "text_lines", [(NOW, "c", "old")], schema, days_ago=400)
    assert sorted(r.value for r in short_lines(spark, str(tmp_path), run_id=run).collect()) == ["old", "one", "two"]


def test_resumed_upsert_keeps_what_it_merged(spark, tmp_path):
    land(spark, tmp_path, "car_registry", [("old", 1)], "Name string, Horsepower int")
    land(spark, tmp_path, "car_lines", [car("a", 100, 1), car("old", 5, 2)], CAR_LINES)
    run = f"upsert-{tmp_path.name}"
    cars.car_horsepower_upsert(spark, str(tmp_path), run_id=run)
    land(spark, tmp_path, "car_lines", [car("b", 90, 3), car("a", 120, 4)], CAR_LINES)
    got = {tuple(r) for r in cars.car_horsepower_upsert(spark, str(tmp_path), run_id=run).collect()}
    assert got == {("old", 5), ("a", 120), ("b", 90)}


def test_broken_off_merge_leaves_the_store_whole(spark, tmp_path, monkeypatch):
    store = KeyedTable(spark, str(tmp_path / "store"), ["name"], bucket_rows=5)
    store.create(spark.createDataFrame([(f"n{i}", i) for i in range(20)], "name string, n int"))
    updates = spark.createDataFrame([("n3", 300), ("new", 1)], "name string, n int")
    with monkeypatch.context() as patched:
        # The merge stops after writing its files and before they count.
        patched.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            store.merge(updates)
    before = {f"n{i}": i for i in range(20)}
    assert dict(map(tuple, store.read().select("name", "n").collect())) == before
    for _ in range(2):
        store.merge(updates)
        assert dict(map(tuple, store.read().select("name", "n").collect())) == before | {"n3": 300, "new": 1}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outer_stream_join_has_every_player(spark, scale):
    folder = support.data_dir(scale)
    got = bands.band_player_outer_stream_join(spark, folder).select("player_id", "player_received_at", "band_id", "band_received_at")
    players = bands.decode_players(spark.read.parquet(f"{folder}/player_lines.parquet"), keep=["received_at"])
    known = bands.decode_bands(spark.read.parquet(f"{folder}/band_lines.parquet"), keep=["received_at"])
    near = F.abs(F.unix_micros("player_received_at") - F.unix_micros("band_received_at")) <= 86_400_000_000
    want = players.join(known, (F.col("player_band") == F.col("band_id")) & near, "left").select(*got.columns)
    assert not support.diff(support.spark_rows(got), support.spark_rows(want))


def test_decoders_take_nothing_behind_a_value(spark):
    rows = [("7",), ("7\n",), ("7\r",), ("x",)]
    data = spark.createDataFrame(rows, "t string")
    for read in (strict_int, lenient_int, decimal_number):
        assert [r[0] for r in data.select(read("t")).collect()] == [7, None, None, None]
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":', "", None, "null"]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(J.is_object(J.parse("t")))
    assert [r[0] for r in parsed.collect()] == [True, True] + [False] * 8


def test_invalid_bytes_become_replacement_characters(spark):
    data = spark.createDataFrame([(bytearray(b"a\xffb"),), (bytearray("é".encode()),), (None,)], "b binary")
    assert [r[0] for r in data.select(utf8_text("b")).collect()] == ["a�b", "é", None]


def test_interval_and_continuous_triggers_keep_running(spark, tmp_path):
    rate = spark.readStream.format("rate").option("rowsPerSecond", 20).option("numPartitions", 1).load()
    for name, start in (("interval_rows", run_every), ("continuous_rows", run_continuous)):
        query = start(rate.writeStream.format("memory").queryName(name), str(tmp_path / name), "1 second")
        try:
            deadline = time.time() + 40
            while spark.table(name).count() < 20 and time.time() < deadline:
                time.sleep(0.5)
            assert query.isActive and spark.table(name).count() >= 20
        finally:
            query.stop()


def test_players_decoded_with_inferred_types_lose_no_value(spark, tmp_path):
    values = ['{"id": 1, "name": "a", "guitars": [2, 1], "band": 7}', '{"id": 2, "name": "b", "band": "x"}',
              '{"id": 3, "Name": "c", "guitars": null, "band": null}', '{"id": 4, "na', "[]", " "]
    land(spark, tmp_path, "player_lines", [(NOW, v) for v in values], "received_at timestamp, value string")
    rows = bands.player_lines_inferred(spark, str(tmp_path)).collect()
    nothing = (None, None, None, None, [])
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("1", "a", [2, 1], "7", []), ("2", "b", None, "x", ["band"]), ("3", None, None, None, []), nothing, nothing], key=str)
