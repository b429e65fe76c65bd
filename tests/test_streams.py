"""Streaming jobs against static statements of the same result, and restart behaviour.

Stream joins and running aggregates must end with the rows the same plan
gives over the whole tables at once; a restarted stream must deliver only
what it has not delivered; a keyed store must keep the latest row per key.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import support
from rill.operators import aggregates as A
from rill.operators import joins
from rill.plans import bands
from rill.plans import lines
from rill.plans import people
from rill.plans.lines import word_batches_to_text
from rill.sources import files
from rill.sources.tables import read_table
from rill.streaming import sinks
from rill.streaming.jobs import Run, drain
from rill.streaming.keyed import KeyedTable

SCALES = ["sf0.001", "odd"]


def _static(spark, folder, how):
    players = bands.decode_players(read_table(spark, folder, "player_lines"))
    b = bands.decode_bands(read_table(spark, folder, "band_lines"))
    cols = bands._cols(bands.PLAYER_DDL if how in ("left_semi", "left_anti") else bands.PAIR_DDL)
    return players.join(b, players["player_band"] == b["band_id"], how).select(*cols)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,how", [
    (bands.player_stream_band_join, "inner"),
    (bands.band_player_stream_join, "inner"),
    (bands.player_band_left_outer, "left"),
    (bands.player_band_semi, "left_semi"),
    (bands.player_band_anti, "left_anti"),
])
def test_stream_joins_equal_static_join(spark, scale, job, how):
    folder = support.data_dir(scale)
    got = job(spark, folder)
    want = _static(spark, folder, how)
    assert got.columns == want.columns
    assert not support.diff(support.spark_rows(got), support.spark_rows(want))


@pytest.mark.parametrize("scale", SCALES)
def test_static_join_keeps_both_sides(spark, scale):
    folder = support.data_dir(scale)
    got = bands.band_player_join_static(spark, folder)
    assert not support.diff(support.spark_rows(got), support.spark_rows(_static(spark, folder, "inner")))
    assert all(c.startswith(("player_", "band_")) for c in got.columns)


@pytest.mark.parametrize("scale", SCALES)
def test_players_per_band_running(spark, scale):
    folder = support.data_dir(scale)
    got = bands.players_per_band_running(spark, folder)
    want = (_static(spark, folder, "left_semi").groupBy(F.col("player_band").alias("band_id"))
            .agg(F.count(F.lit(1)).alias("n_players")))
    assert not support.diff(support.spark_rows(got), support.spark_rows(want))


def test_outer_stream_join_is_within_bound(spark):
    folder = support.data_dir("sf0.001")
    got = bands.band_player_outer_stream_join(spark, folder)
    matched = got.filter(F.col("band_id").isNotNull())
    far = matched.filter(F.abs(F.unix_seconds("player_received_at") - F.unix_seconds("band_received_at"))
                         > 86_400)
    assert far.count() == 0
    # Every matched pair is a pair of the unbounded inner join.
    pairs = _static(spark, folder, "inner")
    extra = matched.select(*pairs.columns).exceptAll(pairs)
    assert extra.count() == 0


def test_stream_restart_delivers_only_new_files(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    schema = "k STRING, v BIGINT"
    first = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], schema)
    first.coalesce(1).write.parquet(str(src / "part1"))
    run = Run(spark, "restart-test", root=str(tmp_path / "runs"))

    def run_once():
        stream = spark.readStream.schema(schema).parquet(str(src / "*"))
        drain(sinks.append_sink(stream, run.output()), run.checkpoint())
        return sinks.read_table(spark, run.output(), schema)

    assert sorted(run_once().collect()) == sorted(first.collect())
    assert run_once().count() == 3  # nothing new: nothing added
    second = spark.createDataFrame([("c", 4), (None, None)], schema)
    second.coalesce(1).write.parquet(str(src / "part2"))
    assert sorted(run_once().collect(), key=str) == sorted(first.union(second).collect(), key=str)


def test_running_aggregate_resumes_from_state(spark, tmp_path):
    src = tmp_path / "src"
    schema = "k STRING"
    spark.createDataFrame([("a",), ("a",), ("b",)], schema).write.parquet(str(src / "p1"))
    run = Run(spark, "state-test", root=str(tmp_path / "runs"))

    def run_once():
        stream = spark.readStream.schema(schema).parquet(str(src / "*"))
        drain(sinks.complete_sink(A.group_count(stream, ["k"]), run.output()), run.checkpoint())
        return dict(sinks.read_table(spark, run.output(), "k STRING, count BIGINT").collect())

    assert run_once() == {"a": 2, "b": 1}
    spark.createDataFrame([("a",), (None,)], schema).write.parquet(str(src / "p2"))
    assert run_once() == {"a": 3, "b": 1, None: 1}


def test_one_folder_per_value_however_the_rows_arrive(spark, tmp_path):
    schema = "second BIGINT, word STRING"
    parts = [[(1, "a"), (2, "b")], [(2, "late"), (2, "late"), (3, "c"), (None, "d")], [(1, "later"), (None, "e")]]

    def written(name, batches, again=()):
        root = str(tmp_path / name)
        for n, rows in [*enumerate(batches), *again]:
            sinks.write_value_folders(spark.createDataFrame(rows, schema), n, root, "second", fmt="text")
        assert {len(list(folder.glob("part-*"))) for folder in (tmp_path / name).glob("second=*")} == {1}
        back = sinks.read_table(spark, root, "value STRING, second BIGINT", fmt="text")
        return sorted((str(r.second), r.value) for r in back.collect())

    want = sorted((str(second), word) for part in parts for second, word in part)
    assert written("once", [sum(parts, [])]) == written("thrice", parts) == want
    # A micro-batch that is written again after a failure replaces what it left.
    assert written("retried", [*parts[:2], [(1, "half")]], [(2, parts[2])]) == want
    assert written("empty", [parts[0], []]) == [("1", "a"), ("2", "b")]


def test_text_folders_are_read_in_a_task_per_core_however_many_they_are(spark, tmp_path):
    start = dt.datetime(2024, 3, 1)
    lines = [(start + dt.timedelta(seconds=n), "c", f"made up\r {n}") for n in range(600)]
    support.land(spark, tmp_path, "text_lines", lines, "received_at timestamp, channel string, value string")
    words = word_batches_to_text(spark, str(tmp_path))
    assert words.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(map(tuple, words.collect())) == sorted((at, word) for at, _, line in lines for word in line.split(" "))


def test_words_are_counted_in_as_many_tasks_as_their_text_calls_for(spark, tmp_path, monkeypatch):
    tasks, tokens = [], lines.X.tokens
    monkeypatch.setattr(lines.X, "tokens", lambda df, *a, **k: tasks.append(df.rdd.getNumPartitions()) or tokens(df, *a, **k))
    monkeypatch.setattr(lines, "TASK_BYTES", 100, raising=False)
    start, run = dt.datetime(2024, 3, 1), f"words-{tmp_path.name}"
    # Made-up lines; most came in one second.
    first = [(start + dt.timedelta(seconds=max(0, n - 150)), "c", f"w{n % 3}  w{n % 50} ") for n in range(200)]
    odd = [(start, "c", text) for text in ("", "   ", None, "w1", "w1")]

    def counted(rows):
        support.land(spark, tmp_path, "text_lines", rows, "received_at timestamp, channel string, value string")
        return lines.batch_word_counts(spark, str(tmp_path), run_id=run)

    def want(rows):
        return Counter((at, word) for at, _, text in rows for word in (text or "").split(" ") if word)

    once = counted(first)
    assert tasks == [-(-sum(len(text) for _, _, text in first) // 100)]
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()  # one micro-batch: nothing to add up
    assert {(r.batch_start, r.word): r["count"] for r in once.collect()} == want(first)
    # More lines of the same seconds in a second micro-batch.
    again = counted(odd + first[:160]).collect()
    assert {(r.batch_start, r.word): r["count"] for r in again} == want(first + odd + first[:160])
    assert len(again) == len(want(first))


@pytest.mark.parametrize("scale", SCALES)
def test_people_in_folders_are_those_of_their_second(spark, scale):
    folder = support.data_dir(scale)
    got = people.people_json_batches(spark, folder)
    plain = lambda df: sorted(map(str, df.collect()))
    assert plain(got.drop("batch_start")) == plain(people.people_decode(spark, folder).select(got.columns[1:]))
    counts = people.batch_people_count(spark, folder)
    assert plain(got.groupBy("batch_start").agg(F.count("*").alias(counts.columns[1]))) == plain(counts.where(F.col(counts.columns[1]) > 0))


def test_batch_folder_sink_writes_a_folder_per_micro_batch(spark, tmp_path):
    for n in range(2):
        spark.createDataFrame([(n, "x")], "n INT, s STRING").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("n INT, s STRING").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    root = str(tmp_path / "out")
    drain(sinks.batch_folder_sink(stream, root), str(tmp_path / "checkpoint"))
    assert sinks.read_table(spark, root, "batch_id INT, n INT").count() == 2
    assert {f.name for f in (tmp_path / "out").glob("batch_id=*")} == {"batch_id=0", "batch_id=1"}
    assert sinks.read_table(spark, str(tmp_path / "missing"), "n INT").count() == 0


def test_broken_lines_of_landed_files_are_set_aside_with_their_file(spark, tmp_path):
    """All files are made up for the test."""
    lines = {"csv": ["MSFT,Jan 1 2000,39.81", "MSFT,soon,39.81", "IBM,Feb 1 2000,much", ""],
             "json": ['{"company": "MSFT", "price": 39.81}', '{"company": "MSFT", "price": "much"}', '{"company": ', ""]}
    schemas = {"csv": "company STRING, day DATE, price DOUBLE", "json": "company STRING, price DOUBLE"}
    readers = {"csv": files.csv_stream, "json": files.json_lines_stream}
    for kind, content in lines.items():
        folder = tmp_path / kind
        folder.mkdir()
        (folder / "good").write_text(content[0] + "\n")
        kept, rejected = str(tmp_path / f"{kind}-kept"), str(tmp_path / f"{kind}-rejected")

        def run_once():
            rows = readers[kind](spark, str(folder), schemas[kind])
            drain(sinks.quarantine_sink(rows, F.col("corrupt").isNull(), kept, rejected, kept_columns=["company", "price"],
                                        rejected_columns=["file_path", "corrupt"]), str(tmp_path / f"{kind}-checkpoint"))
            bad = sinks.read_table(spark, rejected, "file_path STRING, corrupt STRING").collect()
            return (sinks.read_table(spark, kept, "company STRING, price DOUBLE").collect(),
                    sorted((os.path.basename(r.file_path), r.corrupt) for r in bad))

        assert run_once() == ([("MSFT", 39.81)], [])
        (folder / "mixed").write_text("\n".join(content))
        assert run_once() == ([("MSFT", 39.81)] * 2, sorted(("mixed", x) for x in content[1:3]))

    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a").write_text("one\n\ntwo")
    drain(sinks.append_sink(files.text_lines_stream(spark, str(tmp_path / "text")), str(tmp_path / "lines")), str(tmp_path / "lines-checkpoint"))
    got = sinks.read_table(spark, str(tmp_path / "lines"), "value STRING, file_path STRING").collect()
    assert sorted(r.value for r in got) == ["", "one", "two"] and {os.path.basename(r.file_path) for r in got} == {"a"}


def test_keyed_table_latest_row_wins(spark, tmp_path):
    store = KeyedTable(spark, str(tmp_path / "store"), ["name"], bucket_rows=1, order="seq")
    store.create(spark.createDataFrame([("a", 1, None), ("b", 2, None)], "name STRING, hp INT, seq BIGINT"))
    # A hot key updated many times in one batch, plus a null value and a new key.
    hot = [("a", i, i) for i in range(1, 200)]
    store.merge(spark.createDataFrame(hot + [("b", None, 5), ("c", 7, 1)], "name STRING, hp INT, seq BIGINT"))
    assert dict(store.read().collect()) == {"a": 199, "b": None, "c": 7}
    # Replaying an older batch changes nothing.
    store.merge(spark.createDataFrame([("a", -1, 3)], "name STRING, hp INT, seq BIGINT"))
    assert dict(store.read().collect()) == {"a": 199, "b": None, "c": 7}
    assert len(os.listdir(tmp_path / "store")) >= 1


def test_keyed_table_replace_without_order(spark, tmp_path):
    store = KeyedTable(spark, str(tmp_path / "store"), ["name"], bucket_rows=1)
    store.create(spark.createDataFrame([("a", 1), ("b", 2)], "name STRING, hp INT"))
    store.merge(spark.createDataFrame([("b", 3), ("d", 4)], "name STRING, hp INT"))
    assert dict(store.read().collect()) == {"a": 1, "b": 3, "d": 4}


def test_run_folders_live_under_checkpoint_dir(spark):
    run = Run(spark, "where")
    root = spark.sparkContext.getCheckpointDir().rstrip("/")
    assert run.checkpoint().startswith(root) and run.output().startswith(root)
    assert Run(spark, "where", run_id=run.run_id).base == run.base


def test_players_of_one_band_are_spread_over_tasks(spark):
    # Made-up rows: all players are in band 0.
    players = spark.range(4000).selectExpr("id AS player_id", "0L AS player_band")
    bands = spark.createDataFrame([(0, "a"), (1, "b")], "band_id long, band_name string")
    left, right = joins.spread(players, bands, 8)
    parts = {r["left_part"]: r["count"] for r in left.groupBy("left_part").count().collect()}
    assert len(parts) == 8 and max(parts.values()) < 1000
    pairs = left.join(right, (left["player_band"] == right["band_id"]) & (left["left_part"] == right["right_part"]))
    assert pairs.count() == pairs.select("player_id").distinct().count() == 4000
