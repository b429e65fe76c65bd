"""Text folders, one per value of a column, for tables with very many values.

A folder is ``<root>/<column>=<value>``, as Spark's own readers expect it,
and holds one file. Spark's writers and readers do several slow steps for
each file, whatever its size; with a folder per second of input these take
nearly all of the time. Here each task writes, or reads, its folders one
after another through ``pyarrow.fs``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.streaming.partitions import reached

_FILE = "part-00000.txt"
#: Spark's name for null and for empty text.
_NOTHING = "__HIVE_DEFAULT_PARTITION__"
_BUFFER_BYTES, _READ_ROWS = 1 << 16, 10_000


def write_text_folders(df: DataFrame, root: str, column: str, tasks: int) -> None:
    """Write the other column of ``df`` as lines of text, a folder for each value of ``column``, in ``tasks`` tasks.

    A folder that exists gets the new lines in place of its own, in one step.
    """
    text, = (c for c in df.columns if c != column)
    rows = df.select(_folder(column).alias("folder"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    (rows.repartition(tasks, "folder").sortWithinPartitions("folder")
     .mapInArrow(lambda batches: _write(batches, root, column), "folder string").write.format("noop").mode("append").save())


def read_text_folders(values: DataFrame, root: str, tasks: int) -> DataFrame:
    """The lines (``value``) of the folders that the one column of ``values`` names, each with that column."""
    column, = values.columns
    schema = f"`{column}` {values.schema[0].dataType.simpleString()}, value string"
    return (values.distinct().select(column, _folder(column).alias("folder")).repartition(tasks)
            .mapInArrow(lambda batches: _read(batches, root, column), schema))


def _folder(column: str) -> Column:
    return F.coalesce(F.nullif(F.col(column).cast("string"), F.lit("")), F.lit(_NOTHING))


def _path(base: str, column: str, folder: str) -> str:
    return f"{base}/{column}={quote(folder, safe=' ')}"


def _write(batches: Iterator[pa.RecordBatch], root: str, column: str) -> Iterator[pa.RecordBatch]:
    files, base = reached(root)
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for folder, lines in groupby(rows, itemgetter(0)):
        path = _path(base, column, folder)
        files.create_dir(path)
        unfinished = f"{path}/_{uuid.uuid4().hex}"  # Readers pass over names that begin so.
        out = files.open_output_stream(unfinished, buffer_size=_BUFFER_BYTES)
        try:
            with out:
                for _, line in lines:
                    out.write(f"{line}\n".encode())
            files.move(unfinished, f"{path}/{_FILE}")
        except BaseException:
            files.delete_file(unfinished)
            raise
    yield from ()


def _read(batches: Iterator[pa.RecordBatch], root: str, column: str) -> Iterator[pa.RecordBatch]:
    files, base = reached(root)
    for batch in batches:
        places, lines = [], []  # the row of ``batch`` that a line belongs to, and the line

        def found() -> pa.RecordBatch:
            return pa.record_batch([batch.column(0).take(pa.array(places, pa.int32())), pa.array(lines, pa.binary()).cast(pa.string())],
                                   [column, "value"])

        for place, folder in enumerate(batch.column(1).to_pylist()):
            with files.open_input_stream(f"{_path(base, column, folder)}/{_FILE}") as text:
                rest = b""
                while block := text.read(_BUFFER_BYTES):
                    *whole, rest = (rest + block).split(b"\n")
                    lines += whole
                    places += [place] * len(whole)
                    if len(lines) >= _READ_ROWS:
                        yield found()
                        places, lines = [], []
        yield found()
