"""Intermediate tables kept in the session's shared checkpoint folder."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.sources.tables import hadoop_path
from rill.streaming.jobs import Run, shared_root

#: Rows up to which one side of a join is sent to every executor: single numbers, narrow ones, ones with a list, ones with texts.
BROADCAST_NUMBERS, BROADCAST_ROWS, BROADCAST_LISTS, BROADCAST_TEXTS = 4_000_000, 1_000_000, 100_000, 10_000


def held(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so lost executors cost no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


#: Folders of the tables that :func:`stored` wrote in this process and :func:`removed` has not deleted.
_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared folder: for tables of very many rows, which take less room so."""
    path = Run(df.sparkSession, "tables").output()
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def removed(table: DataFrame) -> None:
    """Delete a table that :func:`stored` returned, once all that is made from it is kept itself."""
    files, folder = hadoop_path(table.sparkSession, _WRITTEN.pop(table))
    files.delete(folder, True)


def sized(small: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``rows`` rows, else unchanged.

    The rows are counted, so ``small`` should be a held or cheap table of
    narrow rows. A larger one is joined by a shuffle.
    """
    return F.broadcast(small) if small.limit(rows + 1).count() <= rows else small
