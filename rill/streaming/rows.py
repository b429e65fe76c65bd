"""Row-at-a-time delivery into a keyed store through a DB-API connection.

:class:`KeyedRowWriter` follows Spark's ``foreach`` writer lifecycle: one
connection per partition and epoch (``open``), one bound-parameter upsert
per row (``process``), commit or roll back and close (``close``). Rows with
a null key are rejected, never written. Each row carries an order and an
upsert only lands when its order is greater than the stored row's, so
partitions may run in parallel, and batches may be retried, without
changing the final store: the row latest in data order wins.

The bundled connection is SQLite (Python's standard library); pass any
DB-API ``connect`` callable whose database speaks the same SQL.
"""

from __future__ import annotations

import sqlite3
import sys
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


# The writer and reader run in Python workers; ship this module's code with
# them so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sqlite_connect(path: str) -> Callable[[], sqlite3.Connection]:
    local = path[len("file:"):] if path.startswith("file:") else path

    def connect() -> sqlite3.Connection:
        conn = sqlite3.connect(local, timeout=300, isolation_level=None)
        conn.execute("PRAGMA journal_mode=WAL")
        return conn

    return connect


def create_keyed_table(connect: Callable[[], sqlite3.Connection], table: str, key: str,
                       columns: Sequence[tuple[str, str]], order: Sequence[tuple[str, str]]) -> None:
    defs = [f'"{key}" TEXT PRIMARY KEY NOT NULL'] + [f'"{c}" {t}' for c, t in [*columns, *order]]
    conn = connect()
    try:
        conn.execute(f'CREATE TABLE IF NOT EXISTS "{table}" ({", ".join(defs)})')
    finally:
        conn.close()


class KeyedRowWriter:
    """``foreach`` writer upserting each row by key, latest order winning."""

    def __init__(self, connect: Callable[[], sqlite3.Connection], table: str, key: str,
                 columns: Sequence[str], order: Sequence[str]) -> None:
        self.connect = connect
        self.table = table
        self.key = key
        self.columns = list(columns)
        self.order = list(order)
        self.rejected = 0
        names = [key, *self.columns, *self.order]
        cols = ", ".join(f'"{c}"' for c in names)
        marks = ", ".join("?" for _ in names)
        sets = ", ".join(f'"{c}" = excluded."{c}"' for c in [*self.columns, *self.order])
        newer = (f'"{table}"."{self.order[0]}" IS NULL OR ('
                 + ", ".join(f'excluded."{c}"' for c in self.order) + ") > ("
                 + ", ".join(f'"{table}"."{c}"' for c in self.order) + ")")
        self.sql = (f'INSERT INTO "{table}" ({cols}) VALUES ({marks}) '
                    f'ON CONFLICT("{key}") DO UPDATE SET {sets} WHERE {newer}')
        self.conn = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.conn = self.connect()
        self.conn.execute("BEGIN IMMEDIATE")
        return True

    def process(self, row) -> None:
        if row[self.key] is None:
            self.rejected += 1
            return
        values = [row[self.key], *[row[c] for c in self.columns], *[row[c] for c in self.order]]
        self.conn.execute(self.sql, values)

    def close(self, error) -> None:
        if self.conn is None:
            return
        try:
            if error is None:
                self.conn.execute("COMMIT")
            else:
                self.conn.execute("ROLLBACK")
        finally:
            self.conn.close()
            self.conn = None


class _SqliteTableSource(DataSource):
    """Read a SQLite table in ``partitions`` slices of its rowids."""

    @classmethod
    def name(cls) -> str:
        return "rill_sqlite"

    def schema(self) -> str:
        return self.options["schema"]

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _SqliteReader(self.options, schema)


class _SqliteReader(DataSourceReader):
    def __init__(self, options, schema: T.StructType) -> None:
        self.path = options["path"]
        self.table = options["table"]
        self.n = int(options.get("partitions", "4"))
        self.names = [f.name for f in schema.fields]

    def partitions(self):
        return [InputPartition(i) for i in range(self.n)]

    def read(self, partition):
        local = self.path[len("file:"):] if self.path.startswith("file:") else self.path
        conn = sqlite3.connect(local, timeout=300)
        try:
            cols = ", ".join(f'"{c}"' for c in self.names)
            cur = conn.execute(f'SELECT {cols} FROM "{self.table}" WHERE rowid % ? = ?', (self.n, partition.value))
            yield from cur
        finally:
            conn.close()


def read_sqlite_table(spark: SparkSession, path: str, table: str, schema: str, *,
                      partitions: int = 4) -> DataFrame:
    spark.dataSource.register(_SqliteTableSource)
    return (spark.read.format("rill_sqlite").option("path", path).option("table", table)
            .option("schema", schema).option("partitions", str(partitions)).load())
