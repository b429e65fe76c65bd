"""A keyed table that streaming batches merge into.

The table is Parquet, hash-partitioned into buckets by key. A merge writes
new files for the buckets its updates touch and then a new version, a small
table that says which files each bucket has; readers take the newest
complete version. A merge that breaks off leaves the table as it was, and
repeating one leaves the same table, so at-least-once ``foreachBatch``
delivery is safe. One query writes a table at a time.

Two ways to resolve a key present on both sides:

* ``order=None``: the update replaces the stored row;
* ``order=<column>``: the row with the greater ``order`` wins, whichever
  side it is on (last writer wins by data order, so batches may even be
  replayed out of order). A stored row with a null order loses to any
  update.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.sources.tables import hadoop_path, is_complete

BUCKET, VERSION, BUCKETS = "_bucket", "_version", "_buckets"
#: Rows of a bucket when the table is divided; one that has grown to four times as many is divided anew.
BUCKET_ROWS = 250_000


class KeyedTable:
    """The table at ``path``. Each bucket is written by one task; there are as many as the rows call for."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], *,
                 bucket_rows: int = BUCKET_ROWS, order: str | None = None) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.bucket_rows = bucket_rows
        self.order = order
        self._written: set[int] = set()

    def exists(self) -> bool:
        """Whether the table has been given rows."""
        return bool(self._files()[1])

    def create(self, initial: DataFrame) -> None:
        """Write the initial content; one row per key is expected."""
        if self.order and self.order not in initial.columns:
            initial = initial.withColumn(self.order, F.lit(None))
        buckets = self._buckets_for(initial.count())
        self._write(self._bucketed(initial, buckets), {}, buckets)

    def read(self, *, keep_order: bool = False) -> DataFrame:
        files = self._files()[1]
        if not files:
            raise FileNotFoundError(f"keyed table {self.path} has not been created")
        drop = [BUCKET] + ([self.order] if self.order and not keep_order else [])
        return self._load(files).drop(*drop)

    def merge(self, updates: DataFrame) -> None:
        """Merge ``updates`` (same columns as the table) into the table."""
        _, files, buckets = self._files()
        new = self._resolve(updates, self.order).persist()
        try:
            added = new.count()
            if not added:
                return
            stored = self._load(files) if files else None
            wanted = self._buckets_for(added + (stored.count() if files else 0))
            if not files or wanted >= 4 * buckets:
                files, buckets = {}, wanted
                if stored is not None:
                    stored = self._bucketed(stored, buckets)
            new = self._bucketed(new, buckets)
            if files:
                touched = {r[0] for r in new.select(BUCKET).distinct().collect()}
                held = {bucket: version for bucket, version in files.items() if bucket in touched}
                stored = self._load(held) if held else None
            merged = new
            if stored is not None and self.order:
                merged = self._resolve(stored.unionByName(new), self.order)
            elif stored is not None:
                both = stored.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
                merged = self._resolve(both, "_new").drop("_new")
            self._write(merged, files, buckets)
        finally:
            new.unpersist()

    def _buckets_for(self, rows: int) -> int:
        return max(1, -(-rows // self.bucket_rows))

    def _bucketed(self, df: DataFrame, buckets: int) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("int"))

    def _files(self) -> tuple[int, dict[int, int], int]:
        """The newest complete version, the version that wrote each bucket's files, and the number of buckets."""
        files, folder = hadoop_path(self.spark, f"{self.path}/versions")
        found = sorted((int(s.getPath().getName()) for s in files.listStatus(folder)), reverse=True) if files.exists(folder) else []
        for number in found:
            if is_complete(self.spark, f"{self.path}/versions/{number}"):
                rows = self.spark.read.schema(f"{BUCKET} INT, {VERSION} INT, {BUCKETS} INT").parquet(
                    f"{self.path}/versions/{number}").collect()
                return number, {r[0]: r[1] for r in rows}, max((r[2] for r in rows), default=0)
        return 0, {}, 0

    def _load(self, files: dict[int, int]) -> DataFrame:
        root = f"{self.path}/data"
        return (self.spark.read.option("basePath", root)
                .parquet(*(f"{root}/{VERSION}={version}/{BUCKET}={bucket}" for bucket, version in files.items()))
                .drop(VERSION))

    def _write(self, rows: DataFrame, before: dict[int, int], buckets: int) -> None:
        """Write the buckets of ``rows`` and then the version that has them in place of those ``before``."""
        number, last, _ = self._files()
        number += 1
        folder = f"{self.path}/data/{VERSION}={number}"
        rows.repartition(buckets, BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(folder)
        self._written.add(number)
        files, where = hadoop_path(self.spark, folder)
        names = [s.getPath().getName() for s in files.listStatus(where)]
        after = before | {int(n.partition("=")[2]): number for n in names if n.startswith(f"{BUCKET}=")}
        (self.spark.createDataFrame([(b, v, buckets) for b, v in after.items()], f"{BUCKET} INT, {VERSION} INT, {BUCKETS} INT")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/{number}"))
        # Files that this object wrote and neither this version nor the last one uses.
        for old in self._written - {*after.values(), *last.values()}:
            files.delete(hadoop_path(self.spark, f"{self.path}/data/{VERSION}={old}")[1], True)
            self._written.discard(old)

    def _resolve(self, df: DataFrame, order: str | None) -> DataFrame:
        """One row per key, that of the greatest ``order``; all rows without one."""
        if order is None:
            return df
        keys = [c for c in df.columns if c in (*self.key, BUCKET)]
        values = [c for c in df.columns if c not in (*keys, order)]
        winner = F.max(F.struct(F.col(order).alias("o"), *values)).alias("w")
        return (df.groupBy(*keys).agg(winner)
                .select(*keys, F.col("w.o").alias(order), *[F.col("w." + c).alias(c) for c in values]))
