"""Running streaming jobs to completion in their own folders.

A job's checkpoints and outputs live under the shared folder the cluster
names in ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``), so
every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rill.sources.tables import hadoop_path


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); the call raises
    otherwise. A session on a ``local`` master runs every task on one
    machine, so there a folder of that machine is shared by all executors
    and one is made and set when none is.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared checkpoint folder: start Spark with spark.checkpoint.dir "
                "set to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rill-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


@dataclass
class Run:
    """Folders of one run of a job.

    ``Run(spark, "cars")`` makes a fresh run; pass ``run_id`` to resume an
    earlier one, so its checkpoints skip what it already delivered.
    """

    spark: SparkSession
    job: str
    run_id: str | None = None
    root: str | None = None

    def __post_init__(self) -> None:
        self.run_id = self.run_id or uuid.uuid4().hex[:12]
        base = self.root or shared_root(self.spark)
        self.base = f"{base}/rill/{self.job}/{self.run_id}"

    def path(self, *parts: str) -> str:
        return "/".join([self.base, *parts])

    def checkpoint(self, name: str = "main") -> str:
        return self.path("checkpoints", name)

    def output(self, name: str = "out") -> str:
        return self.path("outputs", name)


def drain(writer: DataStreamWriter, checkpoint: str, *, query_name: str | None = None,
          timeout: float | None = None) -> StreamingQuery:
    """Start ``writer`` with its own checkpoint, process what is available, stop.

    Uses ``Trigger.AvailableNow``: everything present at the start is taken,
    split into micro-batches by the source's rate limits, and the query ends.
    A rerun with the same checkpoint resumes after the last committed batch.
    Raises the query's error if it failed.
    """
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout) if timeout else query.awaitTermination()
    if timeout and not finished:
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout} s")
    error = query.exception()
    if error is not None:
        raise error
    return query


def drain_in_steps(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Like :func:`drain`, for thousands of micro-batches that take a few files each.

    ``Trigger.AvailableNow`` goes through the whole list of files for every
    micro-batch. Here the list is made once and worked off. Files that land
    meanwhile are taken too.
    """
    with _light_checkpoints(spark, checkpoint):
        query = run_every(writer, checkpoint, "0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


@contextmanager
def _light_checkpoints(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Keep the cost of a micro-batch's checkpoint the same however many came before; settings of the session win.

    To delete old entries of a file source's log, Spark lists all of them in
    every micro-batch, so they stay. On a local folder its default way to
    write a checkpoint starts several processes for each file, so there
    Hadoop's ``FileSystem`` writes them; other stores keep the default.
    """
    log = "spark.sql.streaming.fileSource.log"
    settings = {f"{log}.deletion": "false", f"{log}.compactInterval": "100"}
    if hadoop_path(spark, checkpoint)[0].getUri().getScheme() == "file":
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    chosen = spark.conf.getAll
    settings = {name: value for name, value in settings.items() if name not in chosen}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def run_every(writer: DataStreamWriter, checkpoint: str, interval: str = "1 second") -> StreamingQuery:
    """Start ``writer`` and keep it running: every ``interval`` it processes what has arrived.

    The caller stops the query. Started again with the same checkpoint it
    goes on after the last finished batch.
    """
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def run_continuous(writer: DataStreamWriter, checkpoint: str, interval: str = "2 seconds") -> StreamingQuery:
    """Start ``writer`` in continuous processing mode, checkpointing every ``interval``.

    Rows pass through as they arrive instead of in micro-batches. Spark
    allows this for sources such as Kafka and map-like plans only. The
    caller stops the query.
    """
    return writer.option("checkpointLocation", checkpoint).trigger(continuous=interval).start()


@dataclass
class Service:
    """A job that keeps running, and the table that it keeps up to date.

    ``query`` processes what has arrived at every interval. Whatever stops
    it, the next service with the same run goes on after the last finished
    batch; files that were not read yet are read then.
    """

    run: Run
    query: StreamingQuery
    table: Callable[[], DataFrame]
    _asked_before: set[str] = field(init=False)

    def __post_init__(self) -> None:
        self._asked_before = _stop_requests(self.run)

    def catch_up(self) -> None:
        """Wait until everything that has landed so far is in the table."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop after the batch that is being processed, if any."""
        batch = self._last_batch()
        while self.query.isActive and self.query.status["isTriggerActive"] and self._last_batch() == batch:
            time.sleep(0.05)
        self.query.stop()

    def serve(self, poll: float = 1.0) -> None:
        """Keep running until someone asks for a stop with :func:`ask_to_stop`; raises the query's error if it fails."""
        while not self.query.awaitTermination(poll):
            if _stop_requests(self.run) - self._asked_before:
                self.stop()

    def _last_batch(self) -> int | None:
        progress = self.query.lastProgress
        return progress["batchId"] if progress else None


def ask_to_stop(run: Run) -> None:
    """Ask the service of ``run`` to stop, from any machine that reaches the run's folder."""
    files, request = hadoop_path(run.spark, run.path("stop-requests", uuid.uuid4().hex))
    files.create(request).close()


def _stop_requests(run: Run) -> set[str]:
    files, folder = hadoop_path(run.spark, run.path("stop-requests"))
    return {s.getPath().getName() for s in files.listStatus(folder)} if files.exists(folder) else set()
