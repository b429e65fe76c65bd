"""Turns crawled documents into token ids for training, one stage after the other.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``,
``folder`` holding the other input tables, and returns what it keeps; the
last returns token ids. ``run`` writes each stage's result to the session's
shared folder and reads it for the next, so a failed run loses one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rill.llm import boilerplate, contamination, languages, near_copies, pieces
from rill.llm.held import held, sized
from rill.sources.tables import read_table
from rill.streaming.jobs import Run


#: Documents handed to Python at a time; Spark's default of 10,000 takes much memory with long texts.
BATCH_ROWS = 1000


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the text model knows."""
    _small_batches(spark)
    return languages.in_known_language(docs, languages.fit(docs))


def no_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    return boilerplate.without_boilerplate(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    _small_batches(spark)
    dropped = held(near_copies.near_copies(docs).where("NOT kept").select("doc_id").distinct())
    return docs.join(sized(dropped), "doc_id", "left_anti").select(docs.columns)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return contamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, with digests of them and of the text that they give back."""
    _small_batches(spark)
    tokens = pieces.tokenized(docs, pieces.default_model())
    return pieces.digests(tokens, "ids")


def _small_batches(spark: SparkSession) -> None:
    """Set the session's batch size for Python; results don't depend on it."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


STAGES = [
    ("language", known_language),
    ("boilerplate lines", no_boilerplate),
    ("near copies", one_of_each),
    ("benchmarks", no_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    job = Run(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = job.output(f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
