"""Language identification from text, declared language, address and host."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.held import held, sized
from rill.sources.tables import read_table

#: Hashed byte trigrams that the text model tells apart.
BUCKETS = 1 << 16
#: Labelled texts per language that the text model is fitted on.
SAMPLE_TEXTS = 1000
#: Name of the model of text in no language: all trigrams equally likely.
UNKNOWN = "und"
#: Trigrams of a text overlap, so each counts as part of an independent one.
TEXT_WEIGHT = 1 / 3
#: Rows that a host's parent counts for in its prior, and a suffix's parent in its own.
PRIOR_ROWS = 20.0

_STEP = 1 << 20


@dataclass(frozen=True)
class TextModel:
    """Log likelihoods of byte trigrams, one column per language; the last is ``UNKNOWN``."""

    languages: tuple[str, ...]
    table: np.ndarray

    def scores(self, text: str | None) -> np.ndarray:
        """The text's log likelihood per language, over all of it; zeros without text."""
        total = np.zeros(len(self.languages))
        for buckets in _trigrams(text):
            total += self.table[buckets].sum(axis=0, dtype=np.float64)
        return total * TEXT_WEIGHT


def _trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the byte trigrams of ``text`` in lower case between two spaces, some at a time."""
    words = (text or "").lower().strip()
    data = np.frombuffer(f" {words} ".encode("utf-8", "replace") if words else b"", dtype=np.uint8)
    for at in range(0, len(data) - 2, _STEP):
        part = data[at:at + _STEP + 2].astype(np.uint32)
        code = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        yield (code * np.uint32(2654435761)) >> np.uint32(16)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = SAMPLE_TEXTS) -> TextModel:
    """Fit the text model on about ``per_language`` different texts of each language.

    A text is in the sample if its hash is low enough for its language, so
    the sample depends neither on the order of rows nor on their spread.
    Executors count trigrams; the driver gets one count per trigram bucket
    and language. Rows without text or language are left out; without any,
    only ``UNKNOWN`` remains.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(language).count().collect()}
    names = sorted(sizes)
    table = np.full((BUCKETS, len(names) + 1), 0.5)
    if names:
        share = F.create_map(*(F.lit(x) for n in names for x in (n, min(1.0, per_language / sizes[n]))))[F.col(language)]
        rank = F.xxhash64(text)
        sample = (rows.where(F.pmod(rank, F.lit(1 << 32)) < share * (1 << 32))
                  .groupBy(F.col(language).alias("language"), rank.alias("rank")).agg(F.first(text).alias("text")))
        counts = (sample.select("language", "text").mapInArrow(_count, "language string, bucket int, n long")
                  .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
        column = np.searchsorted(names, counts["language"].to_pylist())
        table[counts["bucket"].to_numpy(), column] += counts["n"].to_numpy()
    table[:, -1] = 1
    return TextModel((*names, UNKNOWN), np.log(table / table.sum(axis=0)).astype(np.float32))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"], strict=True):
            total = counts.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
            for buckets in _trigrams(text.as_py()):
                total += np.bincount(buckets, minlength=BUCKETS)
    for language, total in counts.items():
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(some)), pa.array(some.astype(np.int32)),
                                          pa.array(total[some])], ["language", "bucket", "n"])


def identify(rows: DataFrame, model: TextModel, text: str = "text", declared: str | Column | None = None,
             host: str | Column | None = None, suffix: str | Column | None = None) -> DataFrame:
    """Add ``language`` and ``confidence`` to ``rows`` by weighing all evidence together.

    For each language the probabilities of its evidence are multiplied and
    the products scaled to a sum of 1:

    * the whole text, by its byte trigrams;
    * ``declared``, the language that the markup names: how often texts in
      the language declare it;
    * ``host`` and ``suffix`` (the last part of its address): the share of the
      language among the host's texts, smoothed with its share under the
      suffix, which is smoothed with its share in all texts.

    Shares are counted over all rows, each text standing for its most likely
    language by text alone. Missing evidence counts as a value of its own. A
    text that is null or blank, and one more like random bytes than any
    language, is ``und``. Columns named
    ``language`` or ``confidence`` are replaced.
    """
    names = model.languages[:-1]
    given = {name: F.coalesce(F.lit(value) if value is None else F.col(value) if isinstance(value, str) else value,
                              F.lit("")).cast("string")
             for name, value in (("_declared", declared), ("_host", host), ("_suffix", suffix))}
    scored = rows.drop("language", "confidence").withColumns(given).withColumn("_text", _scores(model)(F.col(text)))
    if not names:
        return (scored.drop("_text", *given)
                .withColumns({"language": F.lit(UNKNOWN), "confidence": F.lit(0.0)}))
    evidence = _evidence(scored.select(*given, (F.array_position("_text", F.array_max("_text")) - 1).alias("guess")),
                         len(names))
    joined = scored.join(sized(evidence), [*given], "left")
    total = F.zip_with("_text", "_prior", lambda a, b: a + b)
    best = F.array_max("_total")
    return (joined.withColumn("_total", total)
            .withColumns({"language": F.coalesce(F.get(F.array(*map(F.lit, model.languages)),
                                                       F.array_position("_total", best).cast("int") - 1), F.lit(UNKNOWN)),
                          "confidence": F.coalesce(1 / F.aggregate("_total", F.lit(0.0), lambda s, x: s + F.exp(x - best)),
                                                   F.lit(0.0))})
            .drop("_text", "_prior", "_total", *given))


def _evidence(guesses: DataFrame, languages: int) -> DataFrame:
    """What each combination of declared language, host and suffix adds to a text's scores, as ``_prior``."""
    keys = ["_declared", "_host", "_suffix"]
    each = range(languages)
    seen = held(guesses.groupBy(*keys).agg(*(F.count_if(F.col("guess") == i).cast("double").alias(f"n{i}") for i in each)))
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in each]
    counts = [x or 0.0 for x in seen.agg(*sums).first()]
    overall = [(n + 1) / (sum(counts) + languages) for n in counts]

    def shares(parents: list[Column]) -> list[Column]:
        rows = sum((F.col(f"n{i}") for i in each), F.lit(0.0))
        return [(F.col(f"n{i}") + PRIOR_ROWS * parents[i]) / (rows + PRIOR_ROWS) for i in each]

    suffixes = seen.groupBy("_suffix").agg(*sums).select(
        "_suffix", *(x.alias(f"s{i}") for i, x in enumerate(shares([F.lit(p) for p in overall]))))
    hosts = seen.groupBy("_suffix", "_host").agg(*sums).join(suffixes, "_suffix").select(
        "_suffix", "_host", *(x.alias(f"h{i}") for i, x in enumerate(shares([F.col(f"s{i}") for i in each]))))
    declared = seen.groupBy("_declared").agg(*sums).select("_declared", *(
        ((F.col(f"n{i}") + 0.5) / (counts[i] + 1)).alias(f"d{i}") for i in each))
    unknown = sum((F.col(f"d{i}") * overall[i] for i in each), F.lit(0.0)) / 1000
    return held(seen.select(*keys).join(hosts, ["_suffix", "_host"]).join(declared, "_declared").select(
        *keys, F.array(*(F.log(F.col(f"h{i}") * F.col(f"d{i}")) for i in each), F.log(unknown)).alias("_prior")))


def _scores(model: TextModel):
    @F.arrow_udf("array<double>")
    def scores(column: pa.Array) -> pa.Array:
        rows = (model.scores(x.as_py()) for x in column)
        return pa.array([r.tolist() if r.any() else None for r in rows], pa.list_(pa.float64()))

    return scores


def in_known_language(docs: DataFrame, model: TextModel) -> DataFrame:
    """The documents in one of the model's languages; their source counts as host, ``lang`` as declared."""
    return identify(docs.withColumn("_lang", F.col("lang")), model, declared="_lang", host="source").where(
        F.col("language") != UNKNOWN).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: of its text, with its declared language and its source as evidence."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, fit(docs), declared="lang", host="source").select(
        "doc_id", "language", F.round("confidence", 6).alias("confidence"), (F.col("language") != UNKNOWN).alias("kept"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page: of its visible text, the markup's ``lang``, and its address."""
    pages = read_table(spark, folder, "pages")
    bare = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1))
    host = F.lower(F.regexp_extract("url", r"^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    rows = pages.select("page_id", bare.alias("text"), declared.alias("declared"), host.alias("host"),
                        F.substring_index(host, ".", -1).alias("suffix"))
    found = identify(rows, fit(read_table(spark, folder, "documents")), declared="declared", host="host", suffix="suffix")
    return found.select("page_id", "host", "declared", "language", F.round("confidence", 6).alias("confidence"))
