"""Benchmark passages inside training documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.held import BROADCAST_LISTS, held, sized
from rill.sources.tables import read_table

#: Consecutive words of a window.
WINDOW_WORDS = 10


def plain_words(text: str | Column) -> Column:
    """The words of ``text`` joined by single spaces: ASCII letters in lower case, digits, other characters.

    ASCII punctuation, spaces and control characters separate words. A null
    text has none.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def benchmark_windows(items: DataFrame, words: int = WINDOW_WORDS, key: str = "item_id",
                      text: str = "text") -> DataFrame:
    """Each distinct run of ``words`` words of the items' texts, with the ids of the items that hold it.

    An item of fewer words, but not none, is one run. Returns ``window``,
    its number of words ``length``, and ``items``, ids as text; an item
    without an id adds its runs only.
    """
    split = items.select(F.col(key).cast("string").alias("item"), plain_words(text).alias("plain")).where(
        "plain != ''").select("item", F.split("plain", " ").alias("words"))
    runs = split.select("item", "words", F.explode(F.sequence(
        F.lit(1), F.greatest(F.size("words") - words + 1, F.lit(1)))).alias("at"))
    window = F.slice("words", F.col("at"), words)
    return (runs.select("item", F.array_join(window, " ").alias("window"), F.size(window).alias("length"))
            .groupBy("window", "length").agg(F.collect_set("item").alias("items")))


def benchmark_hits(docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Find every occurrence of the items' windows in the documents.

    Returns one row per row of ``docs``: ``key``; ``n_words``; ``spans``, the
    word places (from 0) that occurrences cover, ascending; ``items``, the
    ids of the items found, sorted as text. A document without a hit, with a
    null text or beside an empty benchmark has no spans. Null and repeated
    ids are allowed. Other columns are left out.

    A document is cut into blocks of half a window. Any occurrence covers at
    least one of them whole, so a block is looked up in the set of the
    windows' half-window runs, and only around a known one are full windows
    compared. Both sets are sent to every executor while they are small
    enough, and texts stay in the task that reads them unless very many
    documents have a known block.
    """
    hits = _hits(docs, benchmark_windows(items, words), key, text)
    names = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("print"), F.when(
        F.col(text).isNull(), 0).otherwise(F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))).alias("n_words"))
    same = names["id"].eqNullSafe(hits["id"]) & (names["print"] == hits["print"])
    return names.join(hits, same, "left").select(
        names["id"].alias(key), "n_words", F.coalesce("spans", F.array().cast("array<int>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _hits(docs: DataFrame, windows: DataFrame, key: str, text: str) -> DataFrame:
    """``id, print, spans, items`` of each different document in which windows occur."""
    windows = held(windows)
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    half = F.ceil(F.col("length") / 2).cast("int")
    run = F.array_join(F.slice(F.split("window", " "), F.col("at") + 1, half), " ")
    seeds = held(windows.select("window", "length", F.explode(F.sequence(F.lit(0), F.col("length") - half)).alias("at"))
                 .select("length", half.alias("half"), F.xxhash64(run).alias("seed")).distinct())
    texts = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    blocks = F.concat(F.array().cast("array<struct<half:int,block:int,seed:bigint>>"),
                      *(_blocks(n) for n in sorted({(n + 1) // 2 for n in lengths})))
    known = held(texts.select("id", "print", plain_words("text").alias("plain")).select("id", "print", F.inline(blocks))
                 .join(sized(seeds), ["half", "seed"]).groupBy("id", "print", "length")
                 .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence(
                     F.greatest(F.col("block") * half - F.col("length") + half, F.lit(0)), F.col("block") * half)))).alias("starts")))
    known = known.select(F.col("id").alias("_id"), F.col("print").alias("_print"), "length", "starts")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print"))
    # The words are an array's only element, so that they are split once and not for every window.
    around = F.flatten(F.transform(F.array(F.split(plain_words("text"), " ")), lambda words: F.transform("starts", lambda at: F.struct(
        at.alias("start"), F.array_join(F.slice(words, at + 1, F.col("length")), " ").alias("window")))))
    return (texts.join(sized(known, BROADCAST_LISTS), same).select("id", "print", "length", F.inline(around))
            .join(sized(windows), ["length", "window"])
            .select("id", "print", F.sequence("start", F.col("start") + F.col("length") - 1).alias("places"), "items")
            .groupBy("id", "print").agg(
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("places")))).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def _blocks(words: int) -> Column:
    """The consecutive blocks of ``words`` words of ``plain``: ``half`` (their length), ``block`` (their number), ``seed``."""
    found = F.regexp_extract_all("plain", F.lit(r"[^ ]++(?: [^ ]++){%d}" % (words - 1)), F.lit(0))
    return F.transform(found, lambda run, at: F.struct(F.lit(words).alias("half"), at.alias("block"), F.xxhash64(run).alias("seed")))


def without_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no window of the items occurs."""
    bad = held(_hits(docs, benchmark_windows(items), key, text).select(F.col("id").alias("_id"), F.col("print").alias("_print")))
    same = F.col(key).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_print"))
    return docs.join(sized(bad), same, "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat a ten-word run of a benchmark item, and which items."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("spans").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
