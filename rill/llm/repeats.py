"""Passages that repeat across documents, kept once."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.held import BROADCAST_LISTS, BROADCAST_NUMBERS, BROADCAST_TEXTS, held, removed, sized, stored
from rill.sources.tables import read_table

#: Repeats of fewer words are left alone.
LEAST_WORDS = 25
#: Words from which on a sentence, or a few short ones in a row, are looked up.
UNIT_WORDS = 12
#: Sentences of more words are looked up in parts, cut after words whose checksum is a multiple of this.
PART_WORDS = 32
#: Characters on each side of a first occurrence that a repeat is compared with.
AROUND = 400
#: Texts that a task has taken apart in Python at a time.
TEXTS_AT_ONCE = 500

_SENTENCE = re.compile(r"\w[^.!?\n。]*")
_WORD = re.compile(r"\w+")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, key: str = "doc_id",
                      text: str = "text", rank: str | None = None) -> DataFrame:
    """Keep the first occurrence of each passage and cut the others out of their texts.

    Returns one row per row of ``docs``: ``key``, ``text`` without the cut
    passages, and ``removed``, their places in the original text, in order:
    ``start`` and ``length`` in characters, ``digest`` of the first sentences
    that were found again, and ``kept_in``, the id of the document that has them
    first. The parts of a passage that other documents have first are listed
    one by one.

    Lines are taken apart into sentences, which are equal if their words are,
    ignoring case and punctuation; those under ``UNIT_WORDS`` words are
    compared together with what follows them. A repeat is extended word by
    word on both sides for as long as it agrees with the first occurrence
    (``AROUND`` characters at most), so it may begin and end inside a
    sentence. Repeats of ``least_words`` words or more are cut, with the
    punctuation after them.

    The first occurrence is that in the document of the lowest ``rank`` (by
    default the id), then of the lowest id, then the first in the text. Null
    ranks and ids come last. An occurrence that overlaps the first one loses
    only what follows it. Part of a first occurrence may be cut as a repeat
    of a still earlier passage. Documents that share an id and a text lose
    the same passages; a null text stays null. Other columns are left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text"),
                       *[F.col(c).alias("rank") for c in [rank] if c])
    order = f", rank {docs.schema[rank].dataType.simpleString()}" if rank else ""
    every = stored(rows.where("text is not null").mapInArrow(
        _units, f"id {kind}, print long{order}, start int, end int, digest long"))
    again = held(every.groupBy("digest").count().where("count > 1").select("digest"))
    units = stored(every.join(sized(again, BROADCAST_NUMBERS), "digest", "left_semi"))
    removed(every)
    first_by = [F.col("rank").isNull().alias("no_rank"), F.col("rank")] if rank else []
    place = F.struct(*first_by, F.col("id").isNull().alias("no_id"), "id", "start", "print", "end")
    firsts = units.groupBy("digest").agg(F.min(place).alias("first"))
    found = held(_repeats(units.join(sized(held(firsts), BROADCAST_LISTS), "digest").where(place != F.col("first"))))
    removed(units)
    from_first = ["kept_in", "first_print", "first_start", "first_end"]
    around = held(_surroundings(rows, found.where("open").select(from_first).distinct()))
    same_first = [found[c].eqNullSafe(around[c]) for c in from_first]
    found = held(found.join(sized(around, BROADCAST_TEXTS), same_first, "left").groupBy("id", "print").agg(F.array_sort(F.collect_list(
        F.struct("start", "end", F.lower(F.lpad(F.hex("digest"), 16, "0")).alias("digest"), found["kept_in"], "least", "before", "after"))).alias("found")))
    found = found.select(F.col("id").alias("_id"), F.col("print").alias("_print"), "found")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print"))
    ids = sized(found.select("_id", "_print"))  # so that no other text is shuffled
    cut = rows.join(ids, same, "left_semi").join(sized(found, BROADCAST_TEXTS), same).select("id", "text", "found").mapInArrow(
        _cuts(least_words), f"id {kind}, text string, removed array<{_span(kind)}>")
    return cut.withColumnRenamed("id", key).union(rows.join(ids, same, "left_anti").select(
        F.col("id").alias(key), "text", F.array().cast(f"array<{_span(kind)}>").alias("removed")))


def _repeats(matches: DataFrame) -> DataFrame:
    """Where a document repeats whole sentences of another, in a row: one row per stretch, none overlapping.

    ``least`` is the first character that may be cut, as a text keeps the
    first occurrence in itself. ``open`` tells that what stands before or
    after the stretch is no repeat.
    """
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("print") == F.col("first.print"))
    least = F.when(same, F.col("first.end")).otherwise(0)
    text = Window.partitionBy("id", "print")
    in_order = text.orderBy("start")
    before = text.orderBy("start", F.desc("end"), "digest").rowsBetween(Window.unboundedPreceding, -1)
    apart = (matches.select("id", "print", "digest", "first", least.alias("least"), "end", F.greatest("start", least).alias("start"))
             .where("start < end").withColumn("start", F.greatest("start", F.max("end").over(before))).where("start < end"))
    last = F.lag(F.struct("end", "first.id", "first.print")).over(in_order)
    touches = F.coalesce(last["end"] == F.col("start"), F.lit(False))
    goes_on = touches & last["id"].eqNullSafe(F.col("first.id")) & (last["print"] == F.col("first.print"))
    closed = F.coalesce(F.lead("start").over(in_order) == F.col("end"), F.lit(False))
    return (apart.withColumn("open", ~touches | ~closed).withColumn("new", (~goes_on).cast("int"))
            .withColumn("stretch", F.sum("new").over(in_order))
            .groupBy("id", "print", "stretch").agg(
                F.min(F.struct("start", "first", "digest", "least")).alias("a"), F.max(F.struct("end", "first")).alias("b"),
                F.bool_or("open").alias("open"))
            .select("id", "print", "a.start", "b.end", "a.digest", "a.least", "open", F.col("a.first.id").alias("kept_in"),
                    F.col("a.first.print").alias("first_print"), F.col("a.first.start").alias("first_start"),
                    F.col("b.first.end").alias("first_end")))


def _surroundings(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """``firsts`` with the text ``before`` and ``after`` each first occurrence."""
    same = F.col("id").eqNullSafe(F.col("kept_in")) & (F.col("print") == F.col("first_print"))
    from_char = F.greatest(F.col("first_start") - AROUND, F.lit(0))
    firsts = held(firsts)
    ids = sized(firsts.select("kept_in", "first_print").distinct())  # so that no other text is shuffled
    return rows.join(ids, same, "left_semi").join(sized(firsts), same).select(
        *firsts.columns, F.substring("text", from_char + 1, F.col("first_start") - from_char).alias("before"),
        F.substring("text", F.col("first_end") + 1, F.lit(AROUND)).alias("after")).dropDuplicates(firsts.columns)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``TEXTS_AT_ONCE`` at most, to hold few texts as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and digest of the shortest run of whole sentences with enough words, from each sentence on."""
    for batch in _parts(batches):
        row, start, end, digest = [], [], [], []
        for i, value in enumerate(batch["text"]):
            for first, last, words in _runs(value.as_py()):
                row.append(i)
                start.append(first)
                end.append(last)
                digest.append(xxhash.xxh3_64_intdigest(words) - 2**63)
        same = batch.select([c for c in batch.schema.names if c != "text"]).take(pa.array(row, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*same.columns, pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(digest, pa.int64())],
            [*same.schema.names, "start", "end", "digest"])


def _runs(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end (that of the next sentence) and words of each run of sentences that is looked up."""
    sentences = [(start, words) for start, words in _sentences(text) if words]
    starts = [*(start for start, _ in sentences), len(text)]
    parts = [" ".join(words) for _, words in sentences]
    counts = [0, *accumulate(len(words) for _, words in sentences)]
    for a in range(len(parts)):
        b = bisect_left(counts, counts[a] + UNIT_WORDS, a)
        if b == len(counts):
            return
        yield starts[a], starts[b], " ".join(parts[a:b])


def _sentences(text: str) -> Iterator[tuple[int, list[str]]]:
    """Start and words of each sentence, and of each part of a long one."""
    for sentence in _SENTENCE.finditer(text):
        words = _WORD.findall(sentence[0].lower())
        if len(words) <= PART_WORDS:
            yield sentence.start(), words
            continue
        start, part = sentence.start(), []
        for match in _WORD.finditer(text, *sentence.span()):
            start = start if part else match.start()
            part.append(match[0].lower())
            if zlib.crc32(part[-1].encode("utf-8", "replace")) % PART_WORDS == 0:
                yield start, part
                part = []
        if part:
            yield start, part


def _span(kind: str) -> str:
    return f"struct<start:int,length:int,digest:string,kept_in:{kind}>"


def _cuts(least_words: int):
    """A function of texts and their repeated units: the texts without their repeated passages, and the places of these."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            texts, places = [], []
            for value, units in zip(batch["text"], batch["found"], strict=True):
                whole, removed = value.as_py(), []
                for passage in _passages(whole, units.as_py()):
                    if len(_WORD.findall(whole, passage[0]["start"], passage[-1]["end"])) >= least_words:
                        removed += passage
                ends = [0, *(x["end"] for x in removed)]
                starts = [*(x["start"] for x in removed), len(whole)]
                texts.append("".join(whole[a:b] for a, b in zip(ends, starts, strict=True)))
                places.append([{"start": x["start"], "length": x["end"] - x["start"], "digest": x["digest"],
                                "kept_in": x["kept_in"]} for x in removed])
            span = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("digest", pa.string()),
                              ("kept_in", batch["found"].type.value_type.field("kept_in").type)])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string()), pa.array(places, pa.list_(span))],
                                             ["id", "text", "removed"])

    return cut


def _passages(text: str, units: list[dict]) -> Iterator[list[dict]]:
    """The repeated units that touch each other after each was extended, as one passage."""
    passage: list[dict] = []
    for unit in units:
        least = max(unit["least"], passage[-1]["end"] if passage else 0)
        unit["start"] = _before(text, unit["start"], least, unit["before"] or "")
        unit["end"] = _after(text, unit["end"], unit["after"] or "")
        if passage and unit["start"] > passage[-1]["end"]:
            yield _closed(text, passage)
            passage = []
        elif passage:
            unit["start"] = passage[-1]["end"]
        if unit["start"] < unit["end"]:
            passage.append(unit)
    if passage:
        yield _closed(text, passage)


def _before(text: str, start: int, least: int, before: str) -> int:
    """Where the words in front of ``start`` begin to agree with the last words of ``before``."""
    known = _WORD.findall(before)[len(before) >= AROUND:]
    words = list(_WORD.finditer(text, max(least, start - 2 * AROUND), start))
    for word, match in zip(reversed(known), reversed(words), strict=False):
        at = match.start()
        if word.lower() != match[0].lower() or at and at == start - 2 * AROUND and text[at - 1].isalnum():
            break
        start = at
    return start


def _after(text: str, end: int, after: str) -> int:
    """Where the words from ``end`` on cease to agree with the first words of ``after``."""
    known = _WORD.findall(after)
    for word, match in zip(known[:len(known) - (len(after) >= AROUND)], _WORD.finditer(text, end), strict=False):
        if word.lower() != match[0].lower():
            break
        end = match.end()
    while end < len(text) and not text[end].isalnum() and text[end] != "_":
        end += 1
    return end


def _closed(text: str, passage: list[dict]) -> list[dict]:
    """``passage`` without the line break at its end if it begins inside a line."""
    start, end = passage[0]["start"], passage[-1]["end"]
    if start and text[start - 1] != "\n" and (tail := re.search(r"\s*\n\s*\Z", text[passage[-1]["start"]:end])):
        passage[-1]["end"] -= len(tail[0])
    return passage


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with every repeated passage kept only in the first document that has it."""
    return repeated_passages(read_table(spark, folder, "documents"))
