"""Near-duplicate documents by order-sensitive MinHash and banded alignment."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.components import connected_components
from rill.llm.held import held, sized
from rill.sources.tables import read_table

#: Consecutive words of one shingle.
SHINGLE_WORDS = 5
#: Independent samples of each document.
SAMPLES = 12
#: Samples that a row of a sorted list carries.
CARRIED = 4
#: Neighbours compared in each sorted list.
REACH = 4

_WORD = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(5).integers(1, 2**63, SAMPLES, dtype=np.uint64)
_BLOCK = 1 << 16


def near_copies(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal or nearly so.

    Returns one row per row of ``docs``: ``key``, ``class_id`` (the smallest
    id of the document's group), and ``kept`` (whether the row has that id).

    Texts are compared word by word, ignoring case and punctuation. Their
    similarity is the number of words that an alignment matches in order,
    over the number of distinct places in both; two texts of ``similarity``
    or more are linked, and groups are what links reach. Partners are found
    by their five-word shingles:

    * Documents with the same words are one text from the start.
    * Each text is sampled twelve times: the two shingles that a random order
      puts first, in the order in which the text has them. Shingles carry the
      number of their occurrence, so repeats count.
    * Of the texts with a sample in common one is the pivot. Each text is
      aligned with the pivot that shares most samples with it, then with
      another one that is not yet in its group. A group of any size takes one
      alignment for each text, not for each pair.
    * Texts that still share samples with another group are sorted by them,
      and close neighbours that agree in several are aligned.
    * The rest are searched by their rarest shingles, of which two texts
      share one if ``similarity`` of their shingles match. So no such partner
      is missed, however many texts share a sample.

    A pair whose changed words are so spread that fewer shingles match is
    linked if it meets in the steps before. A text without words is alone in
    its group unless its id repeats. Rows with a null id get a null
    ``class_id`` and are kept. Rows that share an id share a group. Other
    columns are left out.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    prints = held(source.where("id is not null")
                  .mapInArrow(_sample, f"id {docs.schema[key].dataType.simpleString()}, words binary, size int, "
                               "sample array<long>"))
    texts = held(prints.groupBy("words").agg(F.min(F.struct("id", "size", "sample")).alias("first"))
                 .select("words", "first.*"))
    entries = texts.where("size > 0").select("id", "size", F.col("id").alias("group"), F.explode(F.array_distinct("sample")).alias("value"))
    members, links, tried = held(_shared(entries)), None, None
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for search in (_pivots, _pivots, _neighbours, _apart):
        if links is not None:
            groups = connected_components(links)
            members = held(_shared(members.join(sized(groups), F.col("id") == F.col("node"), "left")
                                   .select("id", "size", F.coalesce("component", "group").alias("group"), "value")))
        new = search(members, tried, similarity, texts, source)
        new = held(new.repartition(tasks, "a"))  # few bytes, but much work each
        found = _aligned(source, new, similarity)
        links = found if links is None else links.union(found)
        tried = new if tried is None else tried.union(new)
    copies = prints.join(texts.select("words", F.col("id").alias("first")), "words").select("id", "first")
    classes = held(connected_components(links.union(copies)))
    return docs.select(key).join(sized(classes), F.col(key) == F.col("node"), "left").select(
        key, F.coalesce("component", key).alias("class_id"),
        F.coalesce(F.col("component") == F.col(key), F.lit(True)).alias("kept"))


def _shared(entries: DataFrame) -> DataFrame:
    """The rows of ``entries`` whose ``value`` several groups have."""
    mixed = held(entries.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                 .where("low != high").select("value"))
    return entries.join(sized(mixed), "value", "left_semi")


def _may_match(size: Column, other: Column, similarity: float) -> Column:
    """Whether two numbers of shingles allow the similarity of the words."""
    more = SHINGLE_WORDS - 1
    return F.least(size, other) + more >= (F.greatest(size, other) + more) * similarity - 1e-6


def _untried(pairs: DataFrame, tried: DataFrame | None) -> DataFrame:
    return pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti")


def _pivots(members: DataFrame, tried: DataFrame | None, similarity: float, *_: DataFrame) -> DataFrame:
    """Each text with the pivot of another group that has most samples in common with it."""
    pivots = held(members.groupBy("value").agg(F.min(F.struct("group", "id", "size")).alias("low"),
                                               F.max(F.struct("group", "id", "size")).alias("high"))
                  .select("value", F.explode(F.array("low", "high")).alias("pivot")))
    pairs = (members.join(sized(pivots), "value")
             .where((F.col("group") != F.col("pivot.group")) & _may_match(F.col("size"), F.col("pivot.size"), similarity))
             .groupBy("id", F.col("pivot.id").alias("pivot")).count()
             .select("id", "pivot", "count", F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")))
    return _untried(pairs, tried).groupBy("id").agg(F.max(F.struct("count", "a", "b")).alias("best")).select("best.a", "best.b").distinct()


def _neighbours(members: DataFrame, tried: DataFrame | None, similarity: float, texts: DataFrame, *_: DataFrame) -> DataFrame:
    """Pairs of texts at most ``REACH`` places apart in a sorted list that may reach ``similarity``.

    For each sample the texts are sorted by it and the next three. Pairs are
    of different groups and agree in several, and neither is too long for
    the other.
    """
    kind = members.schema["id"].dataType.simpleString()
    order = ["list", "values", "id"]
    lists = (texts.join(sized(held(members.select("id", "group").distinct())), "id").select("id", "group", "size", F.explode(F.array(*(
        F.struct(F.lit(i).alias("list"), F.array(*(F.col("sample")[(i + k) % SAMPLES] for k in range(CARRIED))).alias("values"))
        for i in range(SAMPLES)))).alias("entry")).select("id", "group", "size", "entry.*"))
    pairs = (lists.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(lambda batches: _pairs(batches, similarity), f"a {kind}, b {kind}"))
    return _untried(pairs.distinct(), tried)


def _pairs(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Compare each row with the ``REACH`` rows before it; the last rows of a batch are carried to the next.

    Rows on the two sides of a range boundary are not compared; like those
    further apart, they are left to ``_apart``.
    """
    tail = None
    for batch in batches:
        rows = [batch[c].to_numpy(zero_copy_only=False) for c in ("id", "group", "list", "size")]
        rows.append(batch["values"].flatten().to_numpy().reshape(-1, CARRIED))
        if tail is not None:
            rows = [np.concatenate(x) for x in zip(tail, rows, strict=True)]
        ids, groups, lists, sizes, values = rows
        first = 0 if tail is None else len(tail[0])
        out = []
        for step in range(1, REACH + 1):
            b = np.arange(max(first, step), len(ids))
            a = b - step
            equal = values[a] == values[b]
            near = equal[:, 0] & (equal.sum(axis=1) > 1) & (lists[a] == lists[b]) & (groups[a] != groups[b])
            more = SHINGLE_WORDS - 1
            near &= np.minimum(sizes[a], sizes[b]) + more >= similarity * (np.maximum(sizes[a], sizes[b]) + more) - 1e-6
            out.append((ids[a[near]], ids[b[near]]))
        a, b = (np.concatenate(x) for x in zip(*out, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        tail = [x[-REACH:] for x in rows]


def _apart(members: DataFrame, tried: DataFrame | None, similarity: float, _: DataFrame, source: DataFrame) -> DataFrame:
    """Pairs of different groups that may have ``similarity`` of their shingles in common, among all ``members``.

    With the shingles of all texts in one order, rarest first, two similar
    texts share one among the first of each: were it later, too few would be
    left to match. Shingles of a single group come before all others and
    need no search. Of the texts with a shingle, those of its largest group
    are only paired with the rest.
    """
    texts = held(members.select("id", "group").distinct())
    kind = members.schema["id"].dataType.simpleString()
    items = held(source.where("text is not null").join(sized(texts), "id").select("id", "group", "text").mapInArrow(
        _items, f"id {kind}, group {kind}, print long, size int, items array<long>"))
    each = items.select("id", "group", "print", "size", F.explode("items").alias("item"))
    common = held(each.groupBy("item").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
                  .where("low != high").select("item", "n"))
    ranked = (each.join(sized(common), "item").groupBy("id", "group", "print", "size")
              .agg(F.array_sort(F.collect_set(F.struct("n", "item"))).alias("ranked"))
              .withColumn("before", F.col("size") - F.size("ranked"))
              .withColumn("first", F.col("size") - F.ceil(F.col("size") * similarity - 1e-6) + 1 - F.col("before")).where("first > 0"))
    first = held(ranked.select("id", "group", "size", "before", F.posexplode(F.slice("ranked", 1, F.col("first").cast("int"))))
                 .select("id", "group", "size", (F.col("size") - F.col("before") - F.col("pos")).alias("left"), "col.item"))
    largest = (first.groupBy("item", "group").count().groupBy("item")
               .agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").select("item", "largest"))
    first = held(first.join(largest, "item"))
    a, b = first.where("group != largest").alias("a"), first.alias("b")
    both = F.col("a.size") + F.col("b.size")
    pairs = a.join(b, (F.col("a.item") == F.col("b.item")) & (F.col("a.group") != F.col("b.group"))
                   & ((F.col("b.group") == F.col("b.largest")) | (F.col("a.id") < F.col("b.id")))
                   & (F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * similarity - 1e-6)
                   & (F.least("a.left", "b.left") >= F.ceil(both * similarity / (1 + similarity) - 1e-6)))
    return _untried(pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct(), tried)


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text, and a digest of them."""
    hashes = WordHashes()
    for batch in batches:
        found = [shingles(text.as_py(), hashes).view(np.int64) for text in batch["text"]]
        prints = [xxhash.xxh3_64_intdigest(x.tobytes()) - 2**63 for x in found]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["group"], pa.array(prints, pa.int64()), pa.array(map(len, found), pa.int32()),
             pa.array(found, pa.list_(pa.int64()))], ["id", "group", "print", "size", "items"])


def _aligned(source: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts reach ``similarity``."""
    needed = held(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = source.join(sized(needed), "id", "left_semi").where("text is not null")
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    kind = pairs.schema["a"].dataType.simpleString()
    return held(both.mapInArrow(lambda batches: _similar(batches, similarity), f"a {kind}, b {kind}"))


def _similar(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str, list[str]] = {}
        keep = []
        for a, b in zip(batch["text_a"], batch["text_b"], strict=True):
            pair = []
            for text in (a.as_py(), b.as_py()):
                if text not in known:
                    if len(known) > 64:
                        known.clear()
                    known[text] = _WORD.findall(text.lower())
                pair.append(known[text])
            keep.append(word_similarity(*pair, similarity) >= similarity)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        pa.default_memory_pool().release_unused()  # the worker process stays for later tasks


class WordHashes(dict):
    """64-bit hashes of words; forgets all when it holds too many."""

    limit = 100_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes | None = None) -> np.ndarray:
    """Hashes of the text's five-word shingles in order, each labelled with its occurrence.

    A text of fewer words, but not none, is one shingle.
    """
    words = _WORD.findall((text or "").lower())
    hashes = WordHashes() if hashes is None else hashes
    codes = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    if not len(codes):
        return codes
    width = min(SHINGLE_WORDS, len(codes))
    count = len(codes) - width + 1
    out = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        out = (out ^ codes[k:k + count]) * _ODD
        out ^= out >> np.uint64(31)
    order = np.argsort(out, kind="stable")
    ranked = out[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    if not new.all():
        place = np.arange(count)
        occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
        out[order] = ranked + occurrence.astype(np.uint64) * _ODD
    return out


def word_similarity(a: list[str], b: list[str], least: float) -> float:
    """Words that an alignment of ``a`` and ``b`` matches, over the places of both; 0 if surely under ``least``.

    An alignment that reaches ``least`` leaves a bounded number of places
    unmatched, so it stays in a band of that width around the diagonal; only
    matches in the band count. A row of the alignment is one number with a
    bit for each word of ``a``; the cleared ones are the matches so far.
    """
    total = len(a) + len(b)
    needed = least * total / (1 + least) - 1e-9
    if min(len(a), len(b)) < needed or (Counter(a) & Counter(b)).total() < needed:
        return 0.0
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    tail = 0
    while tail < end - start and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[start:len(a) - tail], b[start:len(b) - tail]
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(a):
        places[word] |= 1 << i
    whole, band = (1 << len(a)) - 1, int(total - 2 * needed) + 1
    row = whole
    for i, word in enumerate(b):
        found = places.get(word, 0)
        if found and band < len(a):
            low = max(0, i - band)
            found = (found >> low & (1 << (i + band + 1 - low)) - 1) << low
        if matched := row & found:
            row = (row + matched | row - matched) & whole
    count = start + tail + len(a) - row.bit_count()
    return count / (total - count)


def sample(items: np.ndarray) -> np.ndarray:
    """Twelve values, each of the two shingles that a random order puts first, combined in text order."""
    best = None
    for at in range(0, len(items), _BLOCK):
        part = items[at:at + _BLOCK]
        ranks = (part[None, :] ^ _SEEDS[:, None]) * _ODD
        first = ranks.argmin(axis=1)
        rows = np.arange(SAMPLES)
        low = ranks[rows, first].copy()
        ranks[rows, first] = np.iinfo(np.uint64).max
        second = ranks.argmin(axis=1)
        found = np.stack([low, ranks[rows, second]], axis=1), np.stack([first, second], axis=1) + at
        if best is not None:
            found = tuple(np.concatenate(x, axis=1) for x in zip(best, found, strict=True))
            lowest = np.argsort(found[0], axis=1, kind="stable")[:, :2]
            found = tuple(np.take_along_axis(x, lowest, axis=1) for x in found)
        best = found
    if best is None:
        return np.zeros(0, dtype=np.int64)
    places = np.sort(best[1], axis=1)
    pair = (items[places[:, 0]] * _ODD) ^ (items[places[:, 1]] >> np.uint64(1))
    return (pair * _ODD).view(np.int64)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        digests, sizes, samples = [], [], []
        for text in batch["text"]:
            items = shingles(text.as_py(), hashes)
            sizes.append(len(items))
            samples.append(sample(items))
            digests.append(xxhash.xxh128_digest(items.tobytes()) if len(items) else None)
        offsets = np.cumsum([0, *map(len, samples)]).astype(np.int32)
        flat = np.concatenate(samples) if samples else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(digests, pa.binary()), pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
            ["id", "words", "size", "sample"])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of equal or nearly equal texts that each belongs to."""
    return near_copies(read_table(spark, folder, "documents"))
