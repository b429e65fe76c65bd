"""Periodic runs of words, found through a grammar of the texts' repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the shortest run, and periods that each run holds at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Bytes of text searched at a time in one task; a longer text is searched alone.
STEP_BYTES = 1 << 20

_SPACES = " \t\n\v\f\r"
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: A run has at least half of its words on one side of any boundary in it; so many of those recur a period later.
_RECURRING = LEAST_WORDS // 2 - LEAST_WORDS // LEAST_PERIODS


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the stretches of each text in which the same words come round again and again.

    Returns one row per row of ``docs``: ``key``; ``runs``, ordered by start
    and period, each with its ``start`` (a word number, from 0), ``length``
    and smallest ``period`` in words; and ``kept``, the text with one period
    of each run, its words joined by single spaces. A run has at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, and no neighbouring
    word continues it. Words are what ASCII white space parts, compared
    exactly.

    A null or blank text has no runs and an empty ``kept``. Repeated rows and
    null or repeated keys are allowed; other columns are left out. Texts are
    searched some at a time within the task that reads them, so no row is
    shuffled; a text must fit in a task's memory.
    """
    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _search, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, kept string")
    return found.select(F.col("id").alias(key), "runs", "kept")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.utf8_trim(pc.fill_null(batch["text"], ""), characters=_SPACES)
        step = np.cumsum(pc.binary_length(texts).to_numpy()) // STEP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield pa.RecordBatch.from_arrays([batch["id"].slice(a, b - a), *_collapsed(texts.slice(a, b - a))],
                                                 ["id", "runs", "kept"])
        pa.default_memory_pool().release_unused()  # the worker process stays for later tasks


def _collapsed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without their repeats."""
    split = pc.split_pattern_regex(texts, r"[\x09-\x0D\x20]+")
    words = split.flatten()
    ends = np.cumsum(np.diff(split.offsets.to_numpy()) - pc.equal(texts, "").to_numpy(zero_copy_only=False))
    words = words.filter(pc.not_equal(words, ""))  # an empty text is split into one empty word
    start, end, period = runs_of_words(words.dictionary_encode().indices.to_numpy(), ends)
    repeats = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    kept = np.cumsum(repeats)[:-1] == 0
    places = np.r_[0, ends]
    first = places[np.searchsorted(ends, start, side="right")]
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first, end - start, period)], ["start", "length", "period"])
    kept_ends = np.r_[0, np.cumsum(kept)][places].astype(np.int32)
    return (pa.ListArray.from_arrays(pa.array(np.searchsorted(start, places).astype(np.int32)), runs),
            pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_ends), words.filter(pa.array(kept))), " "))


def runs_of_words(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in texts of word numbers laid end to end; ``ends`` is where each text ends.

    * The texts are compressed into one grammar: the most frequent pairs of
      neighbouring symbols become new symbols, again and again, until each
      text is one symbol. A passage that repeats is mostly the same symbol.
    * Each run is cut by the boundary between the two parts of the smallest
      symbol that holds it. The runs across that boundary are computed once
      per symbol, however often it occurs.
    * They are then placed wherever the symbol was derived. A run cut short
      by the end of one symbol lies within the whole one that a larger symbol
      gave, and only the widest of each period stays.
    """
    symbols, at = _grammar(words, ends)
    found = [np.zeros((0, 4), dtype=np.int64)]
    for number in np.flatnonzero(_may_recur(words, symbols)).tolist():
        _, start, middle, end = symbols[number].tolist()
        runs = _across(words[start:end].tolist(), middle - start)
        found.append(np.column_stack([np.full(len(runs), symbols[number, 0]), runs]))
    name, start, end, period = np.concatenate(found).T
    first, last = np.searchsorted(at[0], name), np.searchsorted(at[0], name, side="right")
    each = last - first
    place = at[1][np.repeat(first - np.cumsum(each) + each, each) + np.arange(each.sum())]
    return _widest(place + np.repeat(start, each), place + np.repeat(end, each), np.repeat(period, each))


def _grammar(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols long enough for a run, and all places where they occur.

    The first array has a row per symbol: its number, and where it starts,
    is divided and ends at its first occurrence. The second has the number
    and the start of every occurrence, by number.

    Many pairs are replaced at a time: each that is more frequent than those
    that overlap it. Pairs of equal frequency are ordered by a hash, so equal
    passages are divided alike and a text of n words takes about log n steps.
    """
    symbol, start = words.astype(np.int64), np.arange(len(words) + 1)
    document = np.searchsorted(ends, start[:-1], side="right")
    symbols, places, number = [np.zeros((0, 4), dtype=np.int64)], [np.zeros((2, 0), dtype=np.int64)], int(symbol.max(initial=0)) + 1
    while (inside := document[1:] == document[:-1]).any():
        pair = symbol[:-1] << 32 | symbol[1:]
        mixed = pair.view(np.uint64) * _ODD
        mixed = (mixed ^ mixed >> np.uint64(32)) * _ODD
        slot = (mixed >> np.uint64(64 - max(len(pair).bit_length() + 1, 10))).astype(np.int64)
        count = np.minimum(np.bincount(slot[inside])[slot * inside], 1 << 22)
        rank = (count << 40 | (mixed >> np.uint64(24)).astype(np.int64)) * inside
        place = np.arange(len(pair))
        twin = (symbol[1:] == symbol[:-1]) & inside
        since = np.maximum.accumulate(np.where(twin, -1, place))
        rank[twin & ((place - since) % 2 == 0)] = 0  # of a row of equal symbols, pair the first two, the next two, ...
        chosen = np.flatnonzero((rank > np.r_[0, rank[:-1]]) & (rank >= np.r_[rank[1:], 0]))
        _, first, kind = np.unique(pair[chosen], return_index=True, return_inverse=True)
        long = start[chosen + 2] - start[chosen] >= LEAST_WORDS
        made = chosen[first]
        made_long = long[first]
        symbols.append(np.column_stack([number + np.arange(len(made)), start[made], start[made + 1], start[made + 2]])[made_long])
        places.append(np.stack([number + kind[long], start[chosen[long]]]))
        symbol[chosen] = number + kind
        number += len(made)
        stays = np.ones(len(symbol) + 1, dtype=bool)
        stays[chosen + 1] = False
        symbol, document, start = symbol[stays[:-1]], document[stays[:-1]], start[stays]
    at = np.concatenate(places, axis=1)
    return np.concatenate(symbols), at[:, np.argsort(at[0], kind="stable")]


def _may_recur(words: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Whether the words on one side of a symbol's boundary occur again on that side, as they must beside a run."""
    count = len(words) - _RECURRING + 1
    if count < 1 or not len(symbols):
        return np.zeros(len(symbols), dtype=bool)
    mixed = np.zeros(count, dtype=np.uint64)
    for k in range(_RECURRING):
        mixed = (mixed ^ words[k:k + count].astype(np.uint64)) * _ODD
        mixed ^= mixed >> np.uint64(29)
    bits = np.uint64(count.bit_length())
    order = np.sort(mixed >> bits << bits | np.arange(count, dtype=np.uint64))
    place = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    same = order[1:] >> bits == order[:-1] >> bits
    after, before = np.full(len(words) + 1, len(words)), np.full(len(words) + 1, -1)
    after[place[:-1][same]], before[place[1:][same]] = place[1:][same], place[:-1][same]
    _, start, middle, end = symbols.T
    left = middle - _RECURRING
    return (after[middle] + _RECURRING <= end) | (left >= start) & (before[np.maximum(left, 0)] >= start)


def _across(words: list[int], middle: int) -> np.ndarray:
    """Start, end and period of the runs in ``words`` that hold ``middle``; each period is found on its longer side."""
    right = _from_boundary(words[:middle], words[middle:])
    left = _from_boundary(words[:middle - 1:-1], words[middle - 1::-1])
    return np.concatenate([right, np.stack([len(words) - left[:, 1], len(words) - left[:, 0], left[:, 2]], axis=1)])


def _from_boundary(before: list[int], after: list[int]) -> np.ndarray:
    """The runs of ``before + after`` that have a whole period in ``after``.

    For each period p, the words p apart are compared from the boundary on
    to the right, and from it to the left, both in one pass over the words.
    """
    period = np.arange(1, min(len(after), (len(before) + len(after)) // LEAST_PERIODS) + 1)
    rightward = np.array([*matches(after), 0])[period]
    leftward = np.array(matches([*reversed(before), -1, *reversed(after), *reversed(before)]))[len(before) + 1 + len(after) - period]
    length = leftward + period + rightward
    runs = np.stack([len(before) - leftward, len(before) + period + rightward, period], axis=1)
    return runs[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]


def matches(items: list[int]) -> list[int]:
    """For each place, how many items from there on equal those at the start."""
    size = len(items)
    out = [size] * size
    low = high = 0
    for i in range(1, size):
        n = min(out[i - low], high - i) if i < high else 0
        if i + n >= high:
            while i + n < size and items[n] == items[i + n]:
                n += 1
            low, high = i, i + n
        out[i] = n
    return out


def _widest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches that lie in no other of their period, each once with its smallest period, by start and period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (end.max(initial=0) + 1) + end
    widest = reach > np.r_[-1, np.maximum.accumulate(reach)[:-1]]
    start, end, period = start[widest], end[widest], period[widest]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]
