"""Periodic runs against a search of every period, over small made-up rows, odd ones included."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rill.llm import runs

SCHEMA = "doc_id long, text string"


def plain_runs(words):
    """Every stretch in which words one period apart agree, tried for each period."""
    found = {}
    for period in range(1, len(words) // runs.LEAST_PERIODS + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                if at + period - start >= max(runs.LEAST_WORDS, runs.LEAST_PERIODS * period):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng):
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 60]))}" for _ in range(rng.choice([0, 1, 25, 60, 150]))]
    start = rng.randrange(len(words) + 1)
    period = rng.randint(1, 1 + (len(words) - start) // 3)
    return words[:start] + [words[start + i % period] for i in range(len(words) - start)] + words[start // 2:start]


def test_runs_match_a_search_of_all_periods(spark):
    rng = random.Random(11)
    texts = [(i, rng.choice([" ", "\n", "\t \v"]).join(made_up(rng))) for i in range(400)]
    texts += [(500, None), (501, ""), (502, " \r\n"), (503, "one"), (504, "é 中 " * 30), (505, "a b c " * 20_000),
              (None, "no id " * 12), (1, "twice " * 24), (1, "twice " * 24)]
    docs = spark.createDataFrame(texts, SCHEMA).withColumn("runs", F.lit("clash"))
    got = [(r.doc_id, tuple(map(tuple, r.runs)), r.kept) for r in runs.periodic_runs(docs).collect()]
    want = []
    for doc, text in texts:
        words = re.findall(r"[^ \t-\r]+", text or "")
        found = plain_runs(words) if len(words) < 1000 else [(0, 60_000, 3)]
        repeats = {i for start, length, period in found for i in range(start + period, start + length)}
        want.append((doc, tuple(found), " ".join(w for i, w in enumerate(words) if i not in repeats)))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(bool(found) for _, found, _ in want) > 50


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=80), max_size=4))
def test_runs_of_several_texts_at_once(texts):
    flat = np.array([w for text in texts for w in text], dtype=np.int32)
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    got = list(zip(*(x.tolist() for x in runs.runs_of_words(flat, ends)), strict=True))
    assert got == [(end - len(text) + a, end - len(text) + a + n, p)
                   for end, text in zip(ends.tolist(), texts, strict=True) for a, n, p in plain_runs(text)]


def test_runs_of_an_empty_table(spark):
    assert runs.periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
