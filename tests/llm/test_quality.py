"""The quality classifier: held-out accuracy on made-up texts, the rules themselves, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from rill.llm import quality

SCHEMA = "doc_id long, text string, quality int"
WORDS = ["stone", "river", "walks", "under", "a", "the", "of", "lantern", "seven", "quiet"]
TREE = """DecisionTreeClassificationModel: depth=2
  If (feature 1 <= 0.5)
   If (feature 1 <= 0.25)
    Predict: 0.0
   Else (feature 1 > 0.25)
    Predict: 1.0
  Else (feature 1 > 0.5)
   Predict: 1.0
"""


def made_up(seed, good):
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=rng.randint(8, 120))
    if not good:
        words = rng.choice([lambda: [w.upper() + "!!" for w in words], lambda: [w for w in words for _ in range(6)],
                            lambda: [w + "$#%" for w in words]])()
    return " ".join(words).capitalize() + "." if good else " ".join(words)


def test_unseen_texts_are_told_apart(spark):
    rows = [(i, made_up(i, i % 4 > 0), int(i % 4 > 0)) for i in range(800)]
    data = spark.createDataFrame(rows, SCHEMA)
    model = quality.fit(data.where("doc_id < 400"))
    assert 0 < len(model.rules) == len(model.weights)
    odd = [(1000, None, None), (1001, "", None), (1002, " \n ", None), (1003, "word " * 200_000, None), (None, "a word", None)]
    docs = data.where("doc_id >= 400").union(spark.createDataFrame(odd, SCHEMA)).withColumns({"score": F.lit("x"), "words": F.lit("y")})
    got = quality.scored(docs, model).collect()
    assert len(got) == 405 and all(0 <= r.score <= 1 and r.words == "y" for r in got)
    right = [(r.score >= quality.LEAST_SCORE) == r.quality for r in got if r.quality is not None]
    assert sum(right) >= 0.98 * len(right)
    scores = {r.doc_id: r.score for r in got}
    assert scores[1000] == scores[1001]


def test_rules_of_a_printed_tree():
    assert [*quality.tree_rules(TREE, ["a", "b"])] == [
        (("b", "<=", 0.5),), (("b", "<=", 0.25),), (("b", "<=", 0.5), ("b", ">", 0.25)), (("b", ">", 0.5),)]


@pytest.mark.parametrize("labels", [[], [None], [1, 1, None]])
def test_without_two_kinds_of_labels_all_texts_score_alike(spark, labels):
    model = quality.fit(spark.createDataFrame([(i, "text", x) for i, x in enumerate(labels)], SCHEMA))
    assert model.rules == ()
    got = quality.scored(spark.createDataFrame([(1, "a", 1), (2, None, 0)], SCHEMA), model).collect()
    assert [round(r.score, 6) for r in got] == [0.75 if 1 in labels else 0.5] * 2
    assert quality.scored(spark.createDataFrame([], SCHEMA), model).collect() == []
