"""Text quality by a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.held import held, sized
from rill.sources.tables import read_table

#: Labelled rows that a model is fitted on; with more, an even part of them by hash.
FITTED_ROWS = 20_000
#: Trees that rules are taken from, and conditions of the longest rule.
TREES, DEPTH = 12, 3
#: Weight of the lasso penalty: the larger, the fewer rules stay.
PENALTY = 0.002
#: Score from which on a text counts as good.
LEAST_SCORE = 0.3

_CONDITION = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def statistics(text: str | Column) -> dict[str, Column]:
    """What the rules look at, each a double; 0 where a null, empty or blank text has nothing to count."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def characters(other: str) -> Column:
        """Characters outside the class ``other``."""
        return F.length(F.regexp_replace(text, other, "")).cast("double")

    words, chars = F.greatest(count(r"\S++"), F.lit(1.0)), F.greatest(F.length(text), F.lit(1)).cast("double")
    return {
        "words": count(r"\S++"),
        "word_length": characters(r"\s++") / words,
        "symbols": characters(r"[\p{L}\p{M}\p{N}\s.,;:'\"()?-]++") / chars,
        "capitals": characters(r"[^\p{Lu}]++") / chars,
        "digits": characters(r"[^\p{N}]++") / chars,
        "repeated_words": count(r"(?<!\S)(\S++)\s++\1(?!\S)") / words,
        "words_without_letters": count(r"(?<!\S)[^\p{L}\s]++(?!\S)") / words,
        "sentence_ends": count(r"\p{L}[.?!]+(?!\S)") / words,
        "lines": count(r"[^\n]++") / words,
    }


@dataclass(frozen=True)
class Rules:
    """Weighted rules; each is a conjunction of (statistic, ``<=`` or ``>``, value)."""

    rules: tuple[tuple[tuple[str, str, float], ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """The probability of a good text, from columns named as the statistics."""
        total = sum((F.when(holds(rule), weight).otherwise(0.0) for rule, weight in zip(self.rules, self.weights, strict=True)),
                    F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[tuple[str, str, float], ...]) -> Column:
    """Whether all conditions of ``rule`` hold."""
    return reduce(and_, (F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in rule))


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", rows: int = FITTED_ROWS) -> Rules:
    """Learn rules that tell texts with ``label`` 1 from those with 0.

    Small trees of a random forest are taken apart: the conditions on the
    way to each node are a rule. A logistic regression with a lasso penalty
    then weighs all rules together, and those with a weight stay. About
    ``rows`` rows are used, chosen by their text's hash. Rows without a label
    are left out; where only one label occurs, or none, no rule is learned
    and every text gets the share of good ones, smoothed.
    """
    named = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in named.groupBy("label").count().collect()}
    good, total = counts.get(1.0, 0), sum(counts.values())
    if len(counts) < 2:
        return Rules((), (), _logit((good + 1) / (total + 2)))
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 32)) < int((1 << 32) * min(1.0, rows / total))
    names = [*statistics("text")]
    sample = held(named.where(part).select("label", F.struct(*(c.alias(n) for n, c in statistics("text").items())).alias("of"))
                  .select("label", "of.*"))
    features = array_to_vector(F.array(*names)).alias("features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", subsamplingRate=0.7,
                                    seed=1).fit(sample.select("label", features))
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString, names)})
    if not rules:
        return Rules((), (), _logit((good + 1) / (total + 2)))
    holding = array_to_vector(F.array(*(holds(rule).cast("double") for rule in rules))).alias("features")
    weighed = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=100).fit(held(sample.select("label", holding)))
    kept = [(rule, float(w)) for rule, w in zip(rules, weighed.coefficients, strict=True) if w]
    return Rules(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(weighed.intercept))


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


def tree_rules(tree: str, names: list[str]) -> Iterator[tuple[tuple[str, str, float], ...]]:
    """The conditions on the way to each node of a tree that Spark printed, the tightest of each kind."""
    path: list[tuple[int, tuple[str, str, float]]] = []
    for indent, feature, sign, value in _CONDITION.findall(tree):
        while path and path[-1][0] >= len(indent):
            path.pop()
        path.append((len(indent), (names[int(feature)], sign, float(value))))
        tightest = {(name, sign): value for _, (name, sign, value) in path}  # further down, a tree only narrows a range
        yield tuple(sorted((name, sign, value) for (name, sign), value in tightest.items()))


def scored(docs: DataFrame, model: Rules, text: str = "text") -> DataFrame:
    """``docs`` with the ``score`` of each whole text, 0 to 1; a column of that name is replaced.

    A null text counts as an empty one, and both are scored like any other.
    """
    measured = docs.drop("score").select(F.struct("*").alias("_row"), *(c.alias(n) for n, c in statistics(text).items()))
    return measured.select("_row.*", model.score().alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of them, by a hash of the id, is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    model = fit(docs.join(sized(labels), "doc_id"))
    return scored(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
