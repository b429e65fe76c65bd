"""Merkle manifests against plain recursive trees, over small made-up rows, odd ones included."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rill.llm.manifest import folded_root, merkle_manifest

SCHEMA = "id long, part string, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("count", [1, 2, 9, 300])
def test_trees_and_proofs_match_plain_ones(spark, count):
    rng = random.Random(count)
    rows = [(i, rng.choice(["a", "a", "a", "é", "", None]), rng.choice(["", None, "中", f"text {i}"])) for i in range(count)]
    rows += [(None, "a", "no id"), (0, "b", "twice"), (0, "b", "twice"), (0, "b", "other")] * (count > 2)
    parts = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        parts[row[1]].append(leaf(row))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    subroots = {p: top(parts[p]) for p in names}
    root = top([subroots[p] for p in names])
    data = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({"leaf": F.lit("clash"), "path": F.lit(0)})
    found = merkle_manifest(data, ["id", "part", "text"], "part", "id", keep=["id", "part", "text"])
    got = found.select("*", folded_root("leaf").alias("folded"), folded_root(F.sha2("leaf", 256)).alias("changed")).collect()
    assert sorted(((r.id, r.part, r.text) for r in got), key=str) == sorted(rows, key=str)
    for r in got:
        assert r.leaf == leaf((r.id, r.part, r.text)) and r.subroot == subroots[r.part]
        assert r.root == r.folded == root != r.changed
    assert len({(r.part, r.turns) for r in got}) == len(rows)


def test_manifest_of_an_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), ["id"], "part", "id", keep=["id"]).collect() == []
