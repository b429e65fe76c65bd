"""Near-duplicate embeddings by exact all-pairs cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.components import connected_components
from rill.llm.held import held
from rill.sources.tables import read_table

#: Vectors of one block; a task compares two blocks.
BLOCK_ROWS = 4096
#: Rows of a block multiplied at a time, which bounds a task's memory.
STRIP_ROWS = 512


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id",
                    embedding: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``cosine`` and group what links reach.

    Returns one row per id: ``key``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether it is that id).

    All vectors of equal length are compared, block against block. Products
    of vectors rounded to 8 bits settle almost all pairs: with the length of
    each vector's rounding error known, a product is off by a known amount at
    most. Only pairs that could reach the threshold are computed again in
    double precision. A task returns counts and a star of links per group
    found, never all pairs.

    Vectors that are null, empty, zero or hold null or non-finite numbers
    link with nothing, nor does a null id. Of rows with an equal id, the
    smallest vector counts. Other columns are left out.
    """
    one = held(vectors.groupBy(key).agg(F.min(embedding).alias("vector")))
    usable = one.where(F.col(key).isNotNull() & (F.size("vector") > 0) & F.forall("vector", _finite)
                       & F.exists("vector", lambda x: x != 0))
    blocks = -(-usable.count() // block_rows) or 1
    own = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    tiles = (usable.select(F.col(key).alias("id"), F.col("vector").cast("array<double>").alias("vector"),
                           F.size("vector").alias("dims"), own.alias("own"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
    kind = vectors.schema[key].dataType.simpleString()
    found = held(tiles.groupBy("dims", "low", "high").applyInArrow(
        lambda table: _compare(table, cosine), f"id {kind}, n long, root {kind}"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.select("id", "root").where("id != root"))
    component = F.coalesce("component", key)
    return (one.select(key).join(counts, F.col(key) == F.col("id"), "left")
            .join(groups, F.col(key) == F.col("node"), "left")
            .select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col(key)).alias("kept")))


def _finite(x):
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Counts and stars of links between the two blocks of ``table``, or within its only block."""
    table = table.combine_chunks()
    ids = table["id"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    rows = flat.reshape(len(ids), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    own, low, high = (table[c].to_numpy() for c in ("own", "low", "high"))
    left = np.flatnonzero(own == low[0])
    same = low[0] == high[0]
    right = left if same else np.flatnonzero(own == high[0])
    out = {"id": [], "n": [], "root": []}
    if len(left) and len(right):
        rounded = Rounded(rows)
        columns = rounded.take(right)
        for at in range(0, len(left), STRIP_ROWS):
            strip = left[at:at + STRIP_ROWS]
            a, b = rounded.take(strip).possible(columns, cosine)
            a, b = strip[a], right[b]
            if same:
                a, b = a[a != b], b[a != b]
            hit = _reaches(rows, a, b, cosine)
            a, b = a[hit], b[hit]
            if len(a):
                n = np.bincount(a, minlength=len(ids))
                if not same:
                    n += np.bincount(b, minlength=len(ids))
                roots = _roots(ids, a, b)
                some = np.unique(np.concatenate([a, b]))
                for name, values in (("id", ids), ("n", n), ("root", roots)):
                    out[name].append(values[some])
    return pa.table({name: np.concatenate(parts) if parts else np.array([], dtype="int64" if name == "n" else ids.dtype)
                     for name, parts in out.items()})


class Rounded:
    """Unit vectors rounded to 8-bit integers, each with its own scale and error.

    The integers are held as 32-bit floats: their products and sums stay
    exact up to a thousand dimensions and are multiplied as matrices.
    """

    def __init__(self, rows: np.ndarray) -> None:
        self.scale = np.abs(rows).max(axis=1) / 127
        whole = np.rint(rows / self.scale[:, None])
        self.whole = whole.astype(np.int8)
        self.error = np.linalg.norm(rows - whole * self.scale[:, None], axis=1)

    def take(self, at: np.ndarray) -> Rounded:
        part = object.__new__(Rounded)
        part.scale, part.whole, part.error = self.scale[at], self.whole[at], self.error[at]
        return part

    def possible(self, other: Rounded, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs whose true product may reach ``cosine``.

        For unit x = x' + e and y = y' + f, the product x·y differs from x'·y'
        by at most |e| + |f| + |e||f|. The margin also covers the rounding of
        32-bit sums beyond a thousand dimensions.
        """
        product = self.whole.astype(np.float32) @ other.whole.astype(np.float32).T
        product *= other.scale.astype(np.float32)
        most = other.error.max()
        margin = self.error + most + self.error * most + 1e-6 * (1 + self.whole.shape[1] / 16)
        least = ((cosine - margin) / self.scale).astype(np.float32)
        return np.nonzero(product >= least[:, None])


def _reaches(rows: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float, step: int = 1 << 15) -> np.ndarray:
    """Whether each pair's cosine in double precision is at least ``cosine``."""
    parts = [np.einsum("ij,ij->i", rows[a[i:i + step]], rows[b[i:i + step]]) >= cosine
             for i in range(0, len(a), step)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=bool)


def _roots(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row the smallest id that the links ``a``-``b`` lead to."""
    root = ids.copy()
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if np.array_equal(before, root):
            return root


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine similarity of 0.9 or more."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
