"""Merkle trees over the rows of a dataset, with a proof for every row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rill.llm.held import BROADCAST_LISTS, held, sized


def record_digest(*values: str | Column) -> Column:
    """The SHA-256 of a row's values, as lower-case hex.

    Each value goes in as the number of bytes of its text in UTF-8, a colon
    and the text; a null as a minus sign. So no two different rows give the
    same input.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def merkle_manifest(rows: DataFrame, columns: Sequence[str], group: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """Give every row its place in a Merkle tree, and the proof that it belongs there.

    The rows of each ``group`` value, by ``order``, are the leaves of a tree:
    digests are joined two by two, a last one without a neighbour alone,
    until one is left, the ``subroot``. The subroots, by group, nulls first,
    are the leaves of one more tree with the ``root``.

    Returns one row per row of ``rows``: the columns ``keep``, ``leaf`` (the
    digest of ``columns``), ``subroot``, ``root``, ``path``, the neighbours'
    digests from the leaf up to the root (empty where there was none), and
    ``turns``, whose lowest bits say on which side of them the row stands.
    ``folded_root`` recomputes the root from them. Null orders come first;
    rows equal in ``order`` stand by their digests. An empty table gives an
    empty result.
    """
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("order"), record_digest(*columns).alias("digest"),
                         F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    low, roots = _proven(leaves)
    subroots = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "digest",
                            F.struct(F.col("tree").alias("group"), F.col("digest").alias("subroot")).alias("kept"))
    high, root = _proven(subroots)
    tops = held(high.join(F.broadcast(root.select("tree", F.col("digest").alias("root"))), "tree").select(
        "kept.*", "root", F.col("path").alias("above"), F.col("place").alias("high")))
    return low.join(sized(tops, BROADCAST_LISTS), F.col("tree").eqNullSafe(F.col("group"))).select(
        *(F.col("kept")[c].alias(c) for c in keep), F.col("digest").alias("leaf"), "subroot", "root",
        F.concat("path", "above").alias("path"), F.expr("place + shiftleft(high, size(path))").alias("turns"))


def folded_root(leaf: str | Column, path: str | Column = "path", turns: str | Column = "turns") -> Column:
    """The root that ``leaf`` leads to along a manifest's ``path``; the manifest's own if the row is unchanged."""
    start = F.struct((F.col(leaf) if isinstance(leaf, str) else leaf).alias("digest"),
                     (F.col(turns) if isinstance(turns, str) else turns).alias("turns"))

    def join(at: Column, other: Column) -> Column:
        both = F.when(at["turns"] % 2 == 1, F.concat(other, at["digest"])).otherwise(F.concat(at["digest"], other))
        return F.struct(F.sha2(both, 256).alias("digest"), F.shiftright(at["turns"], 1).alias("turns"))

    return F.aggregate(path, start, join, lambda at: at["digest"])


def _proven(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with their ``place`` and ``path`` in the tree of each ``tree`` value, and the ``digest`` of each tree's root.

    Every node starts with the digest of its neighbour. Then the distance
    doubles: a node adds to its own path that of the ancestor where it ends.
    Only nodes on every second, fourth, eighth ... level are still needed, so
    all but the first tables joined to the leaves are small.
    """
    placed = _placed(leaves)
    level, nodes, steps = 0, placed.select("tree", "place", "size", "digest"), []
    roots = [nodes.where("size = 1").select("tree", "digest")]
    while not nodes.where("size > 1").isEmpty():
        half = F.shiftright("place", 1)
        nodes = held(nodes.where("size > 1").groupBy("tree", half.alias("place"), F.shiftright(F.col("size") + 1, 1).alias("size"))
                     .agg(F.max(F.when(F.col("place") % 2 == 0, F.col("digest"))).alias("left"),
                          F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("digest"))), F.lit("")).alias("right"))
                     .withColumn("digest", F.sha2(F.concat("left", "right"), 256)))
        roots.append(nodes.where("size = 1").select("tree", "digest"))
        children = F.array(F.struct((F.col("place") * 2).alias("place"), F.array("right").alias("path")),
                           F.struct((F.col("place") * 2 + 1).alias("place"), F.array("left").alias("path")))
        steps.append(nodes.select("tree", F.lit(level).alias("level"), F.explode(children).alias("child"))
                     .select("tree", "level", "child.*"))
        level += 1
    paths = placed.select("tree", "place", "digest", "kept", F.lit(0).alias("level"), F.array().cast("array<string>").alias("path"))
    if steps:
        above = reduce(DataFrame.union, steps)
        paths = _extended(paths, above.where("level = 0"), 0)
        distance = 1
        while distance < level:
            ends = held(above.where(F.col("level") % (2 * distance) == distance))
            paths = _extended(paths, ends, distance)
            above = _extended(above.where((F.col("level") > 0) & (F.col("level") % (2 * distance) == 0)), ends, distance)
            distance *= 2
    return paths, reduce(DataFrame.union, roots)


def _extended(paths: DataFrame, ends: DataFrame, distance: int) -> DataFrame:
    """``paths`` continued by those of the nodes ``distance`` levels higher, as far as there are any."""
    ends = ends.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"), F.col("place").alias("_place"), F.col("path").alias("_path"))
    same = (F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("level") + distance == F.col("_level"))
            & (F.shiftright("place", distance) == F.col("_place")))
    longer = F.when(F.col("_path").isNull(), F.col("path")).otherwise(F.concat("path", "_path"))
    return paths.join(sized(ends, BROADCAST_LISTS), same, "left").withColumn("path", longer).select(paths.columns)


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in their tree, from 0, and its ``size``.

    Rows are sorted into ranges, so a tree with most of all rows is spread
    over many tasks; each range's count gives the place where the next one
    starts. Equal rows are spread too.
    """
    order = ["order", "digest", "spread"]
    ranged = held(leaves.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange("tree", *order)
                  .withColumn("range", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("tree", "range").count().select(
        F.col("tree").alias("_tree"), F.col("range").alias("_range"), F.sum("count").over(tree).alias("size"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return held(ranged.withColumn("within", within)
                .join(sized(held(starts)), F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("range") == F.col("_range")))
                .select("tree", (F.col("start") + F.col("within")).alias("place"), "size", "digest", "kept"))
