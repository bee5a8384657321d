"""Connected components of a graph whose edges fit no single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.storage import saved

EDGE = "node long, root long"


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of one task: each node is tied to the least one it reaches there."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while (above := parent.get(root, root)) != root:
            root = above
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = np.fromiter(parent, np.int64, len(parent))
    roots = np.fromiter(map(find, parent), np.int64, len(parent))
    kept = nodes != roots
    yield pa.record_batch([pa.array(nodes[kept]), pa.array(roots[kept])], ["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's least node, for every node of the two columns of ``edges`` but the roots.

    Tasks first join what they hold.  Then every node's neighbours move to its
    least neighbour, larger and smaller ones in turn, until nothing changes;
    that takes a number of steps logarithmic in the longest path.
    """
    a, b = edges.columns
    oriented = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root")
    stars, before = saved(oriented.mapInArrow(_contract, EDGE).distinct()), None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first()
        if now == before or not now[0]:
            return stars
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        moved = small.select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = saved(moved.unionByName(least.select("node", F.col("least").alias("root"))).where("node != root").distinct())
