"""Growing the trees of a random forest in Spark tasks.

Spark ML adds one level to its trees with each pass over all rows, so deep trees
need many passes, and keeps all nodes on its driver.  Here the rows that a tree
drew go to one task as soon as they are few enough for it, and that task grows
the rest of the tree.  Nodes with more rows are split by counts that all tasks
add up.  Splits are chosen by the rules of Spark ML: the largest loss of Gini
impurity among about the square root of the features, at quantiles of the rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sent along with the tasks, so that these need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: One task grows the tree below a node that holds at most about this many rows.
ROWS_IN_TASK = 500_000
#: Cut points between values are quantiles of about this many rows.
CUT_ROWS = 50_000
#: Nodes whose split statistics a task holds at once.
NODES_TOGETHER = 4096

BLOCKS = "tree int, node long, rows binary"
NODES = "tree int, node long, feature int, cut int, gain double, legitimate long, fraud long"
NUMBERED = (
    "tree int, id int, prediction double, impurity double, stats array<double>, rows long, gain double, "
    "left int, right int, feature int, threshold double"
)


def cut_points(values: np.ndarray, bins: int) -> np.ndarray:
    """Values between which ``bins`` bins hold about equally many of ``values``; fewer when few values differ."""
    values, counts = np.unique(values, return_counts=True)
    ends, places = np.cumsum(counts), list(range(len(values) - 1))
    if len(values) > bins:
        places, start = [], 0
        for left in range(bins, 1, -1):
            place = int(np.searchsorted(ends, start + (ends[-1] - start) / left))
            if place >= len(values) - 1:
                break
            places.append(place)
            start = ends[place]
    places = np.array(places, int)
    return values[places] / 2 + values[places + 1] / 2


def _draw(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray], trees: int, seed: int) -> Iterator[pa.RecordBatch]:
    """For each tree, the rows that it draws: a byte for each feature's bin, the label, and how often it was drawn."""
    draws = [np.random.default_rng([seed, tree, TaskContext.get().partitionId()]) for tree in range(trees)]
    for batch in batches:
        values = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
        if np.isnan(values).any():
            raise ValueError("labels and features of training rows must not be null")
        bins = [np.searchsorted(c, v) for c, v in zip(cuts, values)]
        coded = np.stack([*bins, values[-1], values[-1]], axis=1).astype(np.uint8)
        for tree, draw in enumerate(draws):
            coded[:, -1] = times = draw.poisson(1, len(coded))
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree], pa.int32()), pa.array([1], pa.int64()), pa.array([coded[times > 0].tobytes()], pa.binary())],
                ["tree", "node", "rows"],
            )


def _asked(tree: int, nodes: np.ndarray, features: int, seed: int) -> np.ndarray:
    """The features that each node may split by, drawn by a hash of its place in the tree."""
    start = np.random.SeedSequence([seed, tree]).generate_state(1, np.uint64)
    mixed = start + (nodes[:, None] * features + np.arange(features)).astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.argsort(mixed ^ (mixed >> np.uint64(31)), axis=1)[:, : math.ceil(math.sqrt(features))]


def _tally(coded: np.ndarray, at: np.ndarray, asked: np.ndarray, bins: int) -> np.ndarray:
    """Drawn rows by node, asked feature, bin and label."""
    counts = np.empty((*asked.shape, bins, 2))
    for k in range(asked.shape[1]):
        place = (at * bins + coded[np.arange(len(coded)), asked[at, k]]) * 2 + coded[:, -2]
        counts[:, k] = np.bincount(place, coded[:, -1], len(asked) * bins * 2).reshape(-1, bins, 2)
    return counts


def _best(counts: np.ndarray, asked: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's feature, last bin on the left and gain; feature -1 where no split separates the labels better."""
    left = np.cumsum(counts, axis=2) * weights
    whole = left[:, :, -1:]
    left = left[:, :, :-1]
    right = whole - left

    def purity(part):
        size = part.sum(-1)
        return np.divide((part**2).sum(-1), size, out=np.zeros_like(size), where=size > 0), size

    (pure_left, n_left), (pure_right, n_right), (pure, n) = purity(left), purity(right), purity(whole)
    gains = np.where((n_left > 0) & (n_right > 0), (pure_left + pure_right - pure) / n, 0.0).reshape(len(counts), -1)
    best = gains.argmax(1)
    gain = gains[np.arange(len(gains)), best]
    feature, cut = asked[np.arange(len(asked)), best // left.shape[2]], best % left.shape[2]
    return np.where(gain > 1e-12, feature, -1), cut, gain


def _grow(key: tuple, blocks: pa.Table, features: int, weights: np.ndarray, depth: int, bins: int, seed: int) -> pa.Table:
    """All nodes from one node down.  The children of node n are 2n and 2n + 1, and the root is 1."""
    tree, node = (k.as_py() for k in key)
    coded = np.frombuffer(b"".join(blocks["rows"].to_pylist()), np.uint8).reshape(-1, features + 2)
    found, work = [], [(coded, np.zeros(len(coded), np.int64), np.array([node]))]
    while work:
        coded, at, nodes = work.pop()
        totals = np.bincount(at * 2 + coded[:, -2], coded[:, -1], len(nodes) * 2).reshape(-1, 2)
        mixed = (totals > 0).all(1) & (int(nodes[0]).bit_length() <= depth)
        feature, cut, gain = np.full(len(nodes), -1), np.zeros(len(nodes), np.int64), np.full(len(nodes), -1.0)
        if mixed.any():
            stay = mixed[at]
            coded, at = coded[stay], (np.cumsum(mixed) - 1)[at[stay]]
            asked = _asked(tree, nodes[mixed], features, seed)
            feature[mixed], cut[mixed], gain[mixed] = _best(_tally(coded, at, asked, bins), asked, weights)
            at = np.flatnonzero(mixed)[at]
        found.append((nodes, feature, cut, gain, totals))
        parted = feature >= 0
        if parted.any():
            stay = parted[at]
            coded, at = coded[stay], at[stay]
            right = coded[np.arange(len(coded)), feature[at]] > cut[at]
            at = (np.cumsum(parted) - 1)[at] * 2 + right
            below = (nodes[parted, None] * 2 + [0, 1]).ravel()
            for first in range(0, len(below), NODES_TOGETHER):
                here = slice(None) if len(below) <= NODES_TOGETHER else (at >= first) & (at < first + NODES_TOGETHER)
                work.append((coded[here], at[here] - first, below[first : first + NODES_TOGETHER]))
    return _table(tree, *(np.concatenate(c) for c in zip(*found)))


def _table(tree: int, nodes, feature, cut, gain, totals) -> pa.Table:
    columns = {
        "tree": np.full(len(nodes), tree, np.int32), "node": nodes, "feature": feature.astype(np.int32), "cut": cut.astype(np.int32),
        "gain": np.where(feature < 0, -1.0, gain), "legitimate": totals[:, 0].astype(np.int64), "fraud": totals[:, 1].astype(np.int64),
    }
    return pa.table(columns)


def _split_large(blocks: DataFrame, features: int, weights: np.ndarray, depth: int, bins: int, seed: int) -> tuple[DataFrame, list]:
    """Split nodes until each has few enough rows for one task; the rows by node, and the nodes above them."""
    above = []
    while True:
        blocks = blocks.checkpoint()
        sizes = blocks.groupBy("tree", "node").agg((F.sum(F.length("rows")) / (features + 2)).alias("n"))
        large = {(r.tree, r.node) for r in sizes.where(F.col("n") > ROWS_IN_TASK).collect()}
        if not large:
            return blocks, above

        def count(batches, large=large):
            for batch in batches:
                for tree, node, rows in zip(*(c.to_pylist() for c in batch.columns)):
                    if (tree, node) in large:
                        coded = np.frombuffer(rows, np.uint8).reshape(-1, features + 2)
                        counts = _tally(coded, np.zeros(len(coded), np.int64), _asked(tree, np.array([node]), features, seed), bins)
                        yield pa.RecordBatch.from_pylist([{"tree": tree, "node": node, "rows": counts.tobytes()}], _arrow_blocks())

        def choose(key, counted):
            tree, node = (k.as_py() for k in key)
            asked = _asked(tree, np.array([node]), features, seed)
            counts = sum(np.frombuffer(c) for c in counted["rows"].to_pylist()).reshape(*asked.shape, bins, 2)
            feature, cut, gain = _best(counts, asked, weights)
            if node.bit_length() > depth:
                feature[:] = -1
            return _table(tree, np.array([node]), feature, cut, gain, counts[:, 0].sum(1))

        found = blocks.mapInArrow(count, BLOCKS).groupBy("tree", "node").applyInArrow(choose, NODES).collect()
        above += found
        splits = {(r.tree, r.node): (r.feature, r.cut) for r in found}

        def part(batches, splits=splits):
            for batch in batches:
                for tree, node, rows in zip(*(c.to_pylist() for c in batch.columns)):
                    parts = [(node, rows)]
                    if (tree, node) in splits:
                        feature, cut = splits[tree, node]
                        coded = np.frombuffer(rows, np.uint8).reshape(-1, features + 2)
                        right = coded[:, feature] > cut
                        parts = [(2 * node, coded[~right].tobytes()), (2 * node + 1, coded[right].tobytes())] if feature >= 0 else []
                    yield pa.RecordBatch.from_pylist([{"tree": tree, "node": n, "rows": r} for n, r in parts], _arrow_blocks())

        blocks = blocks.mapInArrow(part, BLOCKS)


def _arrow_blocks() -> pa.Schema:
    return pa.schema([("tree", pa.int32()), ("node", pa.int64()), ("rows", pa.binary())])


def _number(key: tuple, nodes: pa.Table, cuts: list[np.ndarray], weights: np.ndarray) -> pa.Table:
    """One tree's nodes numbered from 0 without gaps, parents before children."""
    nodes = nodes.sort_by("node")
    place, feature, cut = (nodes[c].to_numpy() for c in ("node", "feature", "cut"))
    counts = np.stack([nodes["legitimate"].to_numpy(), nodes["fraud"].to_numpy()], axis=1)
    stats, inner = counts * weights, feature >= 0
    size = stats.sum(1)
    child = np.where(inner, np.searchsorted(place, 2 * place), -1).astype(np.int32)
    return pa.table({
        "tree": nodes["tree"], "id": np.arange(len(place), dtype=np.int32),
        "prediction": (stats[:, 1] > stats[:, 0]).astype(float),
        "impurity": 1 - np.divide((stats**2).sum(1), size**2, out=np.ones_like(size), where=size > 0),
        "stats": pa.array(list(stats), pa.list_(pa.float64())), "rows": counts.sum(1), "gain": nodes["gain"],
        "left": child, "right": np.where(inner, child + 1, -1).astype(np.int32), "feature": nodes["feature"],
        "threshold": np.array([cuts[f][c] if f >= 0 else 0.0 for f, c in zip(feature, cut)]),
    })


def grow_trees(
    train: DataFrame, columns: Sequence[str], weights: dict[int, float], trees: int, depth: int, bins: int, seed: int
) -> DataFrame:
    """The nodes of ``trees`` trees on bootstrap draws of ``train``, as Spark ML saves them.

    ``train`` has labels 0 and 1 and should be laid out alike each time, as rows are drawn task by task.
    ``weights`` belong to the labels.
    """
    rows = train.count()
    if not rows:
        raise ValueError("no rows to train on")
    lot = F.pmod(F.xxhash64(F.lit("cut points"), *train.columns), F.lit(1 << 30)) / float(1 << 30)
    some = train.where(lot < CUT_ROWS / rows) if rows > CUT_ROWS else train
    values = some.select(*columns).toArrow()
    cuts = [cut_points(values[c].drop_null().to_numpy().astype(float), bins) for c in columns]
    by_label = np.array([weights.get(k, 1.0) for k in (0, 1)])
    rules = {"features": len(columns), "weights": by_label, "depth": depth, "bins": bins, "seed": seed}
    drawn = train.select(*columns, "label").mapInArrow(partial(_draw, cuts=cuts, trees=trees, seed=seed), BLOCKS)
    # A tree draws some 63 % of all rows, many of them more than once.
    blocks, above = _split_large(drawn, **rules) if rows * 0.65 > ROWS_IN_TASK else (drawn, [])

    # Wrapped, as Spark looks at the number of arguments.
    def grow(key, rows):
        return _grow(key, rows, **rules)

    def number(key, nodes):
        return _number(key, nodes, cuts, by_label)

    nodes = blocks.groupBy("tree", "node").applyInArrow(grow, NODES)
    if above:
        nodes = nodes.unionByName(train.sparkSession.createDataFrame(above, NODES))
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        F.when(F.col("feature") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    data = F.struct(
        "id", "prediction", "impurity", F.col("stats").alias("impurityStats"), F.col("rows").alias("rawCount"), "gain",
        F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split"),
    )
    return nodes.groupBy("tree").applyInArrow(number, NUMBERED).select(F.col("tree").alias("treeID"), data.alias("nodeData"))
