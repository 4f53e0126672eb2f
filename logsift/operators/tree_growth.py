"""Decision trees for all folds and settings of a grid search, grown together.

A tree of MLlib reads the rows once per level, for one training set and one
setting. Here one pass per level serves them all: trees of one fold that still
agree on the splits above a node share its class counts, whatever their
impurity or leaf size. Tasks count the classes per feature and bin, the counts
of a node meet in a shuffle, and only the chosen splits reach the driver.

Bins, gains and ties follow MLlib, so a tree equals the one that it fits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.flows import sample
from logsift.session import ship_package

BINS = 256
# As in MLlib, bins are cut at quantiles of so many rows at most. All rows are counted in them.
QUANTILE_ROWS = BINS ** 2
# Rows that a task counts at a time.
BLOCK_ROWS = 100_000
# The counts of a node with more rows meet in several groups, each for a few features.
LARGE_NODE, FEATURES_AT_ONCE = 5_000, 6

SPLIT_SCHEMA = ("node long, setting int, gain double, feature int, bin int, left_rows long, left_class int, "
                "left_pure boolean, right_rows long, right_class int, right_pure boolean")


def bin_limits(values: np.ndarray) -> np.ndarray:
    """Upper limits of all bins of a feature but the last: between all values if they are few, else near quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(between) < BINS:
        return between
    upto = np.cumsum(counts)
    middle = (upto[:-1] + upto[1:]) / 2
    chosen, stride = [], len(values) / BINS
    at = np.searchsorted(middle, stride, "right")
    while at < len(middle):
        chosen.append(at)
        at = max(at + 1, np.searchsorted(middle, stride * (len(chosen) + 1), "right"))
    return between[chosen]


def fold_limits(folded: DataFrame, folds: Sequence[int], share: float, seed: int) -> dict[tuple[int, int], np.ndarray]:
    """The bin limits of each (fold, feature), from the rows outside the fold."""
    def limits(rows: pd.DataFrame) -> pd.DataFrame:
        fold, x = rows["fold"].to_numpy(), rows["x"].to_numpy()
        return pd.DataFrame({"fold": folds, "i": rows["i"].iloc[0],
                             "limits": [bin_limits(x[fold != f]) for f in folds]})

    rows = folded if share >= 1 else sample(folded, share, seed)
    found = (rows.select("fold", F.posexplode("features").alias("i", "x")).groupBy("i")
             .applyInPandas(limits, "fold int, i int, limits array<double>").collect())
    return {(r["fold"], r["i"]): np.array(r["limits"], dtype=float) for r in found}


def impurity(criterion: str, counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gini impurity or entropy (in bits) of class counts; classes lie along the first axis."""
    out = np.full(rows.shape, 1.0 if criterion == "gini" else 0.0)
    for of_class in counts:
        share = of_class / rows
        out -= share * (share if criterion == "gini" else np.log(np.where(share > 0, share, 1.0)) / np.log(2))
    return out


def best_splits(counts: np.ndarray, settings: Sequence[tuple[str, int]]) -> list[tuple]:
    """The split of greatest gain for each (criterion, least rows of a leaf) that has one.

    ``counts`` has the rows of a node by feature, bin and class. Of equal gains the
    first feature and bin win. Fields are those of ``SPLIT_SCHEMA`` after ``node``."""
    total = counts[0].sum(axis=0)
    present = np.flatnonzero(total)
    left = counts[:, :, present].cumsum(axis=1).reshape(-1, len(present))
    n = total.sum()
    at = np.flatnonzero((left.sum(axis=1) > 0) & (left.sum(axis=1) < n))
    left = left[at].T
    right = total[present][:, None] - left
    n_left, n_right = left.sum(axis=0), right.sum(axis=0)
    gains = {c: (impurity(c, total[present], np.array(n)) - n_left / n * impurity(c, left, n_left)
                 - n_right / n * impurity(c, right, n_right)) for c in {c for c, _ in settings}}
    found = []
    for i, (criterion, leaf) in enumerate(settings):
        allowed = np.flatnonzero((n_left >= leaf) & (n_right >= leaf))
        if not len(allowed):
            continue
        best = allowed[gains[criterion][allowed].argmax()]
        gain = float(gains[criterion][best])
        if gain > 0:
            sides = [(int(s.sum()), int(present[s.argmax()]), bool(s.max() == s.sum())) for s in (left[:, best], right[:, best])]
            found.append((i, gain, int(at[best]) // BINS, int(at[best]) % BINS, *sides[0], *sides[1]))
    return found


def count_classes(bins: np.ndarray, y: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells (feature, bin, class) that have rows, as one number each, and their rows."""
    cells = ((np.arange(len(bins))[:, None] * BINS + bins) * classes + y).ravel()
    if len(cells) < 20_000:
        return np.unique(cells, return_counts=True)
    counts = np.bincount(cells)
    used = np.flatnonzero(counts)
    return used, counts[used]


def binned_rows(folded: DataFrame, limits: dict[tuple[int, int], np.ndarray], folds: Sequence[int], features: int,
                parts: int) -> tuple[DataFrame, list[np.ndarray]]:
    """``fold, y, codes`` of all rows, and for each feature a table (fold, code) -> bin.

    A code is a row's place among the limits of all folds, so a row is kept once."""
    every = [np.unique(np.concatenate([limits[f, i] for f in folds])) for i in range(features)]
    bins = [np.stack([np.append(np.searchsorted(limits[f, i], every[i]), len(limits[f, i])) for f in folds])
            for i in range(features)]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = np.vstack(rows["features"])
                codes = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(every)], axis=1).astype(np.uint16)
                yield pd.DataFrame({"fold": rows["fold"], "y": rows["y"].astype(int), "codes": [c.tobytes() for c in codes]})

    coded = folded.select("fold", "y", "features").mapInPandas(encode, "fold int, y int, codes binary")
    return coded.repartition(parts), bins


def node_counts(open_nodes: dict[int, int], splits: dict[int, list], roots: dict[int, int], bins,
                classes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A task that leads its rows down the shared trees and counts classes in the open nodes.

    ``open_nodes`` gives the features to count at once, ``splits`` the (feature,
    bin, left node, right node) that trees chose at a node, ``roots`` the node of each fold."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = [b for b in batches if len(b)]
        if not block:
            return
        block = pd.concat(block)
        codes = np.frombuffer(b"".join(block["codes"]), np.uint16).reshape(len(block), -1).T
        fold, labels = block["fold"].to_numpy(), block["y"].to_numpy()

        def visit(node: int, x: np.ndarray, y: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
            if not len(rows):
                return
            if node in open_nodes:
                for first in range(0, len(x), open_nodes[node]):
                    cells, counts = count_classes(x[first:first + open_nodes[node], rows], y[rows], classes)
                    yield node, first, cells.astype(np.uint32).tobytes(), counts.astype(np.uint32).tobytes()
            for feature, last_bin, left, right in splits.get(node, ()):
                low = x[feature, rows] <= last_bin
                yield from visit(left, x, y, rows[low])
                yield from visit(right, x, y, rows[~low])

        for at, (f, root) in enumerate(roots.items()):
            used = np.flatnonzero(fold != f)
            x = np.stack([table[at].astype(np.uint8)[c[used]] for table, c in zip(bins.value, codes)])
            yield pd.DataFrame(visit(root, x, labels[used], np.arange(len(used))), columns=["node", "first", "cells", "counts"])
    return run


def choose_splits(settings: Sequence[tuple[str, int]], classes: int, features: int,
                  open_nodes: dict[int, int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that adds up the counts of a node and finds its best splits."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        node, first = int(rows["node"].iloc[0]), int(rows["first"].iloc[0])
        width = min(open_nodes[node], features - first)
        counts = np.zeros(width * BINS * classes, dtype=np.int64)
        for cells, n in zip(rows["cells"], rows["counts"]):
            counts[np.frombuffer(cells, np.uint32)] += np.frombuffer(n, np.uint32)
        found = best_splits(counts.reshape(width, BINS, classes), settings)
        return pd.DataFrame([(node, s, gain, first + feature, *rest) for s, gain, feature, *rest in found],
                            columns=[c.split()[0] for c in SPLIT_SCHEMA.split(", ")])
    return run


class GrowingTree:
    """Nodes of a tree in lists, by number from the root (0)."""

    def __init__(self, root_class: int):
        self.nodes = [[float(root_class), -np.inf, 0, 0, 0, 0.0]]

    def split(self, node: int, gain: float, feature: int, limit: float, left_class: int, right_class: int) -> tuple[int, int]:
        left = len(self.nodes)
        self.nodes[node][1:] = gain, left, left + 1, feature, limit
        self.nodes += [[float(c), -np.inf, 0, 0, 0, 0.0] for c in (left_class, right_class)]
        return left, left + 1

    def arrays(self) -> dict[str, np.ndarray]:
        """The layout of :func:`logsift.operators.models.tree_arrays`."""
        kinds = dict(prediction=float, gain=float, left=np.int64, right=np.int64, feature=np.int64, threshold=float)
        out = {name: np.array(column, dtype=kind) for (name, kind), column in zip(kinds.items(), zip(*self.nodes))}
        return out | {"leaf": out["left"] == 0}


def grow_fold_trees(folded: DataFrame, settings: Sequence[tuple[str, int]], depth: int,
                    seed: int) -> dict[tuple[int, tuple[str, int]], dict[str, np.ndarray]]:
    """For each fold and (criterion, least rows of a leaf), the tree of all rows outside the fold.

    ``folded`` has ``flow_id``, ``fold``, ``features`` (array<double>) and the class code ``y``."""
    spark = folded.sparkSession
    ship_package(spark)
    per_class = folded.groupBy("fold", F.col("y").cast("int").alias("y")).count().toPandas()  # folds x classes
    table = per_class.pivot(index="fold", columns="y", values="count").fillna(0)
    table = table.reindex(columns=range(int(per_class["y"].max()) + 1), fill_value=0).astype(int)
    outside, folds, classes = table.sum() - table, [int(f) for f in table.index], table.shape[1]
    sizes = outside.sum(axis=1)
    rows, features = int(table.to_numpy().sum()), folded.select(F.size("features")).first()[0]

    limits = fold_limits(folded, folds, QUANTILE_ROWS / max(1, sizes.min()), seed)
    parts = max(-(-rows // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, -(-rows // 2_000)))
    coded, bins = binned_rows(folded, limits, folds, features, parts)
    coded, bins = coded.persist(), spark.sparkContext.broadcast(bins)

    trees = {(f, s): GrowingTree(int(outside.loc[f].to_numpy().argmax())) for f in folds for s in settings}
    roots = {f: i for i, f in enumerate(folds)}
    fold_of = {i: f for f, i in roots.items()}
    # Open nodes: the place of the node in the tree of each setting that may split it.
    members = {i: {s: 0 for s in range(len(settings))} for i in fold_of}
    n_rows = {i: int(sizes[f]) for i, f in enumerate(folds)}
    splits: dict[int, list] = {}
    try:
        for level in range(1, depth + 1):
            if not members:
                break
            open_nodes = {i: FEATURES_AT_ONCE if n_rows[i] > LARGE_NODE else features for i in members}
            counted = coded.mapInPandas(node_counts(open_nodes, splits, roots, bins, classes),
                                        "node long, first int, cells binary, counts binary")
            found = (counted.groupBy("node", "first")
                     .applyInPandas(choose_splits(settings, classes, features, open_nodes), SPLIT_SCHEMA).toPandas())
            found = (found.sort_values(["node", "setting", "gain", "feature"], ascending=[True, True, False, True])
                     .drop_duplicates(["node", "setting"]))
            above, members, children = members, {}, {}
            for r in found.itertuples(index=False):
                if r.setting not in above[r.node]:
                    continue
                f = fold_of[r.node]
                tree = trees[f, settings[r.setting]]
                places = tree.split(above[r.node][r.setting], r.gain, r.feature, limits[f, r.feature][r.bin],
                                    r.left_class, r.right_class)
                if (r.node, r.feature, r.bin) not in children:
                    left = len(fold_of)
                    children[r.node, r.feature, r.bin] = left, left + 1
                    fold_of |= {left: f, left + 1: f}
                    n_rows |= {left: r.left_rows, left + 1: r.right_rows}
                    splits.setdefault(r.node, []).append((r.feature, r.bin, left, left + 1))
                for child, place, pure in zip(children[r.node, r.feature, r.bin], places, (r.left_pure, r.right_pure)):
                    if level < depth and not pure and n_rows[child] >= 2 * settings[r.setting][1]:
                        members.setdefault(child, {})[r.setting] = place
    finally:
        coded.unpersist()
    return {key: tree.arrays() for key, tree in trees.items()}
