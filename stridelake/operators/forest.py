"""A regression forest (Breiman, 2001) for one model key's rows, in NumPy.

Used inside ``applyInPandas``: Spark groups the rows by model key, and a large key's
trees are grown by several tasks. Rows are sorted once per feature; trees grow level by
level, and each level only parts the sorted samples of a node into those of its children.
Small keys grow many trees together rather than in a Python loop. Splits minimise squared error over all
features; each tree sees a bootstrap sample. Leaves predict the mean label,
so predictions stay within the range of the training labels.

A forest serialises to bytes with a fixed layout, and the bytes of two sets of trees, one after the
other, are a forest of all of them. Each tree draws its sample by its own number, and labels are
rounded to multiples of 2^-20, so that sums are exact: a tree is the same whichever others grow beside it.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_HEADER = "<5i"
#: Samples of trees that grow together, and rows that are scored together: few enough for a core's cache.
GROWN_TOGETHER, SCORED_TOGETHER = 100_000, 512


@dataclass
class Forest:
    feature: np.ndarray      # int32 per node, -1 for a leaf
    threshold: np.ndarray    # float64 per node; go left when x <= threshold
    left: np.ndarray         # int32 child ids
    right: np.ndarray
    value: np.ndarray        # float64 mean label per node
    roots: np.ndarray        # int32 root node of each tree
    shares: np.ndarray       # float64 per tree and feature: each tree's importances, summing to 1 (or all 0)
    max_depth: int

    @property
    def n_trees(self) -> int:
        return int(self.roots.size)

    @property
    def importances(self) -> np.ndarray:
        """Mean importance of each feature, summing to 1 (or all 0)."""
        mean = self.shares.mean(axis=0)
        return mean / mean.sum() if mean.sum() > 0 else mean

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=np.float64)
        parts = [self._predict(X[a:a + SCORED_TOGETHER]) for a in range(0, len(X), SCORED_TOGETHER)]
        return np.concatenate(parts) if parts else np.empty(0)

    def _predict(self, X: np.ndarray) -> np.ndarray:
        m = X.shape[0]
        node = np.broadcast_to(self.roots, (m, self.n_trees)).copy()
        rows = np.arange(m)[:, None]
        for _ in range(self.max_depth):
            f = self.feature[node]
            leaf = f < 0
            if leaf.all():
                break
            xv = X[rows, np.where(leaf, 0, f)]
            nxt = np.where(xv <= self.threshold[node], self.left[node], self.right[node])
            node = np.where(leaf, node, nxt)
        return self.value[node].mean(axis=1)

    def to_bytes(self) -> bytes:
        n_nodes, p = self.feature.size, self.shares.shape[1]
        head = struct.pack(_HEADER, 1, n_nodes, self.n_trees, p, self.max_depth)
        return b"".join([head, self.feature.astype("<i4").tobytes(),
                         self.threshold.astype("<f8").tobytes(), self.left.astype("<i4").tobytes(),
                         self.right.astype("<i4").tobytes(), self.value.astype("<f8").tobytes(),
                         self.roots.astype("<i4").tobytes(), self.shares.astype("<f8").tobytes()])

    @staticmethod
    def from_bytes(blob: bytes) -> "Forest":
        """All trees of one or more forests written one after the other."""
        off, parts = 0, []

        def take(dtype, count):
            nonlocal off
            arr = np.frombuffer(blob, dtype=dtype, count=count, offset=off)
            off += arr.nbytes
            return arr

        while off < len(blob):
            _, n_nodes, n_trees, p, depth = struct.unpack_from(_HEADER, blob, off)
            off += struct.calcsize(_HEADER)
            parts.append(Forest(take("<i4", n_nodes), take("<f8", n_nodes), take("<i4", n_nodes), take("<i4", n_nodes), take("<f8", n_nodes),
                                take("<i4", n_trees), take("<f8", n_trees * p).reshape(n_trees, p), depth))
        return Forest.of_all(parts)

    @staticmethod
    def of_all(parts: list["Forest"]) -> "Forest":
        """One forest with the trees of several."""
        before = np.cumsum([0] + [x.feature.size for x in parts])[:-1]
        moved = [(x.feature, x.threshold, np.where(x.left < 0, x.left, x.left + b), np.where(x.right < 0, x.right, x.right + b), x.value, x.roots + b, x.shares)
                 for x, b in zip(parts, before)]
        return Forest(*map(np.concatenate, zip(*moved)), parts[0].max_depth)


def fit_forest(X: np.ndarray, y: np.ndarray, n_trees: int = 150, max_depth: int = 10,
               min_split: int = 4, min_leaf: int = 2, seed: int = 42, first_tree: int = 0) -> Forest:
    """Fit ``n_trees`` squared-error regression trees on bootstrap samples of (X, y), numbered from ``first_tree``."""
    X = np.asarray(X, dtype=np.float64)
    columns = [np.unique(x, return_inverse=True) for x in X.T]
    values, codes = [v for v, _ in columns], np.stack([c for _, c in columns]).astype(np.int32)
    together = max(1, GROWN_TOGETHER // len(X))
    trees = range(first_tree, first_tree + n_trees)
    return Forest.of_all([_grow(values, codes, y, trees[a:a + together], max_depth, min_split, min_leaf, seed)
                          for a in range(0, n_trees, together)])


@lru_cache(maxsize=1024)
def _start_of_draws(seed: int, tree: int) -> dict:
    """The state in which a tree's random numbers begin; working it out takes longer than a small sample's draws."""
    return np.random.PCG64((seed, tree)).state


def _draws(n: int, trees: range, seed: int) -> np.ndarray:
    """How often each tree draws each of ``n`` rows into its bootstrap sample."""
    source = np.random.PCG64(0)
    numbers, drawn = np.random.Generator(source), np.empty((len(trees), n), np.int64)
    for i, tree in enumerate(trees):
        source.state = _start_of_draws(seed, tree)
        drawn[i] = np.bincount(numbers.integers(0, n, n), minlength=n)
    return drawn


def _by_node_and_value(node: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The order of samples by node, then value. Small numbers are sorted in linear time."""
    small = lambda x: x.astype(np.uint16) if x.max() < 1 << 16 else x
    return np.lexsort((small(code), small(node)))


def _grow(values: list[np.ndarray], codes: np.ndarray, y: np.ndarray, trees: range,
          max_depth: int, min_split: int, min_leaf: int, seed: int) -> Forest:
    """The trees with these numbers.

    ``codes`` has each feature's values as places in the sorted ``values``. A row that a tree draws several
    times is one sample with a weight. While a feature has fewer values than a node has samples, its splits
    are found from totals of each value; after that, from the samples in order of their values.
    """
    lowest, highest = float(np.min(y)), float(np.max(y))
    y = np.rint(np.asarray(y, dtype=np.float64) * (1 << 20)) / (1 << 20)
    scale = max(1.0, float(np.abs(y).max())) ** 2
    (p, n), n_trees = codes.shape, len(trees)
    drawn = _draws(n, trees, seed)
    tree, row = np.nonzero(drawn)
    weight = drawn[tree, row].astype(np.float64)
    label = weight * y[row]
    square = label * y[row]
    both = weight + 1j * label  # one running sum gives both totals
    codes = codes.take(row, axis=1)

    def totals(samples, sizes):
        starts = np.cumsum(sizes) - sizes
        return [np.add.reduceat(x.take(samples), starts) for x in (weight, label, square)]

    # The samples of each node follow each other, in the same order of nodes in ``samples`` and for all features.
    samples, sizes = np.arange(row.size), np.bincount(tree, minlength=n_trees)
    by_value = [None] * p
    count, total, squares = totals(samples, sizes)
    nodes = np.arange(n_trees)
    tree_of, feature, threshold = nodes, np.full(n_trees, -1, np.int32), np.zeros(n_trees)
    left, right, value, gain = feature.copy(), feature.copy(), total / count, np.zeros(n_trees)
    side = np.ones(row.size, np.int8)
    for depth in range(max_depth):
        can_split = (count >= min_split) & (squares - total * total / count > 1e-12 * scale * count)
        stays = np.repeat(can_split, sizes)
        side[samples.compress(~stays)] = 0
        samples = samples.compress(stays)
        nodes, sizes, count, total = (x.compress(can_split) for x in (nodes, sizes, count, total))
        if not nodes.size:
            break
        node = np.repeat(np.arange(nodes.size), sizes)
        inside, first_sample = node[1:] == node[:-1], np.cumsum(sizes) - sizes
        before = np.cumsum(count + 1j * total) - (count + 1j * total)
        weights, labels = weight.take(samples), label.take(samples)
        best, best_feature = np.full(nodes.size, -np.inf), np.full(nodes.size, -1, np.int32)
        best_code, best_threshold, at = np.zeros(nodes.size, np.int32), np.zeros(nodes.size), np.zeros(nodes.size, np.int64)
        for f in range(p):
            n_values = values[f].size
            if n_values == 1:
                continue
            if by_value[f] is None and n_values * nodes.size <= samples.size:
                cell = node * n_values + codes[f].take(samples)
                n_left, y_left = (np.bincount(cell, x, nodes.size * n_values).reshape(-1, n_values).cumsum(axis=1) for x in (weights, labels))
                n_right, y_right = count[:, None] - n_left, total[:, None] - y_left
                score = y_left * y_left / np.maximum(n_left, 1) + y_right * y_right / np.maximum(n_right, 1)
                score[(n_left < max(min_leaf, 1)) | (n_right < max(min_leaf, 1))] = -np.inf
                found, code = np.arange(nodes.size), score.argmax(axis=1)
                top = score[found, code]
                after = (n_left > n_left[found, code][:, None]).argmax(axis=1)
            else:
                if by_value[f] is None:
                    ordered = samples.take(_by_node_and_value(node, codes[f].take(samples)))
                else:
                    sides = side.take(by_value[f])
                    ordered = np.concatenate((by_value[f].compress(sides == 1), by_value[f].compress(sides == 2)))
                by_value[f] = ordered
                code = codes[f].take(ordered)
                cuts = np.flatnonzero((code[1:] != code[:-1]) & inside)
                if not cuts.size:
                    continue
                own = node.take(cuts)
                sums = np.cumsum(both.take(ordered)).take(cuts) - before.take(own)
                n_left, y_left = sums.real.copy(), sums.imag.copy()
                n_right, y_right = count.take(own) - n_left, total.take(own) - y_left
                score = y_left * y_left / n_left + y_right * y_right / n_right
                np.copyto(score, -np.inf, where=np.minimum(n_left, n_right) < min_leaf)
                starts = np.searchsorted(cuts, first_sample)
                n_cuts = np.diff(starts, append=cuts.size)
                found = np.flatnonzero(n_cuts)
                top = np.maximum.reduceat(score, starts[found])
                better = top > best[found] + 1e-12 * scale
                hits = np.flatnonzero(score == np.repeat(np.where(better, top, np.nan), n_cuts[found]))[::-1]
                at[own[hits]] = cuts[hits]  # the first of equal ones is written last
                found, top = found[better], top[better]
                code, after = code[at[found]], code[at[found] + 1]
            better = top > best[found] + 1e-12 * scale
            found, code, after = found[better], code[better], after[better]
            best[found], best_feature[found], best_code[found] = top[better], f, code
            low, high = values[f][code], values[f][after]
            middle = (low + high) / 2.0
            best_threshold[found] = np.where(middle < high, middle, low)
        split = best_feature >= 0
        parents = nodes[split]
        if not parents.size:
            break
        # Children are numbered in the order of their parents' numbers.
        first = feature.size + 2 * np.argsort(np.argsort(parents))
        feature[parents], threshold[parents], left[parents], right[parents] = best_feature[split], best_threshold[split], first, first + 1
        gain[parents] = best[split] - (total * total / count)[split]
        goes = split.take(node)
        samples, node = samples.compress(goes), node.compress(goes)
        to_left = codes.ravel().take(best_feature.take(node) * np.int64(row.size) + samples) <= best_code.take(node)
        side[:] = 0
        side[samples] = np.where(to_left, 1, 2).astype(np.int8)
        samples = np.concatenate((samples.compress(to_left), samples.compress(~to_left)))
        sizes = np.concatenate([np.bincount(node[x], minlength=split.size)[split] for x in (to_left, ~to_left)])
        count, total, squares = totals(samples, sizes)
        nodes = np.concatenate((first, first + 1))
        new = nodes - feature.size
        more = np.empty(new.size, tree_of.dtype), np.empty(new.size)
        more[0][new], more[1][new] = np.tile(tree_of[parents], 2), total / count
        tree_of, value = np.concatenate((tree_of, more[0])), np.concatenate((value, more[1]))
        feature, left, right = (np.concatenate((x, np.full(new.size, -1, np.int32))) for x in (feature, left, right))
        threshold, gain = (np.concatenate((x, np.zeros(new.size))) for x in (threshold, gain))

    splits = np.flatnonzero(feature >= 0)
    per_tree = np.zeros((n_trees, p))
    np.add.at(per_tree, (tree_of[splits], feature[splits]), gain[splits])
    sums = per_tree.sum(axis=1, keepdims=True)
    shares = np.divide(per_tree, sums, out=np.zeros_like(per_tree), where=sums > 0)
    # Nodes are stored tree by tree, each tree's in the order it grew.
    order = np.argsort(tree_of, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(order.size)
    left, right = (np.where(x < 0, -1, place[x])[order].astype(np.int32) for x in (left, right))
    return Forest(feature[order], threshold[order], left, right, np.clip(value[order], lowest, highest),
                  place[:n_trees].astype(np.int32), shares, max_depth)
