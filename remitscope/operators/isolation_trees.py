"""Vectorized NumPy implementation of a two-feature isolation forest, run within a single task.

The algorithm follows Liu, Ting and Zhou, "Isolation Forest" (2008). Points are arrays of shape
(2, n): row 0 holds the amounts and row 1 the currency pair features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

AMOUNT, PAIR = 0, 1
NO_SPLIT = -1

_EULER_GAMMA = 0.5772156649

# Path lengths are summed as fixed-point integers, so equal points always get equal scores.
_FIXED_POINT = 2**40

# Maximum size (distinct amounts x distinct pairs) of the dense grid used to score in one pass.
_GRID_CELLS = 2**17


def expected_depth(rows: np.ndarray) -> np.ndarray:
    """Return the average depth at which a random tree isolates one of ``rows`` points."""
    n = np.maximum(rows, 3)
    estimate = 2 * (np.log(n - 1) + _EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(rows > 2, estimate, rows == 2)


def draw_samples(
    population: int, trees: int, sample_rows: int, seed: int
) -> np.ndarray:
    """Return each tree's sample indices into a randomly ordered population.

    Samples are drawn independently from the whole population, then the indices in use are
    renumbered from 0. Because the order is random, this preserves the sampling probabilities while
    requiring at most the first ``trees * sample_rows`` rows.
    """
    size = min(sample_rows, population)
    rng = np.random.default_rng(seed)
    samples = [
        rng.choice(population, size, replace=False, shuffle=False) for _ in range(trees)
    ]
    indices = np.stack(samples)
    if population > indices.size:
        indices = np.unique(indices, return_inverse=True)[1].reshape(indices.shape)
    return indices


@dataclass(frozen=True)
class _Ranked:
    """The sorted distinct values of both features, and each point's dense rank among them."""

    amounts: np.ndarray
    amount_no: np.ndarray
    pairs: np.ndarray
    pair_no: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "_Ranked":
        return cls(
            *(
                arr
                for values in points
                for arr in np.unique(values, return_inverse=True)
            )
        )

    def limits(self, feature: np.ndarray, split: np.ndarray) -> np.ndarray:
        """Count the distinct values that go left, per feature and node (0 if not split on)."""
        limits = np.zeros((2, len(split)), int)
        for axis, values in ((AMOUNT, self.amounts), (PAIR, self.pairs)):
            nodes = np.flatnonzero(feature == axis)
            limits[axis][nodes] = values.searchsorted(split[nodes], "right")
        return limits

    def scores(
        self,
        rectangles: Sequence[np.ndarray],
        path_length: np.ndarray,
        expected_length: float,
    ) -> np.ndarray:
        """Compute each point's anomaly score from leaves given as rectangles in rank space.

        Each rectangle is (amount start, pair start, amount end, pair end), with exclusive ends.
        """
        if expected_length == 0:
            return np.full(len(self.amount_no), 0.5)
        weight = np.rint(path_length * _FIXED_POINT).astype(np.int64)
        fits_grid = len(self.amounts) * len(self.pairs) <= _GRID_CELLS
        totals = (self._totals_on_grid if fits_grid else self._totals_by_pair)(
            rectangles, weight
        )
        return np.exp2(-(totals / _FIXED_POINT) / expected_length)

    def _totals_on_grid(
        self, rectangles: Sequence[np.ndarray], weight: np.ndarray
    ) -> np.ndarray:
        """Sum the leaf weights for each point using prefix sums over a 2D difference array."""
        amount_lo, pair_lo, amount_hi, pair_hi = rectangles
        width = len(self.amounts) + 1
        deltas = np.zeros((len(self.pairs) + 1) * width, np.int64)
        for offset, add_cols, sub_cols in (
            (pair_lo * width, amount_lo, amount_hi),
            (pair_hi * width, amount_hi, amount_lo),
        ):
            np.add.at(deltas, offset + add_cols, weight)
            np.subtract.at(deltas, offset + sub_cols, weight)
        return (
            deltas.reshape(-1, width).cumsum(0).cumsum(1)[self.pair_no, self.amount_no]
        )

    def _totals_by_pair(
        self, rectangles: Sequence[np.ndarray], weight: np.ndarray
    ) -> np.ndarray:
        """Compute the same totals as ``_totals_on_grid`` with only one grid row in memory.

        For a fixed pair, the total is a step function of the amount: a prefix sum over the leaves
        that start and end along the sorted amounts. A sweep over the pairs updates that function
        with only the leaves that start or end at each pair.
        """
        amount_lo, pair_lo, amount_hi, pair_hi = rectangles
        pairs = self.pairs

        def group_by_pair(ranks: np.ndarray) -> list[np.ndarray]:
            order = ranks.astype(np.min_scalar_type(len(pairs))).argsort(kind="stable")
            return np.split(order, np.bincount(ranks, minlength=len(pairs)).cumsum())

        deltas = np.zeros(len(self.amounts) + 1, np.int64)
        totals = np.empty(len(self.amount_no), np.int64)
        for _, point_idx, added, removed in zip(
            pairs, *map(group_by_pair, (self.pair_no, pair_lo, pair_hi))
        ):
            updates = np.concatenate([weight[added], weight[removed]])
            np.add.at(
                deltas, np.concatenate([amount_lo[added], amount_hi[removed]]), updates
            )
            np.subtract.at(
                deltas, np.concatenate([amount_hi[added], amount_lo[removed]]), updates
            )
            ranks = self.amount_no[point_idx]
            lo = ranks.min()
            totals[point_idx] = (
                deltas[:lo].sum() + deltas[lo : ranks.max() + 1].cumsum()[ranks - lo]
            )
        return totals


def _draw_splits(
    ranked: _Ranked, low: np.ndarray, high: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly choose a non-constant feature and a split threshold in [min, max) for each node.

    ``low`` and ``high`` hold the ranks of each feature's minimum and maximum.
    """
    num_nodes = low.shape[1]
    feature = np.full(num_nodes, NO_SPLIT)
    split = np.full(num_nodes, np.nan)
    amount_varies, pair_varies = low < high
    internal = np.flatnonzero(amount_varies | pair_varies)
    axis_draw, fraction = rng.random((2, len(internal)))
    axis = PAIR * (
        pair_varies[internal] & (~amount_varies[internal] | (axis_draw < 0.5))
    )
    values = np.concatenate([ranked.amounts, ranked.pairs])
    offset = axis * len(ranked.amounts)
    flat_idx = axis * num_nodes + internal
    low = values[low.take(flat_idx) + offset]
    high = values[high.take(flat_idx) + offset]
    threshold = np.maximum(low * (1 - fraction) + high * fraction, low)
    feature[internal] = axis
    split[internal] = np.nextafter(high, low, out=threshold, where=threshold >= high)
    return feature, split


@dataclass(frozen=True)
class Trees:
    """The nodes of a forest as parallel arrays, with their sample counts and splits.

    Each root is node 1, and node v has children 2v and 2v + 1. Nodes are ordered by depth, tree and
    node number, so the roots are followed by the two children of each internal node in turn.
    """

    tree: np.ndarray
    node: np.ndarray
    rows: np.ndarray
    feature: np.ndarray
    split: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, sample_idx: np.ndarray, rng: np.random.Generator
    ) -> "Trees":
        """Fit all trees together, level by level, each on the points in its row of ``sample_idx``.

        Each sampled point is packed into an integer key that sorts by tree, pair and amount. A node
        then holds one contiguous run of keys per pair, so splits operate on runs without visiting
        individual points.
        """
        num_trees, sample_size = sample_idx.shape
        ranked = _Ranked.of(points)
        tree = np.arange(num_trees)
        node = np.ones(num_trees, int)
        rows = np.full(num_trees, sample_size)
        amount_bits = len(ranked.amounts).bit_length()
        pair_bits = len(ranked.pairs).bit_length()
        keys = ranked.pair_no << amount_bits | ranked.amount_no
        keys = np.sort(
            keys.astype(np.int32 if amount_bits + pair_bits < 32 else int)[sample_idx]
        )
        keys = (tree[:, None] << (amount_bits + pair_bits) | keys).ravel()
        run_keys = keys >> amount_bits
        start = np.append(0, np.flatnonzero(run_keys[1:] != run_keys[:-1]) + 1)
        end, run_node = np.append(start[1:], len(keys)), start // sample_size

        levels = []
        for _ in range((sample_size - 1).bit_length()):
            first_key = keys[start]
            run_min = first_key & (2**amount_bits - 1)
            run_max = keys[end - 1] & (2**amount_bits - 1)
            pair = (first_key >> amount_bits) & (2**pair_bits - 1)
            low = np.full((2, len(rows)), points.shape[1])
            high = np.zeros((2, len(rows)), int)
            for ufunc, bounds, amount in (
                (np.minimum, low, run_min),
                (np.maximum, high, run_max),
            ):
                ufunc.at(bounds[AMOUNT], run_node, amount)
                ufunc.at(bounds[PAIR], run_node, pair)
            feature, split = _draw_splits(ranked, low, high, rng)
            levels.append((tree, node, rows, feature, split))

            # Ranks below the limit go left. Only runs that span the split need a binary search.
            amount_limit, pair_limit = (
                limit[run_node] for limit in ranked.limits(feature, split)
            )
            is_internal = feature != NO_SPLIT
            all_left = (pair < pair_limit) | (run_max < amount_limit)
            has_left = all_left | (run_min < amount_limit)
            has_right = is_internal[run_node] & ~all_left
            left, right, both = map(
                np.flatnonzero, (has_left, has_right, has_left & has_right)
            )
            left_end, right_start = end.copy(), start.copy()
            left_end[both] = right_start[both] = keys.searchsorted(
                (first_key - run_min + amount_limit)[both]
            )
            left_child = (2 * is_internal.cumsum() - 2)[run_node]
            start = np.concatenate([start[left], right_start[right]])
            end = np.concatenate([left_end[left], end[right]])
            run_node = np.concatenate([left_child[left], left_child[right] + 1])
            parent = np.flatnonzero(is_internal)
            parent = _interleave(parent, parent)
            tree = tree[parent]
            node = 2 * node[parent]
            rows = np.zeros(len(parent), int)
            node[1::2] += 1
            np.add.at(rows, run_node, end - start)
        levels.append(
            (tree, node, rows, np.full(len(rows), NO_SPLIT), np.full(len(rows), np.nan))
        )
        return cls(*map(np.concatenate, zip(*levels)))

    @property
    def depth(self) -> np.ndarray:
        """The depth of each node, 0 for a root."""
        return np.log2(self.node).astype(int)

    def leaf_of(self, samples: np.ndarray) -> np.ndarray:
        """Traverse each tree with its own ``samples`` and return the index of each leaf reached."""
        num_trees, sample_size = samples.shape[1:]
        left_child = num_trees + 2 * ((self.feature != NO_SPLIT).cumsum() - 1)
        idx = np.arange(num_trees)[:, None].repeat(sample_size, axis=1)
        while (is_internal := self.feature[idx] != NO_SPLIT).any():
            values = np.where(self.feature[idx] == PAIR, samples[PAIR], samples[AMOUNT])
            idx = np.where(
                is_internal, left_child[idx] + (values > self.split[idx]), idx
            )
        return idx

    def leaves(self) -> "Leaves":
        """Return the leaves of all trees as rectangles in feature space."""
        fraction = np.ones((2, len(self.node)))
        for parent, children in self._generations():
            parent = parent.repeat(2)
            child = np.arange(children.start, children.stop)
            fraction[:, children] = fraction[:, parent]
            fraction[self.feature[parent], child] *= (
                self.rows[child] / self.rows[parent]
            )
        leaf = np.flatnonzero(self.feature == NO_SPLIT)
        bounds = self._rectangles(leaf, [-np.inf, -np.inf, np.inf, np.inf], self.split)
        return Leaves(bounds[:2], bounds[2:], fraction[:, leaf], *self._lengths(leaf))

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Compute ``leaves().scores(points)`` more cheaply for a forest that is used only once."""
        ranked = _Ranked.of(points)
        leaf = np.flatnonzero(self.feature == NO_SPLIT)
        extent = [0, 0, len(ranked.amounts), len(ranked.pairs)]
        splits = ranked.limits(self.feature, self.split).sum(axis=0)
        return ranked.scores(
            self._rectangles(leaf, extent, splits), *self._lengths(leaf)
        )

    @property
    def _count(self) -> int:
        return np.count_nonzero(self.node == 1)

    def _generations(self) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield each level's internal node indices and the slice of their children, top down."""
        level = slice(0, self._count)
        is_internal = self.feature != NO_SPLIT
        while len(parent := level.start + np.flatnonzero(is_internal[level])):
            level = slice(level.stop, level.stop + 2 * len(parent))
            yield parent, level

    def _rectangles(
        self, leaf: np.ndarray, extent: Sequence[float], splits: np.ndarray
    ) -> np.ndarray:
        """Return the two lower and two upper bounds of each ``leaf``, given the node ``splits``."""
        bounds = np.empty((len(splits), 4), splits.dtype)
        bounds[: self._count] = extent
        for parent, children in self._generations():
            bounds[children] = bounds.take(_interleave(parent, parent), axis=0)
            # Two siblings have eight bounds. The split sets the left child's upper bound and the
            # right child's lower bound.
            flat = bounds[children].ravel()
            idx = 8 * np.arange(len(parent)) + self.feature[parent]
            flat[idx + 2] = flat[idx + 4] = splits[parent]
        return bounds.take(leaf, axis=0).T

    def _lengths(self, leaf: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the path length of each ``leaf`` and the expected length summed over all trees."""
        expected = expected_depth(np.arange(self.rows[0] + 1))
        return self.depth[leaf] + expected[self.rows[leaf]], self._count * float(
            expected[-1]
        )


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Interleave the elements of two arrays."""
    result = np.empty(2 * len(left), left.dtype)
    result[::2], result[1::2] = left, right
    return result


@dataclass(frozen=True)
class Leaves:
    """Leaves as rectangles ``lower < point <= upper``, with their path lengths.

    ``share`` is, per feature, the fraction of the sample that its splits route to each leaf.
    """

    lower: np.ndarray
    upper: np.ndarray
    share: np.ndarray
    path_length: np.ndarray
    ordinary_length: float

    def without(self, feature: int) -> "Leaves":
        """Marginalize out ``feature``, weighting both branches of its splits by sample fraction."""
        lower = self.lower.copy()
        upper = self.upper.copy()
        lower[feature], upper[feature] = -np.inf, np.inf
        weighted_length = self.path_length * self.share[feature]
        return Leaves(lower, upper, self.share, weighted_length, self.ordinary_length)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Compute each point's anomaly score, in (0, 1], without traversing the trees."""
        ranked = _Ranked.of(points)
        amount_bounds, pair_bounds = zip(self.lower, self.upper)
        amount_lo, amount_hi = ranked.amounts.searchsorted(amount_bounds, "right")
        pair_lo, pair_hi = ranked.pairs.searchsorted(pair_bounds, "right")
        return ranked.scores(
            (amount_lo, pair_lo, amount_hi, pair_hi),
            self.path_length,
            self.ordinary_length,
        )
