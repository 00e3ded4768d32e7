"""Task-local histogram building and split finding. Rows are aggregated by node and *cell*, a (column, code) pair.

A weight and a weighted label are packed into one complex number (`stats`), which halves the number of additions.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import zip_longest
from typing import NamedTuple

import numpy as np

from seriesflow.models.trees import WALK_ROWS, Binning, gather

# Maximum number of cells in a histogram array, unless a single node needs more.
DENSE_CELLS = 1 << 20
# Columns are bundled and aggregated together as long as they have at most this many distinct code combinations.
BUNDLE_CODES = 1024
# Cost model: a sort by cell equals aggregating for SORT_COST trees; a matrix product equals summing PRODUCT_COST rows.
SORT_COST = 8
PRODUCT_COST = 256
# float32 sums of PRODUCT_ROWS digits of DIGIT_BITS bits are exact, provided no row weight exceeds 16.
PRODUCT_ROWS = 1024
DIGIT_BITS = 10

SPLIT = np.dtype(
    [
        ("column", "u2"),
        ("low", "u4"),
        ("span", "u2"),
        ("value", "f8"),
        ("child_values", "f8", 2),
    ]
)


def chunk_slices(length: int, size: int = WALK_ROWS) -> Iterator[slice]:
    """Yield slices small enough for their temporary arrays to stay in the CPU cache."""
    return (slice(start, start + size) for start in range(0, length, size))


class Cells:
    """Binned rows (`codes`) and the sorted `keys` of their non-empty cells: column * `code_limit` + code."""

    def __init__(self, codes: np.ndarray, binning: Binning) -> None:
        self.codes = codes
        self.binning = binning
        self.columns = np.ascontiguousarray(codes.T)
        distinct = (
            np.flatnonzero(np.bincount(col_codes)) for col_codes in self.columns
        )
        self.keys = np.concatenate(
            [
                column * binning.code_limit + col_codes
                for column, col_codes in enumerate(distinct)
            ]
        )

    @cached_property
    def single(self) -> np.ndarray:
        """Each row's cell indices, one per column."""
        indices = np.empty(self.codes.shape, np.min_scalar_type(len(self.keys)))
        for column, col_codes in enumerate(self.columns):
            indices[:, column] = self._places(
                column, np.arange(int(col_codes.max()) + 1)
            ).astype(indices.dtype)[col_codes]
        return indices

    @cached_property
    def joint(self) -> "_Joint":
        """Each row's code combination indices, one per feature bundle instead of one per column."""
        bundles = _bundle_features(
            self.columns.T, min(BUNDLE_CODES, len(self.codes) // len(self.columns))
        )
        *offsets, size = np.cumsum([0, *(bundle.size for bundle in bundles)]).tolist()
        indices = np.empty((len(self.codes), len(bundles)), np.min_scalar_type(size))
        keys, sources = [], []
        for i, (bundle, offset) in enumerate(zip(bundles, offsets)):
            np.add(
                bundle.ids, offset, out=indices[:, i], dtype=np.int64, casting="unsafe"
            )
            distinct_ids = np.flatnonzero(np.bincount(bundle.ids))
            keys += [
                column * self.binning.code_limit + code[distinct_ids]
                for column, code in bundle.codes.items()
            ]
            sources += [offset + distinct_ids] * len(bundle.codes)
        order = np.argsort(keys := np.concatenate(keys))
        return _Joint(
            indices,
            size,
            np.concatenate(sources)[order],
            keys[order].searchsorted(self.keys),
        )

    def resampled_totals(
        self, rows: np.ndarray, labels: np.ndarray, sample_counts: np.ndarray
    ) -> np.ndarray:
        """Build one histogram per tree over `rows`, given their labels and per-tree bootstrap `sample_counts`."""
        if (
            len(rows) * (sample_counts.shape[1] - SORT_COST)
            > PRODUCT_COST * len(self.keys)
            and np.isfinite(labels).all()
        ):
            return self._by_products(rows, labels, sample_counts)
        indices, size, reduce_by_cell = self._listing(len(rows), 1)
        histograms = np.zeros(sample_counts.shape[1] * size, complex)
        offsets = np.arange(sample_counts.shape[1])[:, None] * size
        indices = indices.take(rows, axis=0).T.astype(np.int64, order="C")
        for tree_chunk in chunk_slices(len(offsets), max(1, WALK_ROWS // len(rows))):
            weights = sample_counts.T[tree_chunk].astype(float, order="C")
            stats = np.empty(weights.size, complex)
            stats.real, stats.imag = weights.ravel(), (weights * labels).ravel()
            for index in indices:
                np.add.at(histograms, (offsets[tree_chunk] + index).ravel(), stats)
        return reduce_by_cell(histograms.reshape(-1, size))

    def subtrees(
        self,
        rows: np.ndarray,
        stats: np.ndarray,
        nodes: np.ndarray,
        depth: int,
        histograms: np.ndarray | None = None,
    ) -> list[np.ndarray]:
        """Grow up to `depth` levels and return each level's splits. `nodes` holds each row's zero-based start node.

        Uses histogram subtraction: only the lower-weight child is aggregated, and its sibling is derived from the parent.
        """
        levels, num_nodes = [], int(nodes.max()) + 1
        if self.too_many(num_nodes):
            return self._in_halves(rows, stats, nodes, depth)
        if histograms is None:
            histograms = self._totals(rows, stats, nodes, np.arange(num_nodes))
        while True:
            splits, weights = find_best_splits(histograms, self.keys, self.binning)
            levels.append(splits)
            is_split = splits["span"] > 0
            if len(levels) == depth or not is_split.any():
                return levels
            if not is_split.all():
                is_active = gather(is_split, nodes)
                rows = rows[is_active]
                stats = stats[is_active]
                nodes = gather(np.cumsum(is_split) - 1, nodes[is_active])
                splits = splits[is_split]
                weights = weights[is_split]
                histograms = histograms[is_split]
            self._descend(rows, nodes, splits)
            if self.too_many(2 * len(splits)):
                return levels + self._in_halves(rows, stats, nodes, depth - len(levels))
            smaller = 2 * np.arange(len(splits)) + weights.argmin(axis=1)
            child_hists = self._totals(rows, stats, nodes, smaller)
            parent_hists = histograms
            histograms = np.empty((2 * len(splits), len(self.keys)), complex)
            histograms[smaller], histograms[smaller ^ 1] = child_hists, np.subtract(
                parent_hists, child_hists, out=parent_hists
            )

    def too_many(self, num_nodes: int) -> bool:
        """Return whether the histograms of `num_nodes` nodes are too large to hold in memory at once."""
        return num_nodes > 1 and num_nodes * len(self.keys) > DENSE_CELLS

    def _places(self, column: int, codes: np.ndarray) -> np.ndarray:
        return self.keys.searchsorted(column * self.binning.code_limit + codes)

    def _listing(
        self, num_rows: int, num_nodes: int
    ) -> tuple[np.ndarray, int, Callable[[np.ndarray], np.ndarray]]:
        """Choose the faster layout, bundled or per column. Return its indices, size and per-cell reduce function."""
        if num_rows * (
            len(self.columns) - self.joint.places.shape[1]
        ) > num_nodes * len(self.joint.sources):
            return self.joint.places, self.joint.size, self.joint.by_cell
        return self.single, len(self.keys), np.asarray

    def _by_products(
        self, rows: np.ndarray, labels: np.ndarray, sample_counts: np.ndarray
    ) -> np.ndarray:
        """Aggregate each cell for all trees at once by matrix multiplication.

        After the first column, each column's largest cell is derived by subtracting the others from the total.
        """
        digits, scales = _decompose_into_digits(labels)
        sums = np.zeros((len(self.keys), len(scales), sample_counts.shape[1]))
        sample_counts = np.ascontiguousarray(sample_counts)
        for column, col_codes in enumerate(self.codes.take(rows, axis=0).T.copy()):
            order = col_codes.argsort(kind="stable")
            counts = np.bincount(col_codes)
            cells = self._places(column, np.flatnonzero(counts))
            counts = counts[counts > 0]
            largest_cell = int(cells[counts.argmax()]) if column else None
            for cell, count, end in zip(
                cells.tolist(), counts.tolist(), counts.cumsum().tolist()
            ):
                if cell == largest_cell:
                    continue
                for start in range(end - count, end, PRODUCT_ROWS):
                    chunk = order[start : min(end, start + PRODUCT_ROWS)]
                    sums[cell] += digits.take(chunk, axis=0).T @ sample_counts.take(
                        chunk, axis=0
                    ).astype(np.float32)
            if largest_cell is None:
                total = sums[cells].sum(axis=0)
            else:
                sums[largest_cell] = total - sums[cells].sum(axis=0)
        return sum(scale * sums[:, i].T for i, scale in enumerate(scales))

    def _in_halves(
        self, rows: np.ndarray, stats: np.ndarray, nodes: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        """Grow each half of the nodes separately, using only that half's non-empty cells."""
        halves = []
        in_first_half = nodes <= nodes.max() // 2
        for subset in map(np.flatnonzero, (in_first_half, ~in_first_half)):
            cells = Cells(self.codes[rows[subset]], self.binning)
            halves.append(
                cells.subtrees(
                    np.arange(len(subset)),
                    stats[subset],
                    nodes[subset] - nodes[subset].min(),
                    depth,
                )
            )
        return list(
            map(np.concatenate, zip_longest(*halves, fillvalue=np.empty(0, SPLIT)))
        )

    def _descend(self, rows: np.ndarray, nodes: np.ndarray, splits: np.ndarray) -> None:
        """Route each row to its child node, updating `nodes` in place."""
        column = splits["column"].astype(np.int64)
        low, span = (splits[name].astype(self.codes.dtype) for name in ("low", "span"))
        for chunk in chunk_slices(len(rows)):
            node = nodes[chunk]
            offset = gather(
                self.codes, rows[chunk] * self.codes.shape[1] + gather(column, node)
            ) - gather(low, node)
            node += node + (offset < gather(span, node))

    def _totals(
        self, rows: np.ndarray, stats: np.ndarray, nodes: np.ndarray, wanted: np.ndarray
    ) -> np.ndarray:
        """Build histograms for the `wanted` nodes, which must include at least one node of each sibling pair."""
        is_wanted = np.bincount(wanted, minlength=2 * len(wanted)) > 0
        selected = np.flatnonzero(gather(is_wanted, nodes))
        indices, size, reduce_by_cell = self._listing(len(selected), len(wanted))
        histograms = np.zeros(len(wanted) * size, complex)
        offsets = (np.cumsum(is_wanted) - 1) * size
        for chunk in chunk_slices(len(selected)):
            chunk_offsets = gather(offsets, gather(nodes, selected[chunk]))
            chunk_stats = gather(stats, selected[chunk])
            for index in indices.take(gather(rows, selected[chunk]), axis=0).T:
                np.add.at(histograms, chunk_offsets + index, chunk_stats)
        return reduce_by_cell(histograms.reshape(-1, size))


def find_best_splits(
    histograms: np.ndarray, keys: np.ndarray, binning: Binning
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split that most reduces squared error for each node's histogram, and its child weights.

    A numeric split sends the bins above a cell right; a categorical split sends only the cell's indicator right.
    Ties go to the first split.
    """
    column, code = np.divmod(keys, binning.code_limit)
    is_numeric = column < len(binning.cuts)
    column_ends = np.flatnonzero(np.diff(column, append=-1)) + 1
    num_bins = int(is_numeric.sum())
    spans = np.ones(len(keys), np.int64)
    spans[:num_bins] = (
        np.array(list(map(len, binning.cuts)))[column[:num_bins]] - code[:num_bins]
    )
    splits = np.empty(len(histograms), SPLIT)
    weights = np.empty((len(histograms), 2))
    for chunk in chunk_slices(len(histograms), max(1, WALK_ROWS // 2 // len(keys))):
        left, chunk_splits = histograms[chunk].copy(), splits[chunk]
        total = left[:, : column_ends[0]].sum(axis=1, keepdims=True)
        # Every column sums to the node total, so subtracting it resets the cumulative sum at each column boundary.
        left[:, column_ends[:-1]] -= total
        np.cumsum(left, axis=1, out=left)
        left[:, num_bins:] = total - histograms[chunk, num_bins:] * (
            code[num_bins:] > 0
        )
        right = total - left
        means = [side.imag / np.maximum(side.real, 1) for side in (left, right)]
        gains = left.real * right.real * (means[0] - means[1]) ** 2
        best_cell = gains.argmax(axis=1)
        best = np.arange(len(best_cell)), best_cell
        for name, field in (
            ("column", column),
            ("low", code + is_numeric),
            ("span", spans),
        ):
            chunk_splits[name] = field[best_cell] * (gains[best] > 0)
        chunk_splits["value"] = (total.imag / total.real)[:, 0]
        for i, side in enumerate((left, right)):
            chunk_splits["child_values"][:, i], weights[chunk, i] = (
                means[i][best],
                side.real[best],
            )
    return splits, weights


def _decompose_into_digits(labels: np.ndarray) -> tuple[np.ndarray, list[complex]]:
    """Decompose each row's stats into small integers (its weight, then its label's digits) and their scale factors."""
    digits, scales = [np.ones(len(labels))], [1 + 0j]
    while max_abs := np.abs(labels).max():
        scale = 2.0 ** (int(np.frexp(max_abs)[1]) - DIGIT_BITS)
        digits.append(np.trunc(labels / scale))
        scales.append(1j * scale)
        labels = labels - digits[-1] * scale
    return np.stack(digits, axis=1, dtype=np.float32), scales


class _Joint(NamedTuple):
    """Bundled histogram layout, where `places` holds each row's indices into `size` code combinations.

    `sources` lists the combinations that contribute to each cell, beginning at that cell's offset in `starts`.
    """

    places: np.ndarray
    size: int
    sources: np.ndarray
    starts: np.ndarray

    def by_cell(self, histograms: np.ndarray) -> np.ndarray:
        """Reduce each node's per-combination histogram to a per-cell histogram."""
        return np.add.reduceat(
            histograms.take(self.sources, axis=-1), self.starts, axis=-1
        )


class _FeatureBundle(NamedTuple):
    """Columns encoded as one: `ids` maps rows to `size` combinations, and `codes` maps those to each column's code."""

    ids: np.ndarray
    size: int
    codes: dict[int, np.ndarray]


def _bundle_features(codes: np.ndarray, max_size: int) -> list[_FeatureBundle]:
    """Add each column to the first bundle that would stay within `max_size` combinations, or start a new bundle."""
    bundles = []
    for column, col_codes in enumerate(map(np.ascontiguousarray, codes.T)):
        num_codes = int(col_codes.max()) + 1
        for i, bundle in enumerate(bundles):
            if bundle.size > max_size or bundle.size * num_codes > DENSE_CELLS:
                continue
            # A cheap check on the first rows rules out most bundles.
            if (
                np.count_nonzero(
                    np.bincount(
                        bundle.ids[:WALK_ROWS] * np.int64(num_codes)
                        + col_codes[:WALK_ROWS]
                    )
                )
                > max_size
            ):
                continue
            pairs = bundle.ids * np.int64(num_codes) + col_codes
            is_present = np.bincount(pairs) > 0
            if is_present.sum() <= max_size:
                previous_ids, code = np.divmod(np.flatnonzero(is_present), num_codes)
                merged = {
                    col: lookup[previous_ids] for col, lookup in bundle.codes.items()
                } | {column: code}
                bundles[i] = _FeatureBundle(
                    (np.cumsum(is_present) - 1).astype(np.uint16).take(pairs),
                    len(code),
                    merged,
                )
                break
        else:
            bundles.append(
                _FeatureBundle(col_codes, num_codes, {column: np.arange(num_codes)})
            )
    return bundles
