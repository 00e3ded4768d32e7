"""Array-backed regression trees over binned features.

Each row is encoded as one small integer *code* per column of `FeatureSpace.with_inputs`: the bin index of a numeric
value, or the indicator index plus one for a category. Row size is therefore independent of the number of indicators.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

BINS = 32
# Rows per chunk during tree traversal, sized to fit in the CPU cache.
WALK_ROWS = 16_384
# Number of levels evaluated with bitmaps. A row's path through them fits in one byte.
TOP_LEVELS = 8
NODE_FIELDS = ("column", "low", "span", "left", "value")


def as_matrix(inputs: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return inputs.flatten().to_numpy().reshape(len(inputs), -1)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at `indices`, which must be in bounds. Wrap mode is faster than NumPy's raise mode."""
    return values.take(indices, mode="wrap")


@dataclass(frozen=True)
class Binning:
    """Bin edges (`cuts`) for each numeric column of a model with `size` features."""

    cuts: Sequence[Sequence[float]]
    size: int

    @classmethod
    def of_sample(cls, sample: np.ndarray, size: int) -> "Binning":
        """Compute up to `BINS` roughly equal-frequency bins per column. A very frequent value uses only one bin."""
        cuts = []
        for column in sample.T:
            values, counts = np.unique(column, return_counts=True)
            cut_indices = np.arange(len(values) - 1)
            if len(values) > BINS:
                cum_counts = np.cumsum(np.minimum(counts, len(column) / BINS))
                cut_indices = np.intersect1d(
                    cut_indices,
                    cum_counts.searchsorted(cum_counts[-1] * np.arange(1, BINS) / BINS),
                )
            cuts.append(
                (values[cut_indices] / 2 + values[cut_indices + 1] / 2).tolist()
            )
        return cls(cuts, size)

    @property
    def code_limit(self) -> int:
        """An exclusive upper bound on the codes."""
        return max(BINS, self.size + 1)

    @property
    def code_type(self) -> np.dtype:
        """The smallest unsigned dtype that can hold the codes."""
        return np.min_scalar_type(self.code_limit)

    def encode(self, inputs: pa.Array) -> np.ndarray:
        """Encode input rows as a matrix of codes."""
        matrix = as_matrix(inputs)
        codes = np.empty(matrix.shape, self.code_type)
        codes[:, len(self.cuts) :] = matrix[:, len(self.cuts) :] + 1
        for column, cuts in enumerate(map(np.array, self.cuts)):
            # With so few bin edges, comparing against all of them is faster than a binary search.
            exceeds_cut = ~(matrix[:, column].copy() <= cuts[~np.isnan(cuts), None])
            codes[:, column] = exceeds_cut.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return codes


@dataclass(frozen=True)
class Tree:
    """A regression tree in level order. `ends` holds each level's end offset, and `value` each node's mean label.

    A row goes to node `left + 1` if its code in `column` is in `[low, low + span)`, and to `left` otherwise.
    A leaf has a zero `span` and its `left` points to itself. A tree with an empty bootstrap sample predicts 0
    and has `vote` set to False.
    """

    binning: Binning
    column: np.ndarray
    low: np.ndarray
    span: np.ndarray
    left: np.ndarray
    value: np.ndarray
    ends: tuple[int, ...]
    vote: bool

    @classmethod
    def of_nodes(
        cls, binning: Binning, fields: Sequence, ends: Sequence[int], vote: bool
    ) -> "Tree":
        """Build a tree from copies of the node arrays, given in `NODE_FIELDS` order."""
        dtypes = (*[binning.code_type] * 3, np.int64, np.float64)
        return cls(binning, *map(np.array, fields, dtypes), tuple(ends), vote)

    @classmethod
    def root(cls, binning: Binning) -> "Tree":
        """Create an untrained tree with a single leaf."""
        return cls.of_nodes(binning, [[0]] * len(NODE_FIELDS), [1], False)

    @property
    def depth(self) -> int:
        """The number of levels below the root."""
        return len(self.ends) - 1

    def split(self, splits: np.ndarray) -> "Tree":
        """Return the tree extended by a level, given one split per last-level node. A zero `span` keeps a leaf."""
        split_indices = np.flatnonzero(splits["span"])
        num_nodes = self.ends[-1]
        children = np.arange(num_nodes, num_nodes + 2 * len(split_indices))
        child_fields = (
            *[np.zeros_like(children)] * 3,
            children,
            splits["child_values"][split_indices].ravel(),
        )
        fields = {
            name: np.concatenate([getattr(self, name), array])
            for name, array in zip(NODE_FIELDS, child_fields)
        }
        for name in ("column", "low", "span", "value"):
            fields[name][num_nodes - len(splits) : num_nodes] = splits[name]
        fields["left"][num_nodes - len(splits) + split_indices] = children[::2]
        ends = (
            (*self.ends, num_nodes + len(children)) if len(split_indices) else self.ends
        )
        return self.of_nodes(self.binning, list(fields.values()), ends, True)

    def pruned(self, max_depth: int) -> "Tree":
        """Return the tree truncated to `max_depth`, equivalent to training with that depth limit."""
        if max_depth >= self.depth:
            return self
        fields = {
            name: getattr(self, name)[: self.ends[max_depth]].copy()
            for name in NODE_FIELDS
        }
        new_leaves = np.flatnonzero(fields["left"] >= self.ends[max_depth])
        fields["left"][new_leaves] = new_leaves
        fields["column"][new_leaves] = fields["low"][new_leaves] = fields["span"][
            new_leaves
        ] = 0
        return replace(self, **fields, ends=self.ends[: max_depth + 1])

    def walk(self, codes: np.ndarray, nodes: np.ndarray, levels: int) -> np.ndarray:
        """Return the node each row reaches after descending `levels` levels from its entry in `nodes`."""
        row_offsets = np.arange(0, codes.size, codes.shape[1])
        for _ in range(levels):
            # Codes are unsigned, so a code less than `low` wraps around and exceeds any span.
            code_offsets = gather(
                codes, row_offsets + gather(self.column, nodes)
            ) - gather(self.low, nodes)
            nodes = gather(self.left, nodes) + (code_offsets < gather(self.span, nodes))
        return nodes

    def predict(self, vector: Sequence[float]) -> float:
        """Return the prediction for a single feature vector from `FeatureSpace.with_vector`."""
        node, cuts = 0, self.binning.cuts
        while self.span[node]:
            column = int(self.column[node])
            split_idx = int(self.low[node]) - 1
            goes_left = (
                vector[column] <= cuts[column][split_idx]
                if column < len(cuts)
                else not vector[split_idx]
            )
            node = self.left[node] + (not goes_left)
        return float(self.value[node])


class PredictionAggregator:
    """Sums the predictions of multiple trees.

    The top levels of the trees have few distinct split predicates. Each is evaluated once into a bitmap, so
    those levels are traversed 64 rows per word. Per-row traversal is only needed for the deeper levels.
    """

    def __init__(self, trees: Sequence[Tree]) -> None:
        self._tops, predicate_to_id = [], {}
        for tree in trees:
            nodes, levels = np.zeros(1, np.int64), []
            for _ in range(min(tree.depth, TOP_LEVELS)):
                predicates = zip(
                    *(
                        field[nodes].tolist()
                        for field in (tree.column, tree.low, tree.span)
                    )
                )
                levels.append(
                    np.array(
                        [
                            predicate_to_id.setdefault(predicate, len(predicate_to_id))
                            for predicate in predicates
                        ]
                    )
                )
                nodes = np.concatenate(
                    [tree.left[nodes], tree.left[nodes] + (tree.span[nodes] > 0)]
                )
            self._tops.append((tree, levels, nodes))
        self._questions = list(predicate_to_id)

    def total(self, codes: np.ndarray) -> np.ndarray:
        """Return the sum of the trees' predictions for each row."""
        starts = range(0, len(codes), WALK_ROWS)
        return np.concatenate(
            [
                np.empty(0),
                *(self._of_run(codes[start : start + WALK_ROWS]) for start in starts),
            ]
        )

    def _of_run(self, codes: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(np.pad(codes.T, ((0, 0), (0, -len(codes) % 64))))
        num_words = columns.shape[1] // 64
        total = np.zeros(len(codes))
        predicate_masks = np.empty((len(self._questions), num_words), np.uint64)
        for mask, (column, low, span) in zip(predicate_masks, self._questions):
            mask[:] = np.packbits(columns[column] - low < span).view(np.uint64)
        node_masks = np.empty((1 << TOP_LEVELS, num_words), np.uint64)
        branch_masks = np.empty((TOP_LEVELS, num_words), np.uint64)
        for tree, levels, nodes in self._tops:
            node_masks[0] = 2**64 - 1
            for predicate_ids, branch_mask in zip(levels, branch_masks):
                left = node_masks[: len(predicate_ids)]
                right = node_masks[len(predicate_ids) : 2 * len(predicate_ids)]
                np.bitwise_and(
                    left, predicate_masks.take(predicate_ids, axis=0), out=right
                )
                left ^= right
                np.bitwise_or.reduce(right, out=branch_mask)
            bits = np.unpackbits(
                branch_masks[: len(levels)].view(np.uint8), axis=1
            ).view(np.uint64)
            bits <<= np.arange(len(levels), dtype=np.uint64)[:, None]
            paths = np.bitwise_or.reduce(bits).view(np.uint8)[: len(codes)]
            total += gather(
                tree.value,
                tree.walk(codes, gather(nodes, paths), tree.depth - len(levels)),
            )
        return total
