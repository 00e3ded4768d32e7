"""Distributed training of bootstrapped regression trees. Only the splits are collected to the driver.

1. Large nodes are split with one Spark job per level. Each partition builds partial histograms by node and tree,
   Spark groups the histograms by node, and each group selects its best splits.
2. Once a node's rows fit in a single task, Spark shuffles them to that task, which trains the subtree locally.

Large bootstrap samples usually agree on the best split. Nodes are therefore deduplicated across trees by their
*region* of the feature space, so their rows are filtered, shuffled, aggregated and split once for all trees.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seriesflow.models.cells import (
    DENSE_CELLS,
    SORT_COST,
    SPLIT,
    Cells,
    find_best_splits,
    chunk_slices,
)
from seriesflow.models.trees import WALK_ROWS, Binning, Tree, gather

# Maximum number of partial histograms per group. A node has one for each tree and partition.
GROUP_NODES = 8192
# Bounds on the row threshold for training a subtree in one task, which is otherwise half the rows per core.
MIN_SUBTREE_ROWS = 100_000
SUBTREE_ROWS = 1_000_000
# Approximate rows per partition in each shuffle round. When trees diverge, a row is shuffled to many nodes.
WAVE_ROWS = 2_000_000
# Minimum size (rows times trees) for splitting a node individually in a task. Smaller nodes are trained in bulk.
SHARED_ROWS = 16_384
# Approximate number of histogram cells in the widest levels of a bulk chunk, sized to fit in the CPU cache.
BULK_CELLS = 1 << 18
# A task processes nodes in smaller groups when they hold more than this many row indices in total.
LISTED_ROWS = 2_000_000
# Maximum number of rows whose bootstrap counts are held in memory at once.
RESAMPLED_ROWS = 65_536

_BLOCK_SCHEMA = "codes binary, labels binary, draws binary"
# A node's position is a float that uses one mantissa bit per step of its path.
_POSITION_BITS = np.finfo(float).nmant
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
# Lookup table from a random 16-bit value to a Poisson(1) bootstrap count.
POISSON_COUNT_TABLE = _POISSON_CDF.searchsorted(
    (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

# The path from the root to a node: each split's column, low and span, and whether the right branch is taken.
Path = tuple[tuple[int, int, int, bool], ...]
# A tree fragment: the tree's seed, the path to a node, and the serialized splits of each level from that node down.
Piece = tuple[int, Path, Sequence[bytes]]


def bootstrap_counts(draws: np.ndarray, seed: int) -> np.ndarray:
    """Return each row's bootstrap count for a tree, derived from its random `draw` regardless of partitioning."""
    return _bootstrap_count_matrix(draws, _seed_multiplier(seed))[:, 0]


@dataclass
class _Node:
    """A node's estimated row count (`rows`) and its path in each tree that contains it, keyed by seed."""

    rows: float
    paths: dict[int, Path] = field(default_factory=dict)

    @property
    def path(self) -> Path:
        return next(iter(self.paths.values()))


@dataclass
class _SubtreeBatch:
    """Subtrees trained on a single copy of the `host` node's rows, with `roots` given as (seed, path) pairs."""

    host: _Node
    roots: list[tuple[int, Path]]
    work: float


@dataclass(frozen=True)
class BinnedRows:
    """A training set of `count` binned rows, serialized into `blocks` with one block per Arrow batch."""

    blocks: DataFrame
    binning: Binning
    partitions: int
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, binning: Binning, num_partitions: int, count: int
    ) -> "BinnedRows":
        """Serialize `inputs`, `label` and `draw` and repartition evenly. Each partition must fit in task memory."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _block(
                    binning.encode(batch["inputs"]),
                    batch["label"].to_numpy(),
                    batch["draw"].to_numpy(),
                )

        return cls(
            df.mapInArrow(encode_batches, _BLOCK_SCHEMA).repartition(num_partitions),
            binning,
            num_partitions,
            count,
        )

    def grow(self, seeds: Sequence[int], max_depth: int) -> list[Tree]:
        """Train one tree per seed, each on its own bootstrap sample of all rows."""
        max_task_rows = min(
            SUBTREE_ROWS, max(MIN_SUBTREE_ROWS, self.count / self._cores / 2)
        )
        large_nodes = [_Node(self.count, dict.fromkeys(seeds, ()))] if max_depth else []
        small_nodes = []
        fragments = []
        while large_nodes:
            children = {}
            for seed, path, split_bytes, weights in self._split_large(large_nodes):
                fragments.append((seed, path, [split_bytes]))
                column, low, span, *_ = np.frombuffer(split_bytes, SPLIT).item()
                if span and len(path) + 1 < max_depth:
                    for is_right, weight in zip((False, True), weights):
                        child_path = (*path, (column, low, span, is_right))
                        children.setdefault(
                            frozenset(_path_code_masks(child_path).items()),
                            _Node(weight),
                        ).paths[seed] = child_path
            large_nodes = [
                node for node in children.values() if node.rows > max_task_rows
            ]
            small_nodes += [
                node for node in children.values() if node.rows <= max_task_rows
            ]
        batches = _plan_subtree_batches(small_nodes, max_depth, self._cores)
        num_rounds = math.ceil(
            sum(batch.host.rows for batch in batches) / (WAVE_ROWS * self.partitions)
        )
        for round_idx in range(min(num_rounds, len(batches))):
            fragments += self._grow_small(batches[round_idx::num_rounds], max_depth)
        return _assemble_trees(fragments, seeds, self.binning)

    @property
    def _cores(self) -> int:
        return self.blocks.sparkSession.sparkContext.defaultParallelism

    def _split_large(
        self, nodes: Sequence[_Node]
    ) -> list[tuple[int, Path, bytes, list[float]]]:
        """Find the best split for each node and tree, returning (seed, path, serialized split, child weights)."""
        nodes_bc = self.blocks.sparkSession.sparkContext.broadcast(nodes)
        binning = self.binning
        trees_per_group = max(
            1,
            min(
                GROUP_NODES // self.partitions,
                DENSE_CELLS // self.partitions // binning.code_limit,
            ),
        )

        def build_histograms(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codes, labels, draws = _unpack_batches(blocks, binning)
            if not len(labels):
                return
            cells = Cells(codes, binning)
            for node_idx, rows in _route_rows(
                [node.path for node in nodes_bc.value], codes
            ):
                multipliers = np.concatenate(
                    list(map(_seed_multiplier, nodes_bc.value[node_idx].paths))
                )
                for group in chunk_slices(len(multipliers), trees_per_group):
                    sums = _resampled_totals(
                        cells, rows, labels, draws, multipliers[group]
                    )
                    nonempty = sums.real.any(axis=0)
                    values = (
                        node_idx,
                        group.start,
                        cells.keys[nonempty].tobytes(),
                        sums[:, nonempty].tobytes(),
                    )
                    yield pa.record_batch(
                        [[value] for value in values], ["node", "first", "keys", "sums"]
                    )

        def select_splits(partials: pa.Table) -> pa.Table:
            keys = [
                np.frombuffer(buf, np.int64) for buf in partials["keys"].to_pylist()
            ]
            keyed_buffers = zip(keys, partials["sums"].to_pylist())
            sums = np.hstack(
                [
                    np.frombuffer(buf, complex).reshape(-1, len(cell_keys))
                    for cell_keys, buf in keyed_buffers
                    if buf
                ]
            )
            keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
            histograms = np.zeros((len(sums), len(keys)), complex)
            for histogram, tree_sums in zip(histograms, sums):
                nonempty, cell_sums = _sum_by_cell(key_indices, tree_sums, len(keys))
                histogram[nonempty] = cell_sums
            nonempty_trees = np.flatnonzero(histograms.real.any(axis=1))
            splits, weights = find_best_splits(
                histograms[nonempty_trees], keys, binning
            )
            arrays = {
                "trees": nonempty_trees + partials["first"][0].as_py(),
                "splits": splits,
                "weights": weights,
            }
            return pa.table(
                {
                    "node": partials["node"][:1],
                    **{name: [array.tobytes()] for name, array in arrays.items()},
                }
            )

        histograms_df = self.blocks.mapInArrow(
            build_histograms, "node bigint, first bigint, keys binary, sums binary"
        )
        num_tasks = min(
            self.partitions,
            sum(math.ceil(len(node.paths) / trees_per_group) for node in nodes),
        )
        groups = (
            histograms_df.filter("length(keys) > 0")
            .repartition(num_tasks, "node", "first")
            .groupBy("node", "first")
        )
        try:
            best_splits = groups.applyInArrow(
                select_splits,
                "node bigint, trees binary, splits binary, weights binary",
            ).collect()
        finally:
            nodes_bc.destroy()
        results = []
        for node_idx, trees, splits, weights in sorted(best_splits):
            seed_paths, weights = (
                list(nodes[node_idx].paths.items()),
                np.frombuffer(weights).reshape(-1, 2).tolist(),
            )
            for tree_idx, split, child_weights in zip(
                np.frombuffer(trees, np.int64), np.frombuffer(splits, SPLIT), weights
            ):
                results.append((*seed_paths[tree_idx], split.tobytes(), child_weights))
        return results

    def _grow_small(
        self, batches: Sequence[_SubtreeBatch], max_depth: int
    ) -> list[Piece]:
        """Shuffle each batch's rows to a single task and train its subtrees locally."""
        batches_bc = self.blocks.sparkSession.sparkContext.broadcast(batches)
        binning = self.binning
        task_loads = np.zeros(min(len(batches), max(self._cores, 2 * self.partitions)))
        task_ids = []
        for batch in batches:
            task_ids.append(int(task_loads.argmin()))
            task_loads[task_ids[-1]] += batch.work

        def route_to_tasks(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrays = _unpack_batches(blocks, binning)
            for batch_idx, rows in _route_rows(
                [batch.host.path for batch in batches_bc.value], arrays[0]
            ):
                for chunk in chunk_slices(len(rows)):
                    yield _block(
                        *(array.take(rows[chunk], axis=0) for array in arrays),
                        task=task_ids[batch_idx],
                        batch=batch_idx,
                    )

        def train_subtrees(blocks: pa.Table) -> pa.Table:
            codes, labels, draws = _unpack_batches(blocks.to_batches(), binning)
            cells = Cells(codes, binning)
            roots = batches_bc.value[blocks["batch"][0].as_py()].roots
            levels_by_root = _Subtrees(cells, labels, draws, roots, max_depth).grow()
            batch_ids = pa.repeat(blocks["batch"][0], len(levels_by_root))
            return pa.table(
                {
                    "batch": batch_ids,
                    "root": list(levels_by_root),
                    "levels": list(levels_by_root.values()),
                }
            )

        routed_df = self.blocks.mapInArrow(
            route_to_tasks, f"{_BLOCK_SCHEMA}, task int, batch int"
        ).repartitionById(len(task_loads), "task")
        subtrees_df = routed_df.groupBy("task", "batch").applyInArrow(
            train_subtrees, "batch int, root bigint, levels array<binary>"
        )
        try:
            return [
                (*batches[batch_idx].roots[root_idx], levels)
                for batch_idx, root_idx, levels in subtrees_df.collect()
            ]
        finally:
            batches_bc.destroy()


class _SharedNode(NamedTuple):
    """A node shared by trees in a task: its row indices, plus each tree's root, left-to-right position and histogram."""

    path: Path
    rows: np.ndarray
    roots: np.ndarray
    places: np.ndarray
    sums: np.ndarray


class _Subtrees:
    """Local trainer for the subtrees below a batch's `roots`. Identical nodes are processed once across trees."""

    def __init__(
        self,
        cells: Cells,
        labels: np.ndarray,
        draws: np.ndarray,
        roots: Sequence[tuple[int, Path]],
        max_depth: int,
    ) -> None:
        self.cells = cells
        self.labels = labels
        self.draws = draws
        self.max_depth = max_depth
        self.paths = [path for _, path in roots]
        self.factors = np.concatenate([_seed_multiplier(seed) for seed, _ in roots])
        self._found = defaultdict(list)

    def grow(self) -> dict[int, list[bytes]]:
        """Train the subtrees and return their serialized splits per level, keyed by root index."""
        roots_by_region = defaultdict(list)
        levels_by_root = defaultdict(list)
        for root_idx, path in enumerate(self.paths):
            roots_by_region[
                len(path), frozenset(_path_code_masks(path).items())
            ].append(root_idx)
        groups = list(map(np.array, roots_by_region.values()))
        for group_idx, rows in _route_rows(
            [self.paths[group[0]] for group in groups], self.cells.columns.T
        ):
            for chunk in chunk_slices(
                len(groups[group_idx]), max(1, DENSE_CELLS // len(self.cells.keys))
            ):
                roots = groups[group_idx][chunk]
                self._below(
                    _SharedNode(
                        self.paths[roots[0]],
                        rows,
                        roots,
                        np.zeros(len(roots)),
                        self._sums(rows, roots),
                    )
                )
        for depth in sorted(self._found):
            roots, positions, splits = map(np.concatenate, zip(*self._found.pop(depth)))
            order = np.lexsort((positions, roots))
            for root_slice in _equal_value_slices(roots[order]):
                levels_by_root[int(roots[order[root_slice.start]])].append(
                    splits[order[root_slice]].tobytes()
                )
        return levels_by_root

    def _sums(self, rows: np.ndarray, roots: np.ndarray) -> np.ndarray:
        return _resampled_totals(
            self.cells, rows, self.labels, self.draws, self.factors[roots]
        )

    def _below(self, root_node: _SharedNode) -> None:
        """Train the subtrees below a node, processing one group of same-depth nodes at a time."""
        stack = [[root_node]]
        while stack:
            nodes, large_nodes, small_nodes = stack.pop(), [], []
            for node in nodes:
                is_large = len(node.rows) >= max(
                    SHARED_ROWS / len(node.roots), len(self.cells.keys)
                )
                (
                    large_nodes
                    if is_large and len(node.path) < _POSITION_BITS
                    else small_nodes
                ).append(node)
            num_indices = sum(len(node.rows) for node in large_nodes) + sum(
                len(node.rows) * len(node.roots) for node in small_nodes
            )
            if len(nodes[0].path) + 1 == self.max_depth:
                roots, positions, sums = _concat_node_arrays(nodes)
                self._found[self.max_depth - 1].append(
                    (roots, positions, self._best(sums))
                )
            elif len(nodes) > 1 and (
                num_indices > LISTED_ROWS
                or self.cells.too_many(sum(len(n.roots) for n in nodes))
            ):
                stack += [nodes[: len(nodes) // 2], nodes[len(nodes) // 2 :]]
            else:
                if small_nodes:
                    self._in_bulk(small_nodes)
                if large_nodes:
                    stack += filter(None, self._split(large_nodes))

    def _best(self, sums: np.ndarray) -> np.ndarray:
        return find_best_splits(sums, self.cells.keys, self.cells.binning)[0]

    def _split(
        self, nodes: Sequence[_SharedNode]
    ) -> tuple[list[_SharedNode], list[_SharedNode]]:
        """Split nodes until their children exceed the row index budget. Return the deferred nodes and the children."""
        roots, positions, sums = _concat_node_arrays(nodes)
        splits = self._best(sums)
        trees_by_split = defaultdict(list)
        node_indices = (i for i, node in enumerate(nodes) for _ in node.roots)
        for tree_idx, (node_idx, (column, low, span)) in enumerate(
            zip(node_indices, splits[["column", "low", "span"]].tolist())
        ):
            if span:
                trees_by_split[node_idx, (column, low, span)].append(tree_idx)
        deferred = []
        children = defaultdict(list)
        is_done = np.ones(len(roots), bool)
        num_indices = 0
        for (node_idx, split), trees in trees_by_split.items():
            node = _SharedNode(
                nodes[node_idx].path,
                nodes[node_idx].rows,
                roots[trees],
                positions[trees],
                sums[trees],
            )
            if num_indices > 2 * LISTED_ROWS:
                deferred.append(node)
                is_done[trees] = False
                continue
            num_indices += len(node.rows)
            for child in self._children(node, *split):
                children[frozenset(_path_code_masks(child.path).items())].append(child)
        self._found[len(nodes[0].path)].append(
            (roots[is_done], positions[is_done], splits[is_done])
        )
        return deferred, [
            _SharedNode(group[0].path, group[0].rows, *_concat_node_arrays(group))
            for group in children.values()
        ]

    def _children(
        self, node: _SharedNode, column: int, low: int, span: int
    ) -> Iterator[_SharedNode]:
        """Yield both children of a split. Only the smaller is aggregated; the other uses histogram subtraction."""
        goes_right = gather(self.cells.columns[column], node.rows) - low < span
        child_rows = node.rows.compress(~goes_right), node.rows.compress(goes_right)
        smaller_rows = min(child_rows, key=len)
        smaller_sums = self._sums(smaller_rows, node.roots)
        for is_right, rows in zip((False, True), child_rows):
            child_path = (*node.path, (column, low, span, is_right))
            sums = smaller_sums if rows is smaller_rows else node.sums - smaller_sums
            yield _SharedNode(
                child_path,
                rows,
                node.roots,
                node.places + is_right * 0.5 ** len(child_path),
                sums,
            )

    def _in_bulk(self, nodes: Sequence[_SharedNode]) -> None:
        """Train the subtrees below `nodes` in vectorized chunks, each tree with its own list of sampled rows."""
        (roots, positions, sums), depth, samples, offset = (
            _concat_node_arrays(nodes),
            len(nodes[0].path),
            [],
            0,
        )
        for node in nodes:
            counts = _bootstrap_count_matrix(
                gather(self.draws, node.rows), self.factors[node.roots]
            ).T
            trees, sample_indices = np.nonzero(counts)
            samples.append(
                (
                    gather(node.rows, sample_indices),
                    counts[trees, sample_indices],
                    offset + trees,
                )
            )
            offset += len(node.roots)
        rows, counts, subtree_ids = map(np.concatenate, zip(*samples))
        starts = subtree_ids.searchsorted(np.arange(len(roots) + 1))
        max_widths = np.minimum(
            np.diff(starts), min(len(rows), 1 << (self.max_depth - depth - 1))
        )
        for chunk in _equal_value_slices(
            max_widths.cumsum() * len(self.cells.keys) // BULK_CELLS
        ):
            row_slice = slice(starts[chunk.start], starts[chunk.stop])
            row_stats = counts[row_slice] * (
                1 + 1j * gather(self.labels, rows[row_slice])
            )
            levels = self.cells.subtrees(
                rows[row_slice],
                row_stats,
                subtree_ids[row_slice] - chunk.start,
                self.max_depth - depth,
                sums[chunk],
            )
            node_subtree_ids = np.arange(chunk.start, chunk.stop)
            for level, splits in enumerate(levels, depth):
                self._found[level].append(
                    (roots[node_subtree_ids], positions[node_subtree_ids], splits)
                )
                node_subtree_ids = np.repeat(node_subtree_ids[splits["span"] > 0], 2)


def _equal_value_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    return starmap(
        slice, pairwise([0, *np.flatnonzero(np.diff(values)) + 1, len(values)])
    )


def _concat_node_arrays(nodes: Sequence[_SharedNode]) -> list[np.ndarray]:
    """Concatenate each of the `roots`, `places` and `sums` arrays across nodes."""
    return list(
        map(
            np.concatenate,
            zip(*((node.roots, node.places, node.sums) for node in nodes)),
        )
    )


@lru_cache(4096)
def _seed_multiplier(seed: int) -> np.ndarray:
    return np.random.SeedSequence(seed % 2**64).generate_state(
        1, np.uint64
    ) | np.uint64(1)


def _block(
    codes: np.ndarray, labels: np.ndarray, draws: np.ndarray, **routing_keys: int
) -> pa.RecordBatch:
    payload = {
        "codes": [codes.tobytes()],
        "labels": [labels.tobytes()],
        "draws": [draws.tobytes()],
    }
    return pa.record_batch(
        payload
        | {name: pa.array([value], pa.int32()) for name, value in routing_keys.items()}
    )


def _unpack_batches(
    batches: Iterable[pa.RecordBatch], binning: Binning
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    blocks = [
        {name: batch[name][i] for name in batch.schema.names}
        for batch in batches
        for i in range(len(batch))
    ]
    codes, labels, draws = (
        np.frombuffer(b"".join(block[name].as_buffer() for block in blocks), dtype)
        for name, dtype in {
            "codes": binning.code_type,
            "labels": np.float64,
            "draws": np.int64,
        }.items()
    )
    return codes.reshape(len(labels), len(codes) // max(1, len(labels))), labels, draws


def _path_code_masks(path: Path) -> dict[int, int]:
    """Return a bitmask of the matching codes for each column that the path splits on."""
    masks = {}
    for column, low, span, is_right in path:
        right_mask = ((1 << span) - 1) << low
        masks[column] = masks.get(column, -1) & (
            right_mask if is_right else ~right_mask
        )
    return masks


def _route_rows(
    paths: Sequence[Path], codes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (path index, row indices) for each path with matching rows. Shared prefixes are evaluated once."""

    def traverse(
        path_indices: Iterable[int], rows: np.ndarray, depth: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        if not len(rows):
            return
        for step, group in groupby(path_indices, lambda i: paths[i][depth : depth + 1]):
            if step:
                column, low, span, is_right = step[0]
                goes_right = codes[:, column][rows] - low < span
                yield from traverse(
                    group, rows.compress(goes_right == is_right), depth + 1
                )
            else:
                yield from ((i, rows) for i in group)

    return traverse(
        sorted(range(len(paths)), key=paths.__getitem__), np.arange(len(codes)), 0
    )


def _bootstrap_count_matrix(draws: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the bootstrap counts as a (rows, trees) matrix, given each tree's seed multiplier."""
    if len(multipliers) <= SORT_COST:
        # Compute the transpose, because NumPy is slow along a short last axis.
        return gather(
            POISSON_COUNT_TABLE,
            (multipliers[:, None] * draws.view(np.uint64) >> np.uint64(48)).view(
                np.int64
            ),
        ).T
    counts = np.empty((len(draws), len(multipliers)), np.uint8)
    for chunk in chunk_slices(len(draws), max(1, WALK_ROWS // len(multipliers))):
        bits = draws[chunk, None].view(np.uint64) * multipliers
        bits >>= np.uint64(48)
        POISSON_COUNT_TABLE.take(bits.view(np.int64), out=counts[chunk], mode="wrap")
    return counts


def _resampled_totals(
    cells: Cells,
    rows: np.ndarray,
    labels: np.ndarray,
    draws: np.ndarray,
    multipliers: np.ndarray,
) -> np.ndarray:
    """Build one histogram per tree from its bootstrap sample of a node's rows."""
    sums = np.zeros((len(multipliers), len(cells.keys)), complex)
    for chunk in chunk_slices(
        len(rows), math.ceil(len(rows) / math.ceil(len(rows) / RESAMPLED_ROWS))
    ):
        chunk_rows = rows[chunk]
        sums += cells.resampled_totals(
            chunk_rows,
            gather(labels, chunk_rows),
            _bootstrap_count_matrix(gather(draws, chunk_rows), multipliers),
        )
    return sums


def _sum_by_cell(
    cell_ids: np.ndarray, stats: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum `stats` by cell and return the sorted cell IDs with their sums. All IDs must be less than `limit`."""
    if limit > DENSE_CELLS:
        unique_ids, inverse = np.unique(cell_ids, return_inverse=True)
        return unique_ids, np.bincount(inverse, stats.real) + 1j * np.bincount(
            inverse, stats.imag
        )
    sums = np.zeros(limit, complex)
    np.add.at(sums, cell_ids, stats)
    unique_ids = np.flatnonzero(sums.real > 0)
    return unique_ids, sums[unique_ids]


def _plan_subtree_batches(
    nodes: Sequence[_Node], max_depth: int, num_cores: int
) -> list[_SubtreeBatch]:
    """Group subtrees into batches of at most roughly one core's share of the work, most expensive first.

    A node whose region is contained in a larger node's region reuses that node's rows.
    """
    hosts = []
    for node in sorted(nodes, key=lambda node: -node.rows):
        region = _path_code_masks(node.path)
        for host_region, batch in hosts:
            if host_region.keys() <= region.keys() and not any(
                region[column] & ~host_region[column] for column in host_region
            ):
                break
        else:
            hosts.append((region, batch := _SubtreeBatch(node, [], 0)))
        batch.roots += node.paths.items()
        batch.work += node.rows * len(node.paths) * (max_depth - len(node.path))
    work_per_core = sum(batch.work for _, batch in hosts) / num_cores
    batches = []
    for _, host_batch in hosts:
        num_parts = min(
            len(host_batch.roots), math.ceil(host_batch.work / work_per_core)
        )
        batches += [
            _SubtreeBatch(
                host_batch.host,
                host_batch.roots[part::num_parts],
                host_batch.work / num_parts,
            )
            for part in range(num_parts)
        ]
    return sorted(batches, key=lambda batch: -batch.work)


def _assemble_trees(
    fragments: Iterable[Piece], seeds: Sequence[int], binning: Binning
) -> list[Tree]:
    """Build one tree per seed by concatenating its fragments' splits from left to right at each level."""
    levels = defaultdict(list)
    for seed, path, serialized_levels in sorted(
        fragments, key=lambda fragment: [is_right for *_, is_right in fragment[1]]
    ):
        for depth, splits in enumerate(serialized_levels, len(path)):
            levels[seed, depth].append(splits)
    trees = dict.fromkeys(seeds, Tree.root(binning))
    for seed, depth in sorted(levels):
        trees[seed] = trees[seed].split(
            np.frombuffer(b"".join(levels[seed, depth]), SPLIT)
        )
    return [trees[seed] for seed in seeds]
