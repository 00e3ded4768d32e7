"""Partition documents with a k-d tree into shards of roughly equal byte size that co-locate similar metadata.

Each leaf is a shard. All nodes of a level are split in the same few aggregations over a narrow table without
the text column. Weighted medians are found by iterative histogram refinement, so a node's rows are never
sorted or gathered, and only one row per node is collected. No Python runs on the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seriesflow.functions.columns import named_struct, with_expensive_columns
from seriesflow.functions.literals import literal_rows
from seriesflow.operators.ordering import Series, with_position
from seriesflow.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16
HISTOGRAM_BINS = 2048
# A median search converges once the rows left in its range total at most this fraction of a shard's bytes.
TOLERANCE = 0.002

# Sort key layout per dimension, from high to low bits: coordinate, text checksum, ID hash.
COORDINATE_BITS, TEXT_BITS, ID_BITS = 24, 12, 26
TIE_BITS = TEXT_BITS + ID_BITS


class Split(NamedTuple):
    """A node split. Rows at or above `key` along `dimension` go right, offsetting their shard by `left_leaves`."""

    dimension: int
    key: int
    left_leaves: int


class _MedianSearch(NamedTuple):
    """Search state for a weighted median, which lies `wanted` bytes into the key range `low` to `high`."""

    dimension: int
    low: int
    high: int
    wanted: int


_NO_SPLIT = Split(0, 2 ** (COORDINATE_BITS + TIE_BITS), 0)
_NO_SEARCH = _MedianSearch(0, 0, -1, 0)


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Return one row per document: `doc_id`, `size`, `text_crc32`, `shard` and its zero-based `slot` in the shard.

    The tree is split until each leaf holds `target_bytes`, or an equal share of the total if `shards` is given.
    A document's size is its UTF-8 byte length plus 16. Each node is split on whichever of the `dimensions` has
    the widest range relative to the whole table. Numeric values keep their order; other values are hashed.

    Ties are broken by text checksum and then ID hash, so a skewed source or heavily duplicated text spreads over
    as many shards as it fills, and duplicates stay adjacent. Null, NaN and infinite values sort first. A null
    text has size 16 and a null checksum. IDs may be null or duplicated; rows with the same ID, text and
    dimensions share a shard. Documents are never split, so a shard's size may be off by about the largest
    document, and a shard may be empty. Other columns are ignored, and empty input gives empty output.
    """
    points = materialize(docs.select(*_point_columns(dimensions)))
    assigned = KdTree.grow(points, shards, target_bytes).place(points)
    plan = materialize(assigned.select("doc_id", "size", "text_crc32", "shard"))
    return with_position(
        plan, Series(("text_crc32", "size", "doc_id"), ("shard",)), "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> None:
    """Write the documents, sharded as in `plan_shards`, to `shard=N` partitions under a new path.

    The tree is applied directly to the full rows, so the text is shuffled once and no join is needed.
    An existing `shard` column is overwritten.
    """
    tree = KdTree.grow(
        materialize(docs.select(*_point_columns(dimensions))), shards, target_bytes
    )
    assigned = tree.place(
        docs.select(*_point_columns(dimensions), F.struct("*").alias("row"))
    )
    sharded_docs = assigned.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as coordinate expressions and per-level splits. Node n has children 2n and 2n + 1."""

    coordinates: tuple[Column, ...]
    levels: tuple[list[Split], ...] = ()

    @classmethod
    def grow(cls, points: DataFrame, shards: int | None, target_bytes: int) -> "KdTree":
        """Build the tree level by level. A node with an odd leaf count is split in proportion to each side's leaves."""
        if target_bytes < 1 or shards is not None and shards < 1:
            raise ValueError("shards and target_bytes must be positive")
        total_bytes, coordinates = _compute_size_and_coordinates(points)
        leaf_counts = [shards or max(1, math.ceil(total_bytes / target_bytes))]
        tolerance_bytes = TOLERANCE * total_bytes / leaf_counts[0]
        tree = cls(coordinates)
        while total_bytes and max(leaf_counts) > 1:
            assigned = tree.place(points)
            searches = _widest_dimensions(assigned, len(coordinates), leaf_counts)
            medians = _weighted_medians(assigned, searches, tolerance_bytes)
            splits = [
                (
                    Split(searches[node].dimension, medians[node], (count + 1) // 2)
                    if node in medians
                    else _NO_SPLIT
                )
                for node, count in enumerate(leaf_counts)
            ]
            tree = cls(coordinates, (*tree.levels, splits))
            leaf_counts = [
                half for count in leaf_counts for half in ((count + 1) // 2, count // 2)
            ]
        return tree

    def place(self, points: DataFrame) -> DataFrame:
        """Add each row's sort `keys`, its `node` in the deepest level, and that node's first `shard`."""
        text_bits = F.shiftright(F.coalesce("text_crc32", F.lit(0)), 32 - TEXT_BITS)
        tiebreaker = F.shiftleft(text_bits, ID_BITS) + F.pmod(
            F.xxhash64("doc_id", "text_crc32"), F.lit(2**ID_BITS)
        )
        keys = F.array(
            *(
                F.shiftleft(coordinate, TIE_BITS) + tiebreaker
                for coordinate in self.coordinates
            )
        )
        assigned = with_expensive_columns(
            points, {"keys": keys, "node": F.lit(0), "shard": F.lit(0)}
        )
        for splits in self.levels:
            split = F.get(
                literal_rows(splits, "dimension int, key bigint, left_leaves int"),
                "node",
            )
            is_right = (F.get("keys", F.col("cut.dimension")) >= F.col("cut.key")).cast(
                "int"
            )
            updates = {
                "node": 2 * F.col("node") + is_right,
                "shard": F.col("shard") + is_right * F.col("cut.left_leaves"),
            }
            assigned = (
                with_expensive_columns(assigned, {"cut": split})
                .withColumns(updates)
                .drop("cut")
            )
        return assigned


def _point_columns(dimensions: Sequence[str]) -> list[Column]:
    if not dimensions:
        raise ValueError("name at least one dimension")
    return [
        F.col("doc_id"),
        (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
            + ROW_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        named_struct(
            {f"axis{i}": F.col(name) for i, name in enumerate(dimensions)}
        ).alias("point"),
    ]


def _compute_size_and_coordinates(points: DataFrame) -> tuple[int, tuple[Column, ...]]:
    """Return the total size in bytes and expressions that map each dimension to a common integer scale."""
    max_coordinate = 2**COORDINATE_BITS - 1
    axes = points.schema["point"].dataType.fields
    numeric_cols = {
        a.name: F.col("point")[a.name].cast("double")
        for a in axes
        if isinstance(a.dataType, NumericType)
    }
    finite_cols = {
        name: F.when(F.abs(value) < math.inf, value / 2)
        for name, value in numeric_cols.items()
    }
    min_max_aggs = [
        F.array(F.min(value), F.max(value)).alias(name)
        for name, value in finite_cols.items()
    ]
    stats = points.agg(F.sum("size").alias("total"), *min_max_aggs).first()

    def build_coordinate(name: str) -> Column:
        if name not in finite_cols:
            value = F.col("point")[name]
            return F.when(
                value.isNotNull(), 1 + F.pmod(F.xxhash64(value), F.lit(max_coordinate))
            )
        low, high = (bound or 0.0 for bound in stats[name])
        return 1 + F.floor(
            (finite_cols[name] - low) / (high - low or 1.0) * (max_coordinate - 1)
        )

    return stats["total"] or 0, tuple(
        F.coalesce(build_coordinate(axis.name), F.lit(0)) for axis in axes
    )


def _widest_dimensions(
    assigned: DataFrame, n_dimensions: int, leaf_counts: Sequence[int]
) -> dict[int, _MedianSearch]:
    """Initialize a median search along the widest dimension of each non-empty node with more than one leaf."""
    keys = [F.col("keys")[dimension] for dimension in range(n_dimensions)]
    node_stats = assigned.groupBy("node").agg(
        F.sum("size"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
    )
    searches = {}
    for node, node_bytes, min_keys, max_keys in node_stats.collect():
        if (count := leaf_counts[node]) > 1:
            widest = max(
                range(n_dimensions),
                key=lambda i: (max_keys[i] >> TIE_BITS) - (min_keys[i] >> TIE_BITS),
            )
            searches[node] = _MedianSearch(
                widest,
                min_keys[widest],
                max_keys[widest],
                node_bytes * ((count + 1) // 2) // count,
            )
    return searches


def _weighted_medians(
    assigned: DataFrame, searches: dict[int, _MedianSearch], tolerance_bytes: float
) -> dict[int, int]:
    """Find each node's split key. Each pass narrows every active search to one histogram bin of its range."""
    medians = {}
    while searches:
        narrowed = {}
        for node, (low, high, bin_bytes, byte_offset) in _median_bins(
            assigned, searches
        ).collect():
            if low == high or bin_bytes <= tolerance_bytes:
                medians[node] = high + 1 if 2 * byte_offset >= bin_bytes else low
            else:
                narrowed[node] = _MedianSearch(
                    searches[node].dimension, low, high, byte_offset
                )
        searches = narrowed
    return medians


def _median_bins(assigned: DataFrame, searches: dict[int, _MedianSearch]) -> DataFrame:
    """Return the bin containing each node's median: its key range, byte size and the median's offset within it."""
    search_rows = [searches.get(node, _NO_SEARCH) for node in range(max(searches) + 1)]
    search = F.get(
        literal_rows(
            search_rows, "dimension int, low bigint, high bigint, wanted bigint"
        ),
        "node",
    )
    with_search = with_expensive_columns(assigned, {"search": search}).select(
        "node", "size", "keys", "search.*"
    )
    candidates = with_search.withColumn(
        "key", F.get("keys", F.col("dimension"))
    ).filter("key BETWEEN low AND high")
    bin_index = F.expr(f"(key - low) div ((high - low) div {HISTOGRAM_BINS} + 1)")
    bins = candidates.groupBy("node", "wanted", bin_index).agg(
        named_struct(
            {"low": F.min("key"), "high": F.max("key"), "weight": F.sum("size")}
        ).alias("bin")
    )

    def advance_bin(current_bin: Column, next_bin: Column) -> Column:
        remaining_bytes = current_bin["wanted"] - current_bin["weight"]
        return F.when(
            remaining_bytes > 0, next_bin.withField("wanted", remaining_bytes)
        ).otherwise(current_bin)

    zero = F.lit(0).cast("bigint")
    initial_bin = named_struct(
        {"low": zero, "high": zero, "weight": zero, "wanted": F.col("wanted")}
    )
    histograms = bins.groupBy("node", "wanted").agg(
        F.sort_array(F.collect_list("bin")).alias("bins")
    )
    return histograms.select("node", F.aggregate("bins", initial_bin, advance_bin))
