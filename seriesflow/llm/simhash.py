"""Near-duplicate detection with SimHash, using Golay-code blocking keys to find fingerprints at a small Hamming distance.

Texts are read once and never shuffled. Identical fingerprints are deduplicated before the search, so any number
of copies becomes a single node. There are no false negatives: near-duplicate fingerprints always share a key, and
hot keys use a separate exact search.
"""

from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm import golay
from seriesflow.llm.arrays import list_lengths
from seriesflow.llm.columns import document_key, join_by_key, to_keyed_rows
from seriesflow.llm.components import (
    LINK_COLUMNS,
    SpanningLinks,
    with_component_minimum,
)
from seriesflow.llm.tasks import as_bytes, batch_column, map_batches
from seriesflow.operators.joins import join_dimension
from seriesflow.sources.scratch import materialize

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 60_000
HOT_KEY_THRESHOLD = 1024
# Expected number of times a key at the threshold appears in the sample used to detect hot keys.
HOT_KEY_SAMPLE_HITS = 32


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return one row per document with `doc_id`, a hexadecimal `fingerprint`, `component_id` and `kept`.

    Fingerprints are linked when their Hamming distance is within `max_distance` (at most 3). `component_id` is
    the smallest id in the connected component, and that document is kept. `hot_key_threshold` affects only the
    search strategy, not the result.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Long texts are not
    truncated. Duplicate input rows each produce an output row. When different texts share an id, a hash of the
    text breaks the tie. A null id is kept only if its component has no other ids, in which case `component_id`
    is null. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(
        docs, shingle_size, max_distance, hot_key_threshold
    ).select(
        "doc.doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("doc") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    If the kept document appears in several rows, keep the one that sorts first by its columns.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_size, max_distance, hot_key_threshold
    )
    doc_counts = grouped.groupBy(
        "doc", (F.col("doc") == F.col("keeper")).alias("kept")
    ).count()
    duplicates = materialize(doc_counts.filter("NOT kept OR count > 1"))
    repeated_keys = duplicates.filter("kept").select("doc")

    keyed_df = to_keyed_rows(docs)
    deduped_df = join_by_key(keyed_df, duplicates.select("doc"), "anti").select("row")
    if not repeated_keys.isEmpty():
        versions = join_by_key(keyed_df, repeated_keys, "semi").groupBy("doc")
        deduped_df = deduped_df.union(
            versions.agg(F.min_by("row", F.to_json("row")).alias("row")).select("row")
        )
    return deduped_df.select("row.*")


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute a text's SimHash as a signed 64-bit integer. A bit is set if over half the shingle hashes set it.

    The text is lowercased (A to Z only) and split on ASCII whitespace. A text with fewer than `shingle_size`
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return enough links (`node`, `other`) to connect all near-duplicates among the distinct fingerprints in `node`.

    Candidates are bucketed by Golay key and verified by Hamming distance. To limit skew, fingerprints under a hot
    key are instead bucketed by masking every combination of three of their sixteen hex digits. This still finds
    every link among them, and at most 4,096 fingerprints can match on the remaining thirteen digits.
    """
    if not 0 <= max_distance <= golay.GUARANTEED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.GUARANTEED_DISTANCE}")
    sample_fraction = min(1.0, HOT_KEY_SAMPLE_HITS / hot_key_threshold)
    key_counts = (
        _with_golay_keys(fingerprints.sample(sample_fraction, seed=0))
        .groupBy("key")
        .count()
    )
    hot_keys = materialize(
        key_counts.filter(F.col("count") >= sample_fraction * hot_key_threshold).select(
            "key"
        )
    )

    keyed_df = _with_golay_keys(fingerprints)
    if hot_keys.isEmpty():
        return _verify_candidates(keyed_df, ["key"], max_distance)
    hot_nodes = (
        join_dimension(keyed_df, hot_keys, ["key"], ["node"], "semi")
        .select("node")
        .distinct()
    )
    masks = np.array(
        [
            sum(15 << 4 * digit for digit in digits)
            for digits in combinations(range(16), 3)
        ],
        np.uint64,
    )
    exploded_df = hot_nodes.withColumn("blank", F.explode(F.lit(masks.view(np.int64))))
    hot_links = _verify_candidates(
        exploded_df, ["blank", F.col("node").bitwiseOR(F.col("blank"))], max_distance
    )
    return _verify_candidates(
        join_dimension(keyed_df, hot_keys, ["key"], ["node"], "anti"),
        ["key"],
        max_distance,
    ).union(hot_links)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_size: int, max_distance: int, hot_key_threshold: int
) -> DataFrame:
    """Return each row's document key (`doc`), fingerprint (`node`) and its group's canonical key (`keeper`)."""
    if shingle_size < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [fingerprint(text, shingle_size) for text in as_bytes(texts)]

    fingerprint_col = batch_column(
        docs.sparkSession, lambda: compute_fingerprints, F.col("text"), "bigint"
    )
    fingerprints = materialize(
        docs.select(document_key().alias("doc"), fingerprint_col.alias("node"))
    )
    nulls_last = F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc")
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min(nulls_last).alias("first"), F.count("*").alias("rows")
        )
    )
    components = with_component_minimum(
        nodes,
        find_near_duplicate_links(
            nodes.select("node"), max_distance, hot_key_threshold
        ),
        "first",
    )
    groups = materialize(
        components.filter("linked OR rows > 1").select(
            "node", F.col("first.doc").alias("keeper")
        )
    )
    return join_dimension(fingerprints, groups, ["node"], ["doc"]).withColumn(
        "keeper", F.coalesce("keeper", "doc")
    )


def _with_golay_keys(fingerprints: DataFrame) -> DataFrame:
    def compute_keys(batch: pa.RecordBatch) -> dict:
        nodes = batch["node"].to_numpy()
        row_indices, keys = golay.fuzzy_keys(nodes)
        return {"key": keys, "node": nodes[row_indices]}

    return map_batches(fingerprints, compute_keys, "key bigint, node bigint")


def _verify_candidates(
    candidates: DataFrame, key_cols: list[Column | str], max_distance: int
) -> DataFrame:
    """Link fingerprints that share a key and are within `max_distance`, at most once per fingerprint per batch."""

    def find_links(batch: pa.RecordBatch) -> dict:
        nodes = batch["nodes"].flatten().to_numpy()
        lengths = list_lengths(batch["nodes"])
        bits = nodes.view(np.uint64)
        bucket_ends = np.repeat(np.cumsum(lengths), lengths)
        links = SpanningLinks()
        left = np.arange(len(nodes))
        for offset in count(1):
            if not len(left := left[left + offset < bucket_ends[left]]):
                return links.stars()
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            links.add(nodes[matches], nodes[matches + offset])

    # Repartition first: nearly all keys have one fingerprint, so map-side aggregation would only enlarge the shuffle.
    partitioned_df = candidates.select(
        F.xxhash64(*key_cols).alias("bucket"), "node"
    ).repartition("bucket")
    buckets = (
        partitioned_df.groupBy("bucket")
        .agg(F.collect_list("node").alias("nodes"))
        .filter(F.size("nodes") > 1)
    )
    return map_batches(buckets.select("nodes"), find_links, LINK_COLUMNS)
