"""Test k-d tree sharding invariants: balanced byte sizes, contiguous slots and compact bounding boxes."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa

from seriesflow.llm import queries, sharding
from tests.llm.support import documents, with_edge_case_rows
from tests.support import get_executed_plan, collect_rows, stored


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    assert set(rows_by_shard) <= set(range(num_shards))
    target_size = sum(row["size"] for row in rows) / num_shards
    max_row_size = max(row["size"] for row in rows)
    for shard in range(num_shards):
        assert sorted(row["slot"] for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert (
            abs(sum(row["size"] for row in rows_by_shard[shard]) - target_size)
            <= max_row_size + 0.005 * target_size
        )


def test_shards_are_balanced_with_skewed_keys_and_edge_case_rows(spark, as_if_huge):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        ["the same text"] * 400 + ["é" * rng.randrange(60) for _ in range(400)]
    )
    numbers = [1.0] * 400 + [
        rng.choice([None, math.nan, math.inf, -1e308, 1e308, 0.5]) for _ in rows[400:]
    ]
    sources = ["hot"] * 400 + [rng.choice(["hot", "cold", None]) for _ in rows[400:]]
    docs_df = documents(
        spark, rows, number=pa.array(numbers, pa.float64()), source=sources
    )
    actual = collect_rows(
        sharding.plan_shards(docs_df, ["number", "source", "size"], shards=5)
    )
    assert_balanced_and_contiguous(actual, 5)
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in actual
    ) == Counter(
        (
            (doc_id, 16, None)
            if text is None
            else (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        )
        for doc_id, text in rows
    )


def test_splits_grid_into_quadrants_of_target_size(spark, output):
    rows = [(i, "four") for i in range(64)]
    docs_df = documents(
        spark, rows, x=[i % 8 for i in range(64)], y=[i // 8 * 1000 for i in range(64)]
    )
    sharding.write_shards(docs_df, output, ["x", "y"], target_bytes=16 * 20)
    written_rows = collect_rows(spark.read.parquet(output))
    assert sorted(row["doc_id"] for row in written_rows) == list(range(64))
    assert all(
        row["shard"] == 2 * (row["x"] >= 4) + (row["y"] >= 4000) for row in written_rows
    )


def test_median_is_weighted_by_size_and_large_document_is_not_split(spark):
    docs_df = documents(
        spark,
        [(0, "x" * 1_000_000), *((i, "y" * 100_000) for i in range(1, 11))],
        at=list(range(11)),
    )
    shard_by_id = {
        row["doc_id"]: row["shard"]
        for row in collect_rows(sharding.plan_shards(docs_df, ["at"], shards=2))
    }
    assert shard_by_id == {i: min(i, 1) for i in range(11)}


def test_empty_table(spark):
    assert (
        collect_rows(
            sharding.plan_shards(documents(spark, []), ["doc_id", "text"], shards=40)
        )
        == []
    )


def test_query_shards_sample_data_without_python_udfs(spark, sample_dir):
    result_df = queries.kd_tree_shards(spark, sample_dir)
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    actual = collect_rows(result_df)
    assert sorted(row["doc_id"] for row in actual) == sorted(
        doc["doc_id"] for doc in stored(sample_dir, "documents")
    )
    assert {(row["law"], row["grown_shard"]) for row in actual} == {("bytes", None)}
    assert_balanced_and_contiguous(actual, 40)
