"""Test the Golay key collision guarantee, and SimHash groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from seriesflow.llm import golay, queries, simhash
from tests.llm.support import (
    documents,
    reference_components,
    make_prose,
    with_edge_case_rows,
    make_words,
)
from tests.support import collect_rows, stored


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_near_duplicates(fingerprints: set[int]) -> dict:
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= 3
        ],
    )


def expected_rows(rows: list[tuple]) -> Counter:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = group_near_duplicates(set(fingerprints))
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in groups[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    )


def corpus() -> list[tuple]:
    edited_words = make_words(1, 1500)
    texts = [
        make_prose(2),
        make_prose(3),
        make_prose(2).upper(),
        make_prose(4, 70_000),
        "x " * 70_000,
    ]
    for step in range(40):
        edited_words[step * 30] = f"edit{step}"
        texts.append(" ".join(edited_words))
    return with_edge_case_rows(texts + ["a flood of copies"] * 50)


def test_fingerprints_within_hamming_distance_three_share_a_key():
    patterns = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    error_masks = np.array(patterns, np.uint64).view(np.int64)
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, len(error_masks))
    original_keys, flipped_keys = (
        rows << 40 | keys
        for rows, keys in map(
            golay.fuzzy_keys, (fingerprints, fingerprints ^ error_masks)
        )
    )
    assert len(
        np.unique(np.intersect1d(original_keys, flipped_keys, assume_unique=True) >> 40)
    ) == len(error_masks)
    assert len(original_keys) < 50 * len(fingerprints)


@pytest.mark.parametrize("crowded_key", [simhash.HOT_KEY_THRESHOLD, 5])
def test_link_components_match_brute_force_including_hot_keys(spark, crowded_key):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flipped = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for centre in centres * 80
    }
    fingerprints = np.array(list(flipped), np.uint64).view(np.int64).tolist()
    links = collect_rows(
        simhash.find_near_duplicate_links(
            spark.createDataFrame(pa.table({"node": fingerprints})), 3, crowded_key
        )
    )
    assert reference_components(
        fingerprints, [(link["node"], link["other"]) for link in links]
    ) == group_near_duplicates(set(fingerprints))


def test_groups_match_brute_force_on_edge_case_rows(spark, as_if_huge):
    actual = collect_rows(simhash.near_duplicate_groups(documents(spark, corpus())))
    assert Counter(
        (row["doc_id"], row["fingerprint"], row["component_id"]) for row in actual
    ) == expected_rows(corpus())
    assert len({row["fingerprint"] for row in actual if row["component_id"] == 5}) > 3


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, corpus())
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    groups = group_near_duplicates(
        {reference_fingerprint(text) for _, text in corpus()}
    )
    actual = collect_rows(deduplicated_df)
    assert sorted(
        min(groups[reference_fingerprint(row["text"])]) for row in actual
    ) == sorted(set(map(min, groups.values())))
    assert {row["doc_id"] for row in actual} == {
        component for _, _, component in expected_rows(corpus())
    }


def test_empty_table(spark):
    assert collect_rows(simhash.near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    actual = collect_rows(queries.simhash_near_dedup(spark, sample_dir))
    rows = [(doc["doc_id"], doc["text"]) for doc in stored(sample_dir, "documents")]
    assert Counter(
        (row["doc_id"], row["fingerprint"], row["component_id"]) for row in actual
    ) == expected_rows(rows)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in actual)
