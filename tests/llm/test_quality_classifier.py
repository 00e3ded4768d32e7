"""Test the factorisation machine against its definition, and the classifier on held-out labels."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from seriesflow.llm import queries
from seriesflow.llm.factorization_machine import FactorizationMachine, SparseRows
from seriesflow.llm.quality_classifier import QualityClassifier
from tests.llm.support import documents, make_prose, with_edge_case_rows
from tests.support import collect_rows, stored


def make_low_quality_text(seed: int) -> str:
    return make_prose(seed).upper().replace(" ", "!! ")


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=20), rng.normal(size=(3, 20))
    )
    rows = [
        (rng.choice(20, size, replace=False), rng.normal(size=size))
        for size in (1, 2, 9)
    ]
    interactions = model.factors.T @ model.factors
    expected = [
        model.bias[0]
        + model.weights[indices] @ values
        + sum(
            interactions[i, j] * x * y
            for (i, x), (j, y) in combinations(zip(indices, values), 2)
        )
        for indices, values in rows
    ]
    assert model.logits(SparseRows.of(rows)) == pytest.approx(expected)


def test_learns_nonlinear_feature_interaction():
    rows = SparseRows.of(
        [
            (np.array([first, second]), np.ones(2))
            for first in (0, 1)
            for second in (2, 3)
        ]
    )
    labels = np.array([1, 0, 0, 1])
    assert FactorizationMachine.fit(rows, labels, width=4).probabilities(
        rows
    ) == pytest.approx(labels, abs=0.05)


def test_handles_edge_case_rows_and_labels(spark):
    training_rows = [
        (i, make_prose(i) if i % 2 else make_low_quality_text(i)) for i in range(40)
    ]
    labels = {
        "doc_id": [*range(40), 1, 2, None, 999],
        "quality": [*(i % 2 for i in range(40)), 1, None, 1, 0],
    }
    training_df = documents(
        spark, training_rows * 2, n_chars=[700] * 80, site=["a"] * 80
    )
    classifier = QualityClassifier.fit(
        training_df, spark.createDataFrame(pa.table(labels)), ["n_chars", "site"], 60
    )

    rows = with_edge_case_rows(
        [
            make_prose(100),
            make_low_quality_text(101),
            make_prose(102, 50_000),
            make_prose(103, 40) + make_low_quality_text(104) * 50,
        ]
    )
    lengths = [700, 700, None, -1, *[0] * (len(rows) - 4)]
    docs_df = documents(
        spark, rows, n_chars=lengths, site=["a", "a", *[None] * (len(rows) - 2)]
    )
    actual = collect_rows(classifier.score(docs_df))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in actual
    )
    by_text = {row["text"]: row for row in actual}
    assert [by_text[text]["predicted"] for _, text in rows[:4]] == [1, 0, 1, 0]
    assert by_text[None]["score"] == by_text[""]["score"]

    filtered_df = classifier.keep_good(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == sum(
        row["predicted"] for row in actual
    )


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = documents(spark, [])
    classifier = QualityClassifier.fit(
        empty_df, empty_df.selectExpr("doc_id", "1 AS quality")
    )
    assert [
        row["score"]
        for row in collect_rows(classifier.score(documents(spark, [(1, "word")])))
    ] == [0.5]
    assert classifier.score(empty_df).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        label["doc_id"]: label["quality"] for label in stored(sample_dir, "labels")
    }
    actual = collect_rows(queries.quality_scores(spark, sample_dir))
    assert len(actual) == len(stored(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in actual
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in actual
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
