"""Score document quality with a factorization machine over hashed words, text structure and metadata."""

import math
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seriesflow.llm.arrays import list_lengths, lengths_to_offsets
from seriesflow.llm.columns import with_fields
from seriesflow.llm.factorization_machine import FactorizationMachine, SparseRows
from seriesflow.llm.tasks import as_bytes, batch_column

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&@^~=_",
    b"|<>/\\{}[]",
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
WORD_STATISTICS = 7
STRUCTURE_FEATURES = len(BYTE_CLASSES) + WORD_STATISTICS
WORD_BUCKETS = 2**13
METADATA_BUCKETS = 2**10
NUM_FEATURES = STRUCTURE_FEATURES + WORD_BUCKETS + METADATA_BUCKETS

_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES], np.int64
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorization machine and the metadata columns it uses in addition to the text."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        sample_rows: int = 8_000,
    ) -> "QualityClassifier":
        """Train on the documents that appear in `labels` (`doc_id`, `quality` 0 or 1).

        Spark samples at most `sample_rows` documents by ID hash and extracts their features, at most
        `NUM_FEATURES` per text regardless of length. Only this bounded sample is collected for training.
        Label rows with nulls are ignored, and multiple labels for the same ID are averaged.
        """
        sample_key = F.xxhash64("doc_id")
        mean_labels = (
            labels.dropna(subset=["doc_id", "quality"])
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("y"))
        )
        sampled_labels = (
            mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(sample_key)
            .limit(sample_rows)
        )
        sample = docs.select(
            "doc_id", _build_feature_inputs(docs, metadata).alias("inputs")
        ).join(F.broadcast(sampled_labels), "doc_id")
        features = batch_column(
            docs.sparkSession,
            lambda: _extract_batch_features,
            F.col("inputs"),
            "indices array<smallint>, values array<float>",
        )
        featurized = with_fields(
            sample.withColumn("digest", F.xxhash64("inputs")), features
        ).drop("inputs")
        table = featurized.orderBy(sample_key, "digest").limit(sample_rows).toArrow()

        indices = table["indices"].combine_chunks()
        values = table["values"].combine_chunks()
        feature_matrix = SparseRows(
            lengths_to_offsets(list_lengths(indices)),
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )
        return cls(
            FactorizationMachine.fit(
                feature_matrix, table["y"].to_numpy(), NUM_FEATURES
            ),
            tuple(metadata),
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add `score`, the probability that the full text is good, and `predicted`: 1 if >= `threshold`, else 0.

        A null text is scored as empty, and null metadata adds no feature. A classifier trained without labels
        scores 0.5. Rows are scored independently, so IDs may be null or duplicated. Other columns are preserved
        unless an output column has the same name. Empty input gives empty output.
        """

        def predict_batch(inputs: pa.Array) -> list[tuple]:
            scores = self.machine.probabilities(
                SparseRows.of(_extract_batch_features(inputs))
            )
            return [(score, int(score >= threshold)) for score in scores.tolist()]

        inputs = _build_feature_inputs(docs, self.metadata)
        return with_fields(
            docs,
            batch_column(
                docs.sparkSession,
                lambda: predict_batch,
                inputs,
                "score double, predicted int",
            ),
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the documents that score at least `threshold`, with only their original columns."""
        scored = self.score(
            docs.select("text", *self.metadata, F.struct("*").alias("_row")), threshold
        )
        return scored.filter("predicted = 1").select("_row.*")


def _build_feature_inputs(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Build a struct of the text and its metadata hash buckets. Numeric values are binned on a log scale."""

    def hash_to_bucket(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.round(F.log1p(F.abs(value.cast("double"))))
        return F.when(
            value.isNotNull(),
            F.pmod(F.xxhash64(F.lit(name), value), F.lit(METADATA_BUCKETS)),
        )

    buckets = F.array_compact(
        F.array(*map(hash_to_bucket, metadata)).cast("array<int>")
    )
    return F.struct("text", buckets.alias("metadata"))


def _extract_batch_features(inputs: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    return list(
        map(
            _extract_text_features,
            as_bytes(inputs.field("text")),
            inputs.field("metadata").to_pylist(),
        )
    )


def _extract_text_features(
    text: bytes, metadata: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and values. Frequencies are square-rooted to spread out small values."""
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.uint32)
    unique_hashes, word_counts = np.unique(word_hashes, return_counts=True)
    bucket_counts = np.bincount(unique_hashes % WORD_BUCKETS, word_counts)
    buckets = np.flatnonzero(bucket_counts)
    lines = [line for line in text.split(b"\n") if line]
    n_words = max(len(word_hashes), 1)
    n_lines = max(len(lines), 1)

    byte_fractions = (
        _BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    statistics = (
        math.log(n_words) / 10,
        math.log1p(len(text) / n_words) / 4,
        math.log1p(n_words / n_lines) / 8,
        len(unique_hashes) / n_words,
        word_counts.max(initial=0) / n_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    )
    indices = (
        np.arange(STRUCTURE_FEATURES),
        STRUCTURE_FEATURES + buckets,
        STRUCTURE_FEATURES + WORD_BUCKETS + np.array(metadata, np.int64),
    )
    values = (
        np.sqrt(byte_fractions),
        statistics,
        np.sqrt(bucket_counts[buckets] / n_words),
        np.ones(len(metadata)),
    )
    return np.concatenate(indices).astype(np.int16), np.concatenate(values).astype(
        np.float32
    )
