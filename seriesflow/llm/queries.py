"""Queries that run each corpus operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import (
    bpe,
    embedding_dedup,
    licenses,
    packing,
    quality_rules,
    sharding,
    simhash,
)
from seriesflow.llm.language import LanguageModel
from seriesflow.llm.quality_classifier import QualityClassifier
from seriesflow.sources.tables import table_path

SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 3
MIN_COSINE = 0.9
SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    return simhash.near_duplicate_groups(
        docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% that aren't `held_out`."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out(2, of=4)
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.identify(docs.drop("lang")).drop("text")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the minimum ID in its group."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return embedding_dedup.near_duplicate_vectors(embeddings, MIN_COSINE)


def kd_tree_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, partitioned by language, source and length."""
    plan = sharding.plan_shards(
        read_documents(spark, data_dir), SHARD_DIMENSIONS, shards
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the text and `n_chars` of labeled documents, holding out 20%."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~_is_held_out(0, of=5)
    )
    return QualityClassifier.fit(
        read_documents(spark, data_dir), labels, metadata=("n_chars",)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was `held_out` from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", _is_held_out(0, of=5), "text", "n_chars"
    )
    return fit_quality_classifier(spark, data_dir).score(docs).drop("text", "n_chars")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of both results."""
    vocabulary = bpe.Vocabulary.read(
        _resolve_tokenizer_path(tokenizer_dir, BYTE_VOCABULARY)
    )
    return bpe.round_trip(
        read_documents(spark, data_dir).select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        F.expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document and identify the most restrictive."""
    return licenses.scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece with its token IDs and their checksum."""
    pieces = packing.pack_documents(
        docs, _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER), END_ID
    )
    checksum = F.crc32("packed_ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset", "curve_key")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "token_ids"
    )


def curve_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents in Hilbert curve order and return the position of each piece."""
    return packed_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols, repetitions and failing lines, and flag whether it passes."""
    assessed = quality_rules.assess_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_line_cols = (f"n_{rule}_lines" for rule in quality_rules.LINE_RULES)
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", *failed_line_cols, "lost_share"
    )


def _is_held_out(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a row to the given fold. Null IDs belong to no fold."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % of
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
