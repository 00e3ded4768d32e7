"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage and the data directory. All stages except
the last preserve the input columns. Every stage returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import quality_rules, queries, simhash, substring_dedup
from seriesflow.sources.scratch import materialize_result


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `data_dir`.

    Each row is scored independently of its id, and null text is scored as an empty string.
    """
    return queries.fit_quality_classifier(spark, data_dir).keep_good(docs)


def clean_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including documents with null or empty text."""
    return _with_updated_char_count(quality_rules.clean_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_DISTANCE
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents and drop documents left empty. Null and short texts are kept."""
    return _with_updated_char_count(substring_dedup.drop_repeats(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split all rows into pieces of 4,096-token sequences for `packing.assemble_sequences` to concatenate and pad.

    Null or empty text produces only the end-of-text token.
    """
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", clean_by_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`, materializing each stage's output as Parquet.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = queries.read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, data_dir))
    return docs


def _with_updated_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
