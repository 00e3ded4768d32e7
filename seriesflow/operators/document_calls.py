"""Batch processing of logged GET, PUT and DELETE requests against the document collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.columns import all_not_null, any_of
from seriesflow.functions.labels import canonical_doc_id
from seriesflow.operators.changes import apply_calls, with_state_before
from seriesflow.operators.joins import union_by_name
from seriesflow.schemas import DOCUMENT_COLUMNS, DOCUMENT_FIELDS
from seriesflow.sources.scratch import materialize

# A document's timestamp and calendar fields are immutable after creation.
PATCHABLE_MEMBERS = tuple(
    name for name in DOCUMENT_FIELDS if name not in ("date_time", "time_features")
)


def check_calls(requests: DataFrame) -> DataFrame:
    """Normalize `doc_id` and add a `valid` flag to already deduplicated requests.

    A PUT must set at least one field. `weather` is replaced as a whole, so it needs both subfields if set.
    """
    has_updates = any_of(F.isnotnull(name) for name in PATCHABLE_MEMBERS)
    is_valid_weather = F.isnull("weather") | all_not_null(
        ["weather.main", "weather.description"]
    )
    is_valid_put = (F.col("verb") == "PUT") & has_updates & is_valid_weather
    is_valid = F.isnotnull("doc_id") & (
        F.col("verb").isin("GET", "DELETE") | is_valid_put
    )
    normalized_df = requests.withColumn("doc_id", canonical_doc_id(F.col("doc_id")))
    return materialize(normalized_df.withColumn("valid", is_valid))


def final_documents(documents: DataFrame, calls: DataFrame) -> DataFrame:
    """Apply the valid calls to the collection. Derived fields are client-maintained and not recomputed."""
    return apply_calls(documents, calls.filter("valid"), "doc_id", PATCHABLE_MEMBERS)


def call_outcomes(documents: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each call's `outcome` at its point in the log, plus `modified_count` for successful PUTs."""
    is_modified = any_of(
        F.expr(f"{name} IS NOT NULL AND {name} IS DISTINCT FROM old_{name}")
        for name in PATCHABLE_MEMBERS
    )
    outcomes_df = with_state_before(
        calls.filter("valid"), documents, "doc_id", PATCHABLE_MEMBERS
    ).select(
        "request_id",
        "verb",
        F.when(F.col("found"), "ok").otherwise("not_found").alias("outcome"),
        F.when(F.expr("found AND verb = 'PUT'"), is_modified.cast("int")).alias(
            "modified_count"
        ),
    )
    invalid_df = calls.filter("NOT valid").selectExpr(
        "request_id", "verb", "'invalid' AS outcome"
    )
    return union_by_name(outcomes_df, invalid_df)


def read_responses(documents: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each GET's `outcome` and, if it is `ok`, the full document as of that request."""
    key, *fields = DOCUMENT_COLUMNS
    get_calls_df = with_state_before(
        calls.filter("valid"), documents, key, fields
    ).filter("verb = 'GET'")
    source_cols = {key: key} | {name: f"old_{name}" for name in fields}
    responses_df = get_calls_df.select(
        "request_id",
        F.when(F.col("found"), "ok").otherwise("not_found").alias("outcome"),
        *(
            F.when(F.col("found"), F.col(source)).alias(name)
            for name, source in source_cols.items()
        ),
    )
    invalid_df = calls.filter("NOT valid AND verb = 'GET'").selectExpr(
        "request_id", "'invalid' AS outcome"
    )
    return union_by_name(responses_df, invalid_df)
