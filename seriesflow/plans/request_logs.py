"""Jobs that replay request logs against the fact table and document store and compute the responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.labels import canonical_doc_id
from seriesflow.operators import document_calls, loading, record_calls
from seriesflow.operators.documents import flatten_documents
from seriesflow.operators.joins import salted_join
from seriesflow.schemas import DOCUMENT_COLUMNS, FACT_COLUMNS
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_deduplicated, read_star, read_table


def record_requests_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Apply a log of create, update and delete requests to the fact table and return the new snapshot.

    The log is read from `log_dir`, which defaults to `data_dir`. The snapshot, the outcomes and the
    ID high-water mark are committed atomically. Later runs resume from that state, so requests are
    never applied twice and IDs are never reused.
    """
    store = Store(spark, output)
    log_df = read_deduplicated(spark, log_dir or data_dir, "record_requests")
    loading.apply_record_log(store, read_star(spark, data_dir), log_df)
    store.commit()
    return store.read("traffic_records")


def record_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each fact table request, based on the table's state as of that request."""
    star = read_star(spark, data_dir)
    requests_df = record_calls.check_calls(
        read_deduplicated(spark, data_dir, "record_requests"), star
    )
    created_df = record_calls.created_records(requests_df, star.highest_given_id())
    return record_calls.call_outcomes(star.facts, requests_df, created_df)


def record_request_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full point-in-time record for each successful create, read or update request."""
    star = read_star(spark, data_dir)
    requests_df = record_calls.check_calls(
        read_deduplicated(spark, data_dir, "record_requests"), star
    )
    created_df = record_calls.created_records(requests_df, star.highest_given_id())
    return record_calls.call_responses(star.facts, requests_df, created_df)


def doc_requests_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Apply a log of update and delete requests to the documents and return the new snapshot.

    The log is read from `log_dir`, which defaults to `data_dir`. The snapshot and the outcomes are
    committed atomically, and later runs apply only requests that have no recorded outcome.
    """
    store = Store(spark, output)
    table = "traffic_docs"
    docs_df = (
        store.read(table) if table in store else read_table(spark, data_dir, table)
    )
    log_df = read_deduplicated(spark, log_dir or data_dir, "doc_requests")
    requests_df = document_calls.check_calls(
        store.unseen(log_df, "request_id", "outcomes")
    )
    store.write(
        replace={table: document_calls.final_documents(docs_df, requests_df)},
        append={"outcomes": document_calls.call_outcomes(docs_df, requests_df)},
    )
    store.commit()
    return flatten_documents(store.read(table))


def doc_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document request's outcome, distinguishing invalid from not found and no-ops from changes."""
    requests_df = document_calls.check_calls(
        read_deduplicated(spark, data_dir, "doc_requests")
    )
    return document_calls.call_outcomes(
        read_table(spark, data_dir, "traffic_docs"), requests_df
    )


def doc_request_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full document for each read request, with all earlier updates and deletes applied."""
    requests_df = document_calls.check_calls(
        read_deduplicated(spark, data_dir, "doc_requests")
    )
    return flatten_documents(
        document_calls.read_responses(
            read_table(spark, data_dir, "traffic_docs"), requests_df
        )
    )


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored fact row for each GET request, marking unmatched requests as `not_found`."""
    requests_df = _select_get_requests(
        read_table(spark, data_dir, "record_requests"), "record_id"
    )
    facts_df = read_table(spark, data_dir, "traffic_records").withColumn(
        "outcome", F.lit("ok")
    )
    joined_df = salted_join(
        requests_df, facts_df, ["record_id"], ["request_id"]
    ).fillna({"outcome": "not_found"})
    return joined_df.select("request_id", "outcome", *FACT_COLUMNS)


def lookup_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored document for each GET request, distinguishing malformed IDs from unknown IDs."""
    requests_df = _select_get_requests(
        read_table(spark, data_dir, "doc_requests"), "doc_id"
    )
    requests_df = requests_df.select(
        "request_id", canonical_doc_id(F.col("doc_id")).alias("wanted")
    )
    docs_df = read_table(spark, data_dir, "traffic_docs").withColumn(
        "wanted", F.col("doc_id")
    )
    outcome = (
        F.when(F.isnull("wanted"), "invalid")
        .when(F.isnull("doc_id"), "not_found")
        .otherwise("ok")
    )
    joined_df = salted_join(requests_df, docs_df, ["wanted"], ["request_id"])
    return flatten_documents(
        joined_df.select("request_id", outcome.alias("outcome"), *DOCUMENT_COLUMNS)
    )


def _select_get_requests(requests_df: DataFrame, key: str) -> DataFrame:
    return requests_df.filter("verb = 'GET'").select("request_id", key).distinct()
