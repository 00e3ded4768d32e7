"""Store ingestion steps shared by batch and streaming jobs. Callers are responsible for committing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.labels import make_doc_id
from seriesflow.operators import csv_lines, payloads, record_calls
from seriesflow.operators.csv_lines import LINE_ID, CsvSource
from seriesflow.operators.ordering import RECORDS, Series, with_position
from seriesflow.operators.star import (
    StarSchema,
    count_labels,
    build_new_dimension_rows,
    resolve_dimension_keys,
)
from seriesflow.schemas import DOCUMENT_COLUMNS, FACT_COLUMNS, READING_COLUMNS
from seriesflow.session import run_concurrently
from seriesflow.sources import monthly
from seriesflow.sources.loose_files import LooseFiles
from seriesflow.sources.scratch import materialize
from seriesflow.sources.store import Store

ACCEPTED_LINE_COLUMNS = ("file_id", "station_id", "line_no", *READING_COLUMNS)
QUARANTINED_LINE_COLUMNS = ("file_id", "station_id", "line_no", "line", "reasons")
POSTED_DOCUMENT_COLUMNS = ("payload_id", *DOCUMENT_COLUMNS)
QUARANTINED_PAYLOAD_COLUMNS = ("payload_id", "station_id", "body", "reasons")


def ingest_files(store: Store, deliveries: CsvSource) -> DataFrame:
    """Ingest files not yet recorded in `files` or `loose_files` into `observations` and `quarantine`.

    Returns the newly accepted lines. Fails if a loose file has changed since it was recorded.
    """
    if isinstance(deliveries, LooseFiles):
        manifest_table = "loose_files"
        new_files = (
            deliveries.without(store.read(manifest_table))
            if manifest_table in store
            else deliveries
        )
        manifest_df = new_files.listing
    else:
        manifest_table = "files"
        new_files = store.unseen(deliveries, "file_id", manifest_table)
        manifest_df = new_files.select("file_id", "station_id")
    accepted_df, _ = store.sift(
        csv_lines.check_lines(new_files),
        F.col("reasons") == "",
        good=("observations", ACCEPTED_LINE_COLUMNS),
        bad=("quarantine", QUARANTINED_LINE_COLUMNS),
    )
    store.append(**{manifest_table: manifest_df})
    store.tidy(manifest_table)
    return accepted_df


def ingest_payloads(
    store: Store, payloads_df: DataFrame, id_prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Conform payloads, append them to `documents` or `quarantine`, and return the rows added to each."""
    conformed_df = payloads.conform_payloads(payloads_df)
    return store.sift(
        conformed_df.withColumn("doc_id", make_doc_id(id_prefix, F.col("payload_id"))),
        F.col("reasons") == "",
        good=("documents", POSTED_DOCUMENT_COLUMNS),
        bad=("quarantine", QUARANTINED_PAYLOAD_COLUMNS),
    )


def load_stored_star(store: Store) -> StarSchema:
    """Load the star schema from a store."""
    return StarSchema(
        *map(store.read, StarSchema.TABLE_NAMES), store.notes.get("last_id")
    )


def apply_record_log(
    store: Store, initial_star: StarSchema, requests: DataFrame
) -> None:
    """Apply requests not yet in `outcomes` to the stored star schema, initialized from `initial_star`.

    The highest assigned ID is saved as a high-water mark, so IDs are never reused. If the fact table is
    partitioned by month, only the affected partitions are overwritten.
    """
    fact_table, (_, *dim_tables) = "traffic_records", StarSchema.TABLE_NAMES
    store.create(**{table: initial_star.tables[table] for table in dim_tables})
    store.notes.setdefault("last_id", initial_star.last_id)
    star = load_stored_star(store) if fact_table in store else initial_star
    last_id = star.highest_given_id()
    calls = record_calls.check_calls(
        store.unseen(requests, "request_id", "outcomes"), star
    )
    created_df = materialize(record_calls.created_records(calls, last_id))
    outcomes = {"outcomes": record_calls.call_outcomes(star.facts, calls, created_df)}

    if fact_table in store and monthly.is_partitioned_by_month(store, fact_table):
        affected_months = monthly.collect_months(
            record_calls.written_records(star.facts, calls, created_df)
        )
        updated_df = record_calls.final_records(
            store.read(fact_table, affected_months.__contains__), calls, created_df
        )
        monthly.overwrite_months(
            store, fact_table, updated_df, RECORDS.order, replaced=affected_months
        )
        store.append(**outcomes)
    else:
        store.write(
            replace={
                fact_table: record_calls.final_records(star.facts, calls, created_df)
            },
            append=outcomes,
        )
    store.notes["last_id"] = last_id + created_df.count()


def extend_star(
    store: Store, initial_star: StarSchema, lines_df: DataFrame
) -> StarSchema:
    """Append accepted CSV lines as facts to the stored star schema, initialized from `initial_star`.

    New labels are inserted into the dimensions first, so every foreign key resolves. The `last_copied_id`
    metadata entry distinguishes facts copied from `initial_star` from those loaded later.
    """
    store.create(**initial_star.tables)
    store.notes.setdefault("last_id", initial_star.last_id)
    last_id = load_stored_star(store).highest_given_id()
    store.notes.setdefault("last_copied_id", last_id)

    def build_dimension_inserts(dimension_and_df) -> tuple[str, DataFrame]:
        dimension, dim_df = dimension_and_df
        return dimension.table, build_new_dimension_rows(
            dim_df, count_labels(lines_df, dimension), dimension
        )

    store.append(
        **dict(
            run_concurrently(
                store.spark, build_dimension_inserts, load_stored_star(store).dimensions
            )
        )
    )
    indexed_df = with_position(
        lines_df, Series(LINE_ID), "record_id", first=last_id + 1
    )
    facts_df = resolve_dimension_keys(
        indexed_df, load_stored_star(store), ["record_id"]
    )
    store.append(traffic_records=facts_df.select(*FACT_COLUMNS))
    return load_stored_star(store)
