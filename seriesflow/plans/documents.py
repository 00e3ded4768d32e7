"""Jobs that load, validate, migrate and export the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.labels import make_doc_id
from seriesflow.functions.times import TimestampLike, format_time
from seriesflow.operators import documents, loading, payloads, reports
from seriesflow.operators.loading import (
    POSTED_DOCUMENT_COLUMNS,
    QUARANTINED_PAYLOAD_COLUMNS,
)
from seriesflow.operators.ordering import Series, with_position
from seriesflow.operators.reads import page
from seriesflow.plans.reads import RANGE_END, RANGE_START
from seriesflow.schemas import DOCUMENT_FIELDS
from seriesflow.sources import monthly, text_files
from seriesflow.sources.scratch import materialize
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_star, read_table

ARRIVAL_SERIES = Series(("date_time", "payload_id"))
# Each monthly partition is sorted by the fields that queries filter on, coarsest first.
COLLECTION_ORDER = (
    "is_holiday",
    "weather.main",
    "time_features.hour",
    *ARRIVAL_SERIES.order,
)
TYPED_PAYLOAD_COLUMNS = ("payload_id", "station_id", *DOCUMENT_FIELDS)


def doc_store_setup_and_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: TimestampLike = RANGE_START,
    end: TimestampLike = RANGE_END,
) -> DataFrame:
    """Build a collection from the payloads that pass schema validation, and write its five reports.

    Returns the union of the hour, day type and weather reports. The latest document and the documents
    from `start` to `end` are written but not returned.
    """
    store = Store(spark, output)
    validated_df = materialize(
        payloads.validate_payloads(read_table(spark, data_dir, "doc_payloads"))
    )
    doc_id = make_doc_id(documents.POSTED_PREFIX, F.col("payload_id"))
    valid_df = (
        validated_df.filter("reasons = ''")
        .withColumn("doc_id", doc_id)
        .select(*POSTED_DOCUMENT_COLUMNS)
    )
    store.forget("documents")
    monthly.overwrite_months(store, "documents", valid_df, COLLECTION_ORDER)

    docs_df = store.read("documents")
    store.replace(
        quarantine=validated_df.filter("reasons != ''").select(
            *QUARANTINED_PAYLOAD_COLUMNS
        ),
        by_hour=reports.documents_by_hour(docs_df).drop("min_traffic", "max_traffic"),
        by_day_type=reports.documents_by_day_type(docs_df),
        by_weather=reports.documents_by_weather(docs_df).drop(
            "min_traffic", "max_traffic"
        ),
        latest=page(
            monthly.read_latest_month(store, "documents"), ARRIVAL_SERIES, limit=1
        ),
        in_range=with_position(
            monthly.read_range(store, "documents", start, end), ARRIVAL_SERIES, first=1
        ),
    )
    store.commit()
    return reports.union_reports(
        hour=(store.read("by_hour"), "hour_of_day", None),
        day_type=(store.read("by_day_type"), "day_type", "is_holiday"),
        weather=(store.read("by_weather"), "weather_main", "weather_description"),
    )


def doc_store_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate payloads against the collection schema, writing valid and rejected ones to separate tables."""
    store = Store(spark, output)
    payloads_df = read_table(spark, data_dir, "doc_payloads")
    store.sift(
        payloads.validate_payloads(
            store.unseen(payloads_df, "payload_id", "valid", "rejects")
        ),
        F.col("reasons") == "",
        good=("valid", TYPED_PAYLOAD_COLUMNS),
        bad=("rejects", QUARANTINED_PAYLOAD_COLUMNS),
    )
    store.commit()
    valid_df = store.read("valid").selectExpr(
        "payload_id", "true AS valid", "'' AS reasons"
    )
    return valid_df.union(
        store.read("rejects").selectExpr("payload_id", "false", "reasons")
    )


def doc_intake_insert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Conform posted payloads and append them to a copy of the collection; return the inserted documents.

    Each document id is derived from its payload. Payloads ingested by a previous run are skipped.
    """
    store = Store(spark, output)
    if "documents" not in store:
        existing_df = read_table(spark, data_dir, "traffic_docs")
        store.replace(
            documents=existing_df.selectExpr("cast(NULL AS bigint) AS payload_id", "*")
        )
        store.notes["id_prefix"] = documents.unused_id_prefix(existing_df)
    payloads_df = read_table(spark, data_dir, "doc_payloads")
    pending_df = store.unseen(payloads_df, "payload_id", "documents", "quarantine")
    loading.ingest_payloads(store, pending_df, store.notes["id_prefix"])
    store.commit()
    inserted_df = store.read("documents").filter("payload_id IS NOT NULL")
    return documents.flatten_documents(inserted_df).withColumnRenamed(
        "doc_id", "inserted_id"
    )


def doc_json_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse payloads permissively into the document schema, storing the raw text of corrupt records."""
    parsed_df = payloads.parse_payloads(
        read_table(spark, data_dir, "doc_payloads")
    ).select(
        "payload_id",
        "corrupt",
        "station_id",
        *DOCUMENT_FIELDS,
        F.when(F.col("corrupt"), F.col("body")).alias("corrupt_body"),
    )
    return documents.flatten_documents(
        Store(spark, output).publish("scanned", parsed_df).drop("corrupt_body")
    )


def doc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten payloads in the nested or legacy flat schema into model input columns."""
    return payloads.flatten(read_table(spark, data_dir, "doc_payloads"))


def doc_date_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write payloads with their ISO or day-first timestamp parsed, and quarantine those without one.

    Returns each payload's timestamp, its source format, and the string forms used by the two stores.
    """
    store = Store(spark, output)
    payloads_df = read_table(spark, data_dir, "doc_payloads")
    report_columns = ("payload_id", "source_format", "date_time")
    store.sift(
        payloads.parse_legacy_payloads(
            store.unseen(payloads_df, "payload_id", "documents", "set_aside")
        ),
        F.isnotnull("date_time"),
        good=("documents", (*TYPED_PAYLOAD_COLUMNS, "source_format", "body")),
        bad=("set_aside", (*report_columns, "station_id", "body")),
    )
    store.commit()
    report_df = (
        store.read("documents")
        .select(*report_columns)
        .union(store.read("set_aside").select(*report_columns))
    )
    timestamp = F.col("date_time")
    return report_df.withColumns(
        {"iso_text": format_time(timestamp), "sql_text": format_time(timestamp, " ")}
    )


def star_to_docs_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the enriched facts as nested documents, and return the documents flattened."""
    migrated_df = documents.from_facts(read_star(spark, data_dir).wide())
    return documents.flatten_documents(
        Store(spark, output).publish("documents", migrated_df)
    )


def doc_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the collection as JSON Lines, overwriting the previous export, and return the lines."""
    store = Store(spark, output)
    text_files.write_json_lines(
        store, "export", read_table(spark, data_dir, "traffic_docs")
    )
    store.commit()
    return spark.read.text(text_files.get_export_folder(store, "export")).select(
        F.json_tuple("value", "_id", "date_time").alias("doc_id", "date_time_text"),
        F.size(F.json_object_keys("value")).alias("member_count"),
        F.col("value").alias("json"),
    )
