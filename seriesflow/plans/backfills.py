"""Backfill jobs that append or upsert staged batches into the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.changes import upsert_rows
from seriesflow.operators.constraints import check_staged
from seriesflow.operators.ordering import Series
from seriesflow.operators.reads import get_latest_rows, get_earliest_rows
from seriesflow.schemas import FACT_COLUMNS
from seriesflow.sources.scratch import materialize
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_deduplicated, read_star

RECORD_VERSIONS = Series(order=("stage_id",), keys=("record_id",))


def staged_records_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append staged facts to a copy of the fact table, enforcing constraints; return each row's outcome.

    If several valid rows share a new id, the earliest staged row is appended. Rows processed by a
    previous run are skipped.
    """
    store = Store(spark, output)
    star = read_star(spark, data_dir)
    store.create(traffic_records=star.facts)
    pending_df = store.unseen(
        read_deduplicated(spark, data_dir, "staged_records"), "stage_id", "outcomes"
    )
    validated_df = materialize(check_staged(pending_df, star))

    earliest_df = get_earliest_rows(
        validated_df.filter("fault IS NULL").select(*RECORD_VERSIONS.columns),
        RECORD_VERSIONS,
    )
    inserts_df = store.unseen(earliest_df, "record_id", "traffic_records")
    outcome = F.coalesce("fault", "admission", F.lit("duplicate_key")).alias("outcome")
    outcomes_df = materialize(
        validated_df.join(
            inserts_df.selectExpr("stage_id", "'appended' AS admission"),
            "stage_id",
            "left",
        ).select("stage_id", *FACT_COLUMNS, outcome)
    )
    store.append(
        traffic_records=outcomes_df.filter("outcome = 'appended'").select(
            *FACT_COLUMNS
        ),
        quarantine=outcomes_df.filter("outcome != 'appended'"),
        outcomes=outcomes_df.select("stage_id", "record_id", "outcome"),
    )
    store.commit()
    return store.read("outcomes")


def staged_records_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest valid version of each staged record into the fact table.

    Returns the new snapshot, with each record's change type in `change`.
    """
    store = Store(spark, output)
    star = read_star(spark, data_dir)
    facts_df = (
        store.read("traffic_records") if "traffic_records" in store else star.facts
    )
    validated_df = materialize(
        check_staged(read_deduplicated(spark, data_dir, "staged_records"), star)
    )
    latest_df = get_latest_rows(validated_df.filter("fault IS NULL"), RECORD_VERSIONS)
    return store.publish(
        "traffic_records",
        upsert_rows(facts_df.select(*FACT_COLUMNS), latest_df, "record_id"),
        quarantine=validated_df.filter("fault IS NOT NULL"),
    )
