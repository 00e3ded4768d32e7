"""Maintain the fact table from API calls that may be late, out of order or duplicated."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import record_calls
from seriesflow.operators.changes import fold_patches
from seriesflow.operators.joins import union_by_name
from seriesflow.operators.record_calls import PATCHABLE
from seriesflow.operators.star import StarSchema
from seriesflow.schemas import FACT_COLUMNS
from seriesflow.sources.keyed import KeyedTable
from seriesflow.sources.scratch import materialize
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_star
from seriesflow.streaming.runner import REPLAY_BATCHES, replay_table


def stream_record_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Apply a stream of create, update and delete calls to a copy of the fact table and return the result."""
    merge_fn = partial(merge_calls, read_star(spark, data_dir))
    store = replay_table(spark, data_dir, "record_requests", output, merge_fn, batches)
    stored_id = F.when(F.isnull("created_by"), F.col("record_id")).alias(
        "stored_record_id"
    )
    return (
        get_records_table(store)
        .read()
        .filter("NOT deleted")
        .select(stored_id, "created_by", *FACT_COLUMNS)
    )


def merge_calls(star: StarSchema, store: Store, requests: DataFrame) -> None:
    """Merge calls into `traffic_records`, which is seeded from the fact table, and quarantine invalid calls.

    Arrival order doesn't matter: each field tracks the request that set it and is overwritten only by
    a later one, deleted records remain as tombstones, and new records store the id of their POST request.
    """
    table = get_records_table(store)
    if not table.exists:
        table.reset(
            _with_change_tracking(
                star.facts.withColumn("created_by", F.lit(None).cast("bigint"))
            )
        )
        store.notes["last_id"] = star.highest_given_id()
    calls = record_calls.check_calls(requests.dropDuplicates(["request_id"]), star)

    new_posts = store.unseen(
        calls.filter("valid AND verb = 'POST'"), "request_id", "posted"
    )
    created_df = materialize(
        record_calls.created_records(new_posts, store.notes["last_id"])
    )
    inserts = _with_change_tracking(
        created_df.withColumnRenamed("request_id", "created_by")
    )
    changes = calls.filter("valid AND verb IN ('PUT', 'DELETE')")
    target_records = table.rows_for(changes).filter(
        "created_by IS NULL AND NOT deleted"
    )
    table.merge(_apply_changes(target_records, changes).unionByName(inserts))

    invalid_df = store.unseen(calls.filter("NOT valid"), "request_id", "invalid")
    store.append(posted=created_df.select("request_id"), invalid=invalid_df)
    store.tidy("posted")
    store.tidy("invalid")
    store.notes["last_id"] += created_df.count()


def get_records_table(store: Store) -> KeyedTable:
    """Return the table maintained by `merge_calls`, including tombstones for deleted records."""
    return KeyedTable(store, "traffic_records", ["record_id"])


def _with_change_tracking(records: DataFrame) -> DataFrame:
    """Add change-tracking columns that mark each record as unmodified and not deleted."""
    set_by_columns = {
        f"{name}_set_by": F.lit(None).cast("bigint") for name in PATCHABLE
    }
    return records.withColumns({**set_by_columns, "deleted": F.lit(False)})


def _apply_changes(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Apply PUT and DELETE calls and return only the records they target."""
    changes = union_by_name(
        calls.filter("verb = 'PUT'"),
        calls.filter("verb = 'DELETE'").selectExpr(
            "request_id", "record_id", "true AS deleted"
        ),
    )
    net_changes = fold_patches(changes, "record_id", [*PATCHABLE, "deleted"])
    merged_columns = {"deleted": F.isnotnull("sent.deleted")}
    for name in PATCHABLE:
        set_by_column = f"{name}_set_by"
        is_later = F.greatest(f"sent.{set_by_column}", set_by_column) == F.col(
            f"sent.{set_by_column}"
        )
        merged_columns[name] = F.when(is_later, F.col(f"sent.{name}")).otherwise(
            F.col(name)
        )
        merged_columns[set_by_column] = F.greatest(
            f"sent.{set_by_column}", set_by_column
        )
    patches = net_changes.select("record_id", F.struct("*").alias("sent"))
    return records.join(patches, "record_id").withColumns(merged_columns).drop("sent")
