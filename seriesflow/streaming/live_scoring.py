"""Streaming scoring of each station's latest document."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.models import serving
from seriesflow.models.linear_terms import LinearModels
from seriesflow.operators.features import SERVING_HISTORY
from seriesflow.operators.ordering import DOCUMENTS
from seriesflow.operators.reads import get_latest_rows
from seriesflow.sources.keyed import KeyedTable
from seriesflow.sources.scratch import materialize
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_table
from seriesflow.streaming import runner
from seriesflow.streaming.runner import REPLAY_BATCHES


def stream_latest_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream documents and score each station's latest one with every linear model."""
    merge_fn = partial(
        merge_predictions, LinearModels(read_table(spark, data_dir, "model_terms"))
    )
    return get_predictions_table(
        runner.replay_table(spark, data_dir, "traffic_docs", output, merge_fn, batches)
    ).read()


def merge_predictions(models: LinearModels, store: Store, documents: DataFrame) -> None:
    """Merge documents into `history` and upsert new predictions for the stations in the batch."""
    get_predictions_table(store).merge(
        serving.score_latest_linear(models, update_history(store, documents))
    )


def update_history(store: Store, documents: DataFrame) -> DataFrame:
    """Upsert and return the latest documents for each station in the batch.

    `history` has one row per station, with at most `SERVING_HISTORY` documents. Only the rows for stations
    in the batch are read and written.
    """
    table = _get_history_table(store)
    if table.exists:
        documents = documents.unionByName(
            table.rows_for(documents).select(F.inline("documents"))
        )
    latest_df = materialize(get_latest_rows(documents, DOCUMENTS, SERVING_HISTORY))
    table.merge(
        latest_df.groupBy("station_id").agg(
            F.collect_list(F.struct("*")).alias("documents")
        )
    )
    return latest_df


def read_history(store: Store) -> DataFrame:
    """Read the documents retained by `update_history` for all stations."""
    return _get_history_table(store).read().select(F.inline("documents"))


def get_predictions_table(store: Store) -> KeyedTable:
    """Return the table maintained by `merge_predictions`."""
    return KeyedTable(store, "predictions", ["station_id", "model_name"])


def _get_history_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "history", ["station_id"])
