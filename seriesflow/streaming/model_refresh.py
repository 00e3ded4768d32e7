"""Retrain the forest model as readings accumulate, without interrupting scoring.

Training and scoring are separate streams that share only the model's location. Training publishes each
model in a single commit, and scoring checks for a newer version before every batch, so it never blocks
on training or loads a partially written model.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.literals import empty_table
from seriesflow.models import serving
from seriesflow.models.forest import TUNED_SETTING, Forest, Setting
from seriesflow.operators.ordering import OBSERVATIONS
from seriesflow.sources import files
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_table
from seriesflow.streaming import runner
from seriesflow.streaming.live_scoring import update_history, read_history

# Retrain once the reading count has grown by this factor, so the total training cost stays a
# constant multiple of the last fit.
RETRAIN_GROWTH_FACTOR = 1.25


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = 2,
    setting: Setting = TUNED_SETTING,
) -> DataFrame:
    """Replay observations and documents in batches through concurrent training and scoring streams.

    Returns every prediction, with its scoring `batch` and the `model_version` that produced it.
    """
    store = Store(spark, output)
    model_path = f"{store.location}/model"
    scores_path = f"{store.location}/scores"
    sinks = {
        "observations": (model_path, partial(merge_training, setting)),
        "traffic_docs": (scores_path, LiveScorer(model_path)),
    }
    feeds = {table: _prepare_feed(store, data_dir, table, batches) for table in sinks}
    active_queries = {}
    try:
        for table, (location, merge_fn) in sinks.items():
            stream = runner.read_parquet_stream(
                spark, _landing_path(store, table), table
            )
            active_queries[table] = runner.start(stream, location, merge_fn)
        for batch_index in range(batches):
            for table, query in active_queries.items():
                feeds[table](batch_index)
                query.processAllAvailable()
    finally:
        for query in active_queries.values():
            query.stop()

    scores_store = Store(spark, scores_path)
    if "predictions" not in scores_store:
        return empty_table(
            spark, f"{serving.PREDICTIONS_SCHEMA}, batch int, model_version int"
        )
    return scores_store.read("predictions")


def merge_training(setting: Setting, store: Store, observations: DataFrame) -> None:
    """Append observations to the training data and publish a new model if the data has grown enough."""
    store.append(observations=observations)
    training_df = store.read("observations")
    row_count = training_df.count()
    if row_count < RETRAIN_GROWTH_FACTOR * store.notes.get("trained_on", 0):
        return
    if serving.train_and_save(store, training_df, OBSERVATIONS, setting):
        store.notes.update(
            trained_on=row_count, model_version=store.notes.get("model_version", 0) + 1
        )


@dataclass
class LiveScorer:
    """A merge function that scores documents with the latest forest published at the `model` path."""

    model: str
    forest: Forest | None = None
    version: int = 0

    def __call__(self, store: Store, documents: DataFrame) -> None:
        """Append to `predictions` for the stations in the batch, or for all stations if the model changed."""
        history = update_history(store, documents)
        model_store = Store(store.spark, self.model)
        if model_store.notes.get("model_version", 0) > self.version:
            self.forest, self.version = (
                Forest.load(model_store),
                model_store.notes["model_version"],
            )
        if self.forest is None:
            return
        if store.notes.get("model_version") != self.version:
            history = read_history(store)
        lineage_columns = {
            "batch": F.lit(store.version),
            "model_version": F.lit(self.version),
        }
        store.append(
            predictions=serving.score_latest(self.forest, history).withColumns(
                lineage_columns
            )
        )
        store.notes["model_version"] = self.version


def _landing_path(store: Store, table: str) -> str:
    return f"{store.location}/landing/{table}"


def _prepare_feed(
    store: Store, data_dir: str, table: str, batches: int
) -> Callable[[int], None]:
    """Stage a copy of a table as files and return a function that moves one batch to the landing folder."""
    if table not in store.notes:
        df = read_table(store.spark, data_dir, table)
        store.commit(**{table: runner.split_into_files(store, df, batches)})
    folder, file_names = store.notes[table]
    files.make_folder(store.spark, _landing_path(store, table))

    def land_batch(index: int) -> None:
        for name in file_names[
            index
            * len(file_names)
            // batches : (index + 1)
            * len(file_names)
            // batches
        ]:
            files.move_file(
                store.spark, f"{folder}/{name}", _landing_path(store, table)
            )

    return land_batch
