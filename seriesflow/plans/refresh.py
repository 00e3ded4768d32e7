"""Resumable end-to-end pipeline from delivered files to predictions."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.functions.literals import literal_table
from seriesflow.models import serving
from seriesflow.models.forest import TUNED_SETTING, Forest, Setting
from seriesflow.operators import documents, loading
from seriesflow.operators.csv_lines import LINES
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_deliveries, read_star_or_empty


def end_to_end_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    setting: Setting = TUNED_SETTING,
) -> DataFrame:
    """Ingest, load the star schema, migrate to documents, train and score; return each stage's row count.

    Each stage reads what earlier stages wrote and commits its output together with a completion
    marker. Rerunning with the same `output` resumes from the first incomplete stage, so a new
    refresh needs a new location.
    """
    store = Store(spark, output)

    def ingest() -> int:
        loading.ingest_files(store, read_deliveries(spark, data_dir))
        return store.read("observations").count()

    def load_star() -> int:
        star = loading.extend_star(
            store, read_star_or_empty(spark, data_dir), store.read("observations")
        )
        return star.facts.count()

    def migrate() -> int:
        store.replace(
            documents=documents.from_facts(loading.load_stored_star(store).wide())
        )
        return store.read("documents").count()

    def train() -> int:
        return serving.train_and_save(store, store.read("observations"), LINES, setting)

    def predict() -> int:
        if "forest" not in store.notes:
            return 0
        forest = Forest.load(store)
        store.replace(predictions=serving.score_latest(forest, store.read("documents")))
        return store.read("predictions").count()

    stages = {
        "ingest": ingest,
        "star": load_star,
        "documents": migrate,
        "train": train,
        "predict": predict,
    }
    completed_stages = store.notes.get("finished", {})
    for name, run_stage in stages.items():
        if name not in completed_stages:
            completed_stages = {**completed_stages, name: run_stage()}
            store.commit(finished=completed_stages)
    report_rows = [
        (name, stage_no, completed_stages[name])
        for stage_no, name in enumerate(stages, start=1)
    ]
    report_df = literal_table(
        spark, report_rows, "stage string, stage_no int, row_count bigint"
    )
    return store.publish("stages", report_df)
