"""Test that scoring has no limit on label cardinality or the number of model terms."""

import pytest
from pyspark.sql import functions as F

from seriesflow.plans import scoring
from seriesflow.session import MAX_BROADCAST_BYTES
from seriesflow.sources.tables import read_table, table_path
from tests.support import settings

NUM_LABELS = 260_000


@pytest.fixture(scope="module")
def data_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Write readings with unique descriptions and one model that weights each by its reading's volume."""
    base_dir = tmp_path_factory.mktemp("labels")
    label_expr = "lpad(string(id), 6, '0')"
    spark.range(NUM_LABELS).selectExpr(
        "id AS obs_id",
        "1L AS station_id",
        "timestamp_ntz '2000-01-01' + make_dt_interval(0, int(id)) AS date_time",
        *(f"0d AS {name}" for name in ("temp", "rain_1h", "snow_1h")),
        "0 AS clouds_all",
        f"{label_expr} AS weather_description",
        "int(id) AS traffic_volume",
    ).write.parquet(table_path(base_dir, "observations"))
    spark.range(NUM_LABELS).selectExpr(
        "id AS term_id",
        "'echo' AS model_name",
        f"'weather_description_' || {label_expr} AS feature_name",
        "double(id) AS weight",
    ).write.parquet(table_path(base_dir, "model_terms"))
    weather = F.col("weather").withField("description", F.lit(str(NUM_LABELS - 1)))
    documents = read_table(spark, awkward_dir, "traffic_docs").withColumn(
        "weather", weather
    )
    documents.write.parquet(table_path(base_dir, "traffic_docs"))
    return str(base_dir)


def test_model_comparison_uses_all_terms(spark, data_dir):
    with settings(spark, {MAX_BROADCAST_BYTES: 0}):
        assert scoring.saved_model_comparison(spark, data_dir).collect() == [
            ("echo", (NUM_LABELS - 720) // 5, 0, 0, 1)
        ]


def test_model_scores_include_last_term(spark, data_dir):
    assert scoring.saved_model_scores(spark, data_dir).select(
        "predicted"
    ).distinct().collect() == [(NUM_LABELS - 1,)]
