"""Text files exchanged with other systems: documents as JSON Lines, flat tables as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.times import format_time
from seriesflow.schemas import DOCUMENT_COLUMNS, TABLE_SCHEMAS
from seriesflow.sources.store import Store


def get_export_folder(store: Store, name: str) -> str:
    """Return the folder of the latest export with the given name."""
    return f"{store.location}/{store.notes[name]}"


def write_json_lines(store: Store, name: str, documents: DataFrame) -> None:
    """Export documents as JSON Lines, with the id as `_id`, ISO timestamps, and null fields omitted."""
    export_df = documents.withColumn("date_time", format_time(F.col("date_time")))
    export_df = export_df.select(*DOCUMENT_COLUMNS).withColumnRenamed("doc_id", "_id")
    store.notes[name] = store.new_part(name)
    export_df.write.json(get_export_folder(store, name), ignoreNullFields=True)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from a JSON Lines export, failing on any line that doesn't match the schema."""
    schema = TABLE_SCHEMAS["traffic_docs"].replace("doc_id", "_id")
    return spark.read.json(path, schema, mode="FAILFAST").withColumnRenamed(
        "_id", "doc_id"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multi_line: bool = False,
    null_marker: str = "\0",
) -> DataFrame:
    """Read well-formed CSV files that share a header. For malformed files, see `operators.csv_lines`.

    Without a schema, types are inferred in an extra pass and ISO timestamps are read as `timestamp_ntz`.
    A header or line that doesn't match the schema raises an error. Empty fields and `null_marker` are read
    as null, while `""` is an empty string. `multi_line` allows line breaks in quoted fields, but makes
    files unsplittable.
    """
    reader = spark.read.options(
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=multi_line,
        nullValue=null_marker,
    )
    if schema is None:
        inferred_types = reader.csv(path, inferSchema=True).dtypes
        type_overrides = {"timestamp": "timestamp_ntz"}
        schema = ", ".join(
            f"`{name}` {type_overrides.get(dtype, dtype)}"
            for name, dtype in inferred_types
        )
    return reader.csv(path, schema)
