"""Expose the star schema as a database in the Spark catalog for SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.operators.star import StarSchema
from seriesflow.schemas import TABLE_SCHEMAS


def create_star(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and its three star schema tables if they do not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_text(location)}"
    )
    for table in StarSchema.TABLE_NAMES:
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {_quote_identifier(database)}.{table} ({TABLE_SCHEMAS[table]})
            USING parquet LOCATION {_text(f"{location}/{table}")}"""
        )


def append_new_rows(database: str, table: str, df: DataFrame, key: str) -> None:
    """Append only rows whose key is not already in the table, making the load idempotent."""
    target = f"{_quote_identifier(database)}.{table}"
    existing_df = df.sparkSession.table(target)
    df.join(existing_df.select(key), key, "left_anti").select(
        *existing_df.columns
    ).write.insertInto(target)


def read_star(spark: SparkSession, database: str) -> StarSchema:
    """Read the three star schema tables from a catalog database."""
    return StarSchema(
        *(
            spark.table(f"{_quote_identifier(database)}.{table}")
            for table in StarSchema.TABLE_NAMES
        )
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
