"""Traffic reports by hour, holiday and weather for the relational and document stores.

Relational reports round averages half away from zero and document reports round half to even,
matching the databases typically used for each data model.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.labels import day_type_label
from seriesflow.functions.numbers import rounded_mean
from seriesflow.operators.joins import union_by_name
from seriesflow.operators.ordering import Frame, Series, with_position
from seriesflow.operators.star import HOLIDAY_DIM, WEATHER_DIM, Dimension, StarSchema
from seriesflow.schemas import VOLUME
from seriesflow.sources.scratch import materialize


def facts_by_hour(facts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Aggregate traffic by `hour_of_day`. Pass `totals` per hour to skip the fact scan."""
    return _with_mean(_totals(facts, _hour_of_day()) if totals is None else totals)


def facts_by_holiday(star: StarSchema, totals: DataFrame | None = None) -> DataFrame:
    """Aggregate traffic by `holiday_name`. Pass `totals` per holiday id to skip the fact scan."""
    return _aggregate_by_label(star.facts, star.holidays, HOLIDAY_DIM, totals)


def facts_by_weather(star: StarSchema, totals: DataFrame | None = None) -> DataFrame:
    """Traffic figures per `weather_main` and `weather_description`. Known `totals` per id save reading the facts."""
    return _aggregate_by_label(star.facts, star.weather, WEATHER_DIM, totals)


def build_star_reports(star: StarSchema) -> dict[str, DataFrame]:
    """Build the star schema's three stored reports, keyed by name, in one pass over the facts.

    Only the holiday report includes min and max traffic.
    """
    facts = star.facts.select(_hour_of_day(), HOLIDAY_DIM.id, WEATHER_DIM.id, VOLUME)
    hour_totals, holiday_totals, weather_totals = _aggregate_by_each_key(
        facts, "hour_of_day", HOLIDAY_DIM.id, WEATHER_DIM.id
    )
    return {
        "by_hour": facts_by_hour(star.facts, hour_totals).drop(
            "min_traffic", "max_traffic"
        ),
        "by_holiday": facts_by_holiday(star, holiday_totals),
        "by_weather": facts_by_weather(star, weather_totals).drop(
            "min_traffic", "max_traffic"
        ),
    }


def union_star_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports from `build_star_reports` into one DataFrame."""
    return union_reports(
        hour=(reports["by_hour"], "hour_of_day", None),
        holiday=(reports["by_holiday"], "holiday_name", None),
        weather=(reports["by_weather"], "weather_main", "weather_description"),
    )


def documents_by_hour(documents: DataFrame) -> DataFrame:
    """Aggregate traffic by the stored `hour_of_day`, even if it disagrees with the document's timestamp."""
    hour = F.col("time_features.hour").alias("hour_of_day")
    return _with_mean(_totals(documents, hour), halves_to_even=True)


def documents_by_day_type(documents: DataFrame) -> DataFrame:
    """Aggregate traffic by the stored `is_holiday` flag; missing flags form a separate `Normal Day` group."""
    report = _with_mean(_totals(documents, F.col("is_holiday")), halves_to_even=True)
    return report.withColumn("day_type", day_type_label(F.col("is_holiday")))


def documents_by_weather(documents: DataFrame) -> DataFrame:
    """Traffic figures per embedded `weather_main` and `weather_description`."""
    labels = (
        F.col(f"weather.{name}").alias(f"weather_{name}")
        for name in ("main", "description")
    )
    return _with_mean(_totals(documents, *labels), halves_to_even=True)


def rank_groups(
    groups: DataFrame, score: Column, tiebreakers: Sequence[str], few: bool = False
) -> DataFrame:
    """Add a 1-based `position` in descending score order.

    Free-text labels can have high cardinality, so groups are ranked in blocks unless they are known to be `few`.
    """
    scored_df = groups.withColumn("_behind", -score)
    order = Series(("_behind", *tiebreakers))
    if few:
        ranked_df = scored_df.withColumn("position", Frame.of_short(order).position + 1)
    else:
        ranked_df = with_position(materialize(scored_df), order, first=1)
    return ranked_df.withColumn("position", F.col("position").cast("int")).drop(
        "_behind"
    )


def union_reports(**reports: tuple[DataFrame, str, str | None]) -> DataFrame:
    """Union reports, each given as (DataFrame, label column, detail column), and add a `report` column."""
    report_dfs = (
        df.withColumns(
            {
                "report": F.lit(name),
                "label": F.col(label).cast("string"),
                "detail": (F.col(detail) if detail else F.lit(None)).cast("string"),
            }
        )
        for name, (df, label, detail) in reports.items()
    )
    return union_by_name(*report_dfs).select(
        "report",
        "label",
        "detail",
        "avg_traffic",
        "min_traffic",
        "max_traffic",
        "record_count",
    )


def _hour_of_day() -> Column:
    return F.hour("date_time").alias("hour_of_day")


def _aggregate_by_each_key(df: DataFrame, *keys: str) -> list[DataFrame]:
    """Compute `_totals` separately for each integer key in a single scan.

    The keys are unpivoted rather than combined, so the group count is the sum of their cardinalities.
    """
    unpivoted_df = df.select(VOLUME, F.posexplode(F.array(*keys)).alias("_by", "_key"))
    totals = materialize(_totals(unpivoted_df, F.col("_by"), F.col("_key")))
    metrics = totals.drop("_by", "_key").columns
    return [
        totals.filter(F.col("_by") == index).select(
            F.col("_key").cast(df.schema[key].dataType).alias(key), *metrics
        )
        for index, key in enumerate(keys)
    ]


def _totals(df: DataFrame, *keys: Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(VOLUME).alias("volume_sum"),
        F.min(VOLUME).alias("min_traffic"),
        F.max(VOLUME).alias("max_traffic"),
        F.count("*").alias("record_count"),
    )


def _with_mean(totals: DataFrame, halves_to_even: bool = False) -> DataFrame:
    mean = rounded_mean(F.col("volume_sum"), F.col("record_count"), halves_to_even)
    return totals.withColumn("avg_traffic", mean)


def _aggregate_by_label(
    facts: DataFrame,
    dim_df: DataFrame,
    dimension: Dimension,
    totals_by_id: DataFrame | None,
) -> DataFrame:
    """Aggregate facts by dimension label, pre-aggregating to one row per id to avoid join skew."""
    totals_by_id = (
        _totals(facts, F.col(dimension.id)) if totals_by_id is None else totals_by_id
    )
    joined_df = totals_by_id.join(dim_df, dimension.id)
    totals = joined_df.groupBy(*dimension.labels).agg(
        F.sum("volume_sum").alias("volume_sum"),
        F.min("min_traffic").alias("min_traffic"),
        F.max("max_traffic").alias("max_traffic"),
        F.sum("record_count").alias("record_count"),
    )
    return _with_mean(totals)
