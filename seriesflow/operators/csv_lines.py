"""Parse delivered CSV files into validated, typed rows.

Deliveries are either a table of (`file_id`, `station_id`, `content`) or loose files of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.columns import format_failed_checks, with_expensive_columns
from seriesflow.functions.csv_text import (
    DECIMAL,
    INTEGER,
    field_text,
    parse_decimal,
    parse_integer,
    split_fields,
)
from seriesflow.functions.times import parse_day_first
from seriesflow.operators.joins import join_dimension, repartition_if_needed
from seriesflow.operators.ordering import Series
from seriesflow.schemas import (
    DEFAULT_PRECIPITATION,
    FLOAT_MEASURES,
    LABEL_WIDTHS,
    NO_HOLIDAY,
    READING_COLUMNS,
    VOLUME,
)
from seriesflow.sources.loose_files import LooseFiles
from seriesflow.sources.scratch import materialize

CsvSource = DataFrame | LooseFiles

LINE_ID = ("file_id", "line_no")
LINES = Series.per_station(*LINE_ID)

BYTE_ORDER_MARK = "\ufeff"
# Null markers used by senders. Only raw file profiling treats these as missing.
MISSING_MARKERS = ("", "None", "NaN", "n/a")

_DEFAULTS = {"holiday": NO_HOLIDAY, **DEFAULT_PRECIPITATION}


def check_lines(deliveries: CsvSource) -> DataFrame:
    """Parse and validate each data line, returning its raw `line`, typed values and `reasons`.

    Columns are mapped using each file's header. `reasons` is empty for a valid line, `field_count`
    if the line doesn't split into the header's number of fields, and otherwise lists the invalid columns.

    A valid line has a valid day-first timestamp, finite decimal measures, an 8-bit cloud cover, a 32-bit volume
    and labels within `LABEL_WIDTHS`. Only rain, snow and holiday are optional; they default to no
    precipitation and no holiday.
    A loose file may contain several stations: if it has a `station_id` column, the values must be integers.
    """
    station_cols = ["station_id"] if isinstance(deliveries, LooseFiles) else []
    column_names = [*READING_COLUMNS, *station_cols]
    lines_df = with_expensive_columns(
        _extract_raw_columns(deliveries, column_names),
        {name: _parse_column(name) for name in READING_COLUMNS},
    )
    if station_cols:
        text = F.col("station_id_text")
        station_id = F.when(text.isNull(), F.col("station_id")).when(
            text.rlike(INTEGER), text.try_cast("bigint")
        )
        lines_df = lines_df.withColumn("station_id", station_id)
    invalid_columns = format_failed_checks(
        {name: F.isnull(name) for name in column_names}
    )
    reasons = (
        F.when(F.col("fits"), invalid_columns).otherwise("field_count").alias("reasons")
    )
    return lines_df.select(
        "file_id", "station_id", "line_no", "line", *READING_COLUMNS, reasons
    )


def count_missing_values(
    deliveries: CsvSource, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Count the lines in which each column is absent, missing (one of `markers`) or populated.

    All lines that match their header's field count are included, before validation or defaults apply.
    """
    counts = []
    for name in READING_COLUMNS:
        text = F.col(f"{name}_text")
        missing_count = F.count_if(text.isin(*markers))
        counts.append(
            F.struct(
                F.lit(name),
                F.count("*"),
                F.count_if(text.isNull()),
                missing_count,
                F.count(text) - missing_count,
            )
        )
    totals_df = (
        _extract_raw_columns(deliveries, READING_COLUMNS)
        .filter("fits")
        .agg(F.array(*counts).alias("counts"))
    )
    output_cols = (
        "column_name",
        "line_count",
        "absent_count",
        "missing_count",
        "filled_count",
    )
    return totals_df.select(F.inline("counts")).toDF(*output_cols)


def infer_types(deliveries: CsvSource) -> DataFrame:
    """Return the narrowest type and the filled and missing counts for each file and header position."""
    fields_df = _parse_data_lines(deliveries, {}).select(
        "file_id",
        F.posexplode(F.when(F.col("fits"), F.col("fields"))).alias("place", "field"),
    )
    value = F.col("value")
    type_rank = (
        F.when(value.rlike(INTEGER), 1).when(value.rlike(DECIMAL), 2).otherwise(3)
    )
    stats_df = (
        fields_df.withColumn("value", field_text(F.col("field")))
        .withColumn("width", F.when(~value.isin(*MISSING_MARKERS), type_rank))
        .groupBy("file_id", "place")
        .agg(
            F.max("width").alias("widest"),
            F.count("width").alias("filled_count"),
            F.count_if(F.isnull("width")).alias("missing_count"),
        )
    )
    headers_df = (
        _read_loose_file_headers(deliveries)
        if isinstance(deliveries, LooseFiles)
        else _with_headers(deliveries)
    )
    column_names_df = headers_df.select(
        "file_id", F.posexplode_outer("header").alias("place", "column_name")
    )
    profile_df = (
        column_names_df.dropna(subset="place")
        .join(stats_df, ["file_id", "place"], "left")
        .fillna(0)
    )
    return profile_df.select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.get(F.lit(["empty", "integer", "double", "string"]), "widest").alias(
            "inferred_type"
        ),
        "filled_count",
        "missing_count",
    )


def _parse_column(name: str) -> Column:
    """Parse a column's raw text, returning null if it is invalid, or missing with no default."""
    text = F.col(f"{name}_text")
    if name in LABEL_WIDTHS:
        value = F.when(F.length(text) <= LABEL_WIDTHS[name], text)
    elif name in FLOAT_MEASURES:
        value = parse_decimal(text)
    elif name == "date_time":
        value = parse_day_first(text)
    else:
        value = parse_integer(text, "int" if name == VOLUME else "tinyint")
    return F.when(text != "", value).otherwise(_DEFAULTS.get(name))


def _with_headers(deliveries: DataFrame) -> DataFrame:
    """Return each file's LF-normalized `text`, parsed header (first non-empty line) and header line number."""
    content = F.replace("content", F.lit("\r\n"), F.lit("\n"))
    start = F.col("content").startswith(BYTE_ORDER_MARK).cast("int") + 1
    trimmed_text = F.ltrim("text", F.lit("\n"))
    return (
        deliveries.select(
            "file_id", "station_id", F.substr(content, start).alias("text")
        )
        .withColumns(
            {
                "header_no": F.octet_length("text") - F.octet_length(trimmed_text) + 1,
                "header": F.nullif(F.substring_index(trimmed_text, "\n", 1), F.lit("")),
            }
        )
        .withColumn("header", F.transform(split_fields(F.col("header")), field_text))
    )


def _read_loose_file_headers(files: LooseFiles) -> DataFrame:
    """Return each loose file's parsed header (first non-empty line) and header line number."""
    header = F.transform(split_fields(F.col("line")), field_text).alias("header")
    return materialize(
        files.first_lines.select("file_id", F.col("line_no").alias("header_no"), header)
    )


def _extract_raw_columns(
    deliveries: CsvSource, column_names: Sequence[str]
) -> DataFrame:
    """Return the data lines with a `<name>_text` column per name, null if the header lacks that column."""
    position_cols = {
        f"{name}_at": F.array_position("header", name).cast("int")
        for name in column_names
    }
    text_cols = {
        f"{name}_text": field_text(F.expr(f"get(fields, {name}_at - 1)"))
        for name in column_names
    }
    return with_expensive_columns(
        _parse_data_lines(deliveries, position_cols), text_cols
    )


def _parse_data_lines(
    deliveries: CsvSource, header_exprs: dict[str, Column]
) -> DataFrame:
    """Split non-empty data lines into `fields`, setting `fits` if the field count matches the header.

    The lines are repartitioned if there are too few input splits to use all cores.
    """
    file_cols = {"width": F.array_size("header"), **header_exprs}
    if isinstance(deliveries, LooseFiles):
        headers_df = (
            _read_loose_file_headers(deliveries).withColumns(file_cols).drop("header")
        )
        lines_df = join_dimension(
            deliveries.lines, headers_df, ["file_id"], LINE_ID, "inner"
        ).filter("line_no > header_no")
    else:
        exploded_df = (
            _with_headers(deliveries)
            .withColumns(file_cols)
            .select("*", F.posexplode(F.split("text", "\n")).alias("index", "line"))
            .filter("index >= header_no AND line != ''")
            .selectExpr(
                "file_id", "station_id", "index + 1L AS line_no", "line", *file_cols
            )
        )
        lines_df = repartition_if_needed(exploded_df, LINE_ID, source=deliveries)
    fields_df = lines_df.withColumn("fields", split_fields(F.col("line")))
    return fields_df.withColumn("fits", F.array_size("fields") == F.col("width")).drop(
        "width"
    )
