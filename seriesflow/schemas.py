"""Table schemas, column groups and value constraints for traffic readings.

A reading is a flat row (`observations`), a fact row with two dimensions (`traffic_records`) or a
nested document (`traffic_docs`). All timestamps are timezone-naive wall-clock times.
"""

_FACT_SCHEMA = """record_id bigint, station_id bigint, date_time timestamp_ntz, holiday_id bigint,
    weather_id bigint, temp double, rain_1h double, snow_1h double, clouds_all int,
    traffic_volume int"""
_WEATHER_STRUCT = "struct<main string, description string>"
_CALENDAR_STRUCT = "struct<year int, month int, day int, hour int, day_of_week int, is_weekend boolean>"

TABLE_SCHEMAS = {
    "csv_files": "file_id bigint, station_id bigint, content string",
    "observations": """obs_id bigint, station_id bigint, date_time timestamp_ntz, holiday string,
        temp double, rain_1h double, snow_1h double, clouds_all int, weather_main string,
        weather_description string, traffic_volume int""",
    "traffic_records": _FACT_SCHEMA,
    "holidays": "holiday_id bigint, holiday_name string",
    "weather_conditions": "weather_id bigint, weather_main string, weather_description string",
    "staged_records": f"stage_id bigint, {_FACT_SCHEMA}",
    "record_requests": f"request_id bigint, verb string, {_FACT_SCHEMA}",
    "traffic_docs": f"""doc_id string, station_id bigint, date_time timestamp_ntz, holiday string,
        is_holiday boolean, temp_kelvin double, temp_celsius double, rain_1h_mm double,
        snow_1h_mm double, clouds_pct int, traffic_volume int, weather {_WEATHER_STRUCT},
        time_features {_CALENDAR_STRUCT}""",
    "doc_payloads": "payload_id bigint, station_id bigint, body string",
    "doc_requests": f"""request_id bigint, verb string, doc_id string, temp_kelvin double,
        temp_celsius double, rain_1h_mm double, snow_1h_mm double, clouds_pct int,
        traffic_volume int, weather {_WEATHER_STRUCT}, holiday string, is_holiday boolean""",
    "read_requests": """request_id bigint, kind string, station_id bigint,
        start_time timestamp_ntz, end_time timestamp_ntz, page_limit int, page_offset int""",
    "model_terms": "term_id bigint, model_name string, feature_name string, weight double",
}

VOLUME = "traffic_volume"
FLOAT_MEASURES = ("temp", "rain_1h", "snow_1h")
WEATHER_MEASURES = (*FLOAT_MEASURES, "clouds_all")
MEASURES = (*WEATHER_MEASURES, VOLUME)
WEATHER_LABELS = ("weather_main", "weather_description")
LABELS = ("holiday", *WEATHER_LABELS)

READING_COLUMNS = ("date_time", "holiday", *WEATHER_MEASURES, *WEATHER_LABELS, VOLUME)
FACT_VALUE_COLUMNS = ("station_id", "date_time", "holiday_id", "weather_id", *MEASURES)
FACT_COLUMNS = ("record_id", *FACT_VALUE_COLUMNS)
CALENDAR_FIELDS = ("year", "month", "day", "hour", "day_of_week", "is_weekend")
DOCUMENT_FIELDS = (
    "date_time",
    "holiday",
    "is_holiday",
    "temp_kelvin",
    "temp_celsius",
    "rain_1h_mm",
    "snow_1h_mm",
    "clouds_pct",
    VOLUME,
    "weather",
    "time_features",
)
DOCUMENT_COLUMNS = ("doc_id", "station_id", *DOCUMENT_FIELDS)

# Sentinel holiday name for non-holidays.
NO_HOLIDAY = "None"

# Defaults for values that a reading omits.
DEFAULT_PRECIPITATION = {"rain_1h": 0.0, "snow_1h": 0.0}
DEFAULT_WEATHER = {"weather_main": "Clear", "weather_description": "sky is clear"}

# Column limits of the relational store: label lengths in characters, cloud cover as a signed byte.
LABEL_WIDTHS = {"holiday": 100, "weather_main": 50, "weather_description": 100}
CLOUD_RANGE = (-128, 127)
