"""Check the CSV and JSON parsing rules against Python's standard library parsers."""

import csv
import json
import math
import re
from datetime import datetime

import pytest

from seriesflow.operators import csv_lines, payloads
from seriesflow.schemas import CALENDAR_FIELDS, DEFAULT_WEATHER, DOCUMENT_FIELDS
from seriesflow.sources.tables import read_table
from tests import made_up
from tests.support import collect_rows, stored


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def try_parse(parser, value):
    try:
        return parser(value)
    except ValueError:
        return None


def decimal(text: str) -> float | None:
    return float(text) if math.isfinite(float(text)) else None


def integer(bits: int):
    return lambda text: (
        int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None
    )


def label(max_length: int):
    return lambda text: text if 0 < len(text) <= max_length else None


CSV_READERS = {
    "date_time": lambda text: datetime.strptime(text, "%d-%m-%Y %H:%M"),
    "holiday": lambda text: label(100)(text or "None"),
    "temp": decimal,
    "rain_1h": lambda text: decimal(text or "0"),
    "snow_1h": lambda text: decimal(text or "0"),
    "clouds_all": integer(8),
    "weather_main": label(50),
    "weather_description": label(100),
    "traffic_volume": integer(32),
}


def test_csv_lines(spark, data_dir):
    checked_df = csv_lines.check_lines(read_table(spark, data_dir, "csv_files"))
    unmatched_rows = {
        (row["file_id"], row["line_no"]): row for row in collect_rows(checked_df)
    }
    for file in stored(data_dir, "csv_files"):
        text = (file["content"] or "").removeprefix("\ufeff")
        lines = [
            (line_no, line)
            for line_no, line in enumerate(re.split("\r?\n", text), 1)
            if line
        ]
        for line_no, line in lines[1:]:
            row = unmatched_rows.pop((file["file_id"], line_no))
            header, fields = (
                next(csv.reader([raw_line])) for raw_line in (lines[0][1], line)
            )
            assert row["line"] == line
            if line.count('"') % 2 or len(fields) != len(header):
                assert row["reasons"] == "field_count"
                continue
            raw_values = {
                name: field.strip(" ")
                for name, field in reversed(list(zip(header, fields)))
            }
            values = {
                name: try_parse(parser, raw_values.get(name, ""))
                for name, parser in CSV_READERS.items()
            }
            assert values.items() <= row.items()
            assert row["reasons"] == ",".join(
                sorted(name for name in values if values[name] is None)
            )
    assert not unmatched_rows


def make_type_check(*allowed_types: type):
    return lambda value: type(value) in allowed_types


def is_int32(value) -> bool:
    return type(value) is int and -(2**31) <= value < 2**31


def is_iso_time(value) -> bool:
    has_iso_format = (
        type(value) is str and len(value.removesuffix("Z")) == 19 and value[10] == "T"
    )
    return has_iso_format and try_parse(datetime.fromisoformat, value) is not None


def is_weather(value) -> bool:
    return type(value) is dict and all(
        type(value.get(name)) is str for name in ("main", "description")
    )


def is_calendar(value) -> bool:
    rules = dict.fromkeys(CALENDAR_FIELDS, is_int32) | {
        "is_weekend": make_type_check(bool)
    }
    return type(value) is dict and all(
        rule(value[name]) for name, rule in rules.items() if name in value
    )


JSON_RULES = {
    "date_time": is_iso_time,
    "holiday": make_type_check(str),
    "is_holiday": make_type_check(bool),
    **dict.fromkeys(
        ("temp_kelvin", "temp_celsius", "rain_1h_mm", "snow_1h_mm"),
        make_type_check(int, float),
    ),
    **dict.fromkeys(("clouds_pct", "traffic_volume"), is_int32),
    "weather": is_weather,
    "time_features": is_calendar,
}


@pytest.fixture(params=["sample_dir", "awkward_dir", "repeated members"])
def posted(request, spark):
    """Return payloads in a new Spark session that the library has not used yet."""
    session = spark.newSession()
    if request.param != "repeated members":
        return read_table(
            session, request.getfixturevalue(request.param), "doc_payloads"
        )
    # Synthetic data: each fragment is placed before or after the fields of a valid document.
    fragments = [
        '"holiday":{"k":1,"k":2}',
        '"rain_1h_mm":[{"k":1,"k":2},3]',
        '"weather":{"main":"a","description":"b","x":1,"x":2}',
        '"weather":{"main":1,"main":"a","description":"b"}',
        '"holiday":{"z":{"k":1,"k":2},"traffic_volume":999}',
        '"holiday":{"k":tru}',
    ]
    valid_json = json.dumps(
        made_up.as_body(made_up.make_hourly_readings(1, datetime(2013, 1, 1), 1)[0])
    )[1:-1]
    bodies = [
        "{%s,%s}" % pair
        for fragment in fragments
        for pair in ((valid_json, fragment), (fragment, valid_json))
    ]
    rows = [(payload_id, 1, body) for payload_id, body in enumerate(bodies)]
    return session.createDataFrame(
        rows, "payload_id bigint, station_id bigint, body string"
    )


def test_json_validation(posted):
    for row in collect_rows(payloads.validate_payloads(posted)):
        body = try_parse(json.loads, row["body"] or "")
        if type(body) is not dict:
            assert row["reasons"] == "not_object"
            continue
        checked_fields = [
            name
            for name in sorted(JSON_RULES)
            if name in body or name in payloads.REQUIRED_MEMBERS
        ]
        assert row["reasons"] == ",".join(
            name for name in checked_fields if not JSON_RULES[name](body.get(name))
        )


def strictly(name: str, value):
    nested_rules = dict.fromkeys(CALENDAR_FIELDS, is_int32) | dict.fromkeys(
        ("main", "description"), make_type_check(str)
    )
    if not (JSON_RULES | nested_rules | {"is_weekend": make_type_check(bool)})[name](
        value
    ):
        return None
    return datetime.fromisoformat(value[:19]) if name == "date_time" else value


def leniently(name: str, value):
    if strictly(name, 0) is None:
        return strictly(name, value)
    if type(value) is str and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", value):
        value = float(value)
    return strictly(
        name, int(value) if type(value) is float and value.is_integer() else value
    )


def parse_fields(parser, body: dict) -> dict:
    def parse_field(name: str):
        value = body.get(name)
        if name not in payloads.NESTED_MEMBERS:
            return parser(name, value)
        nested_fields = payloads.NESTED_MEMBERS[name]
        return (
            {field: parser(field, value.get(field)) for field in nested_fields}
            if type(value) is dict
            else None
        )

    return {name: parse_field(name) for name in DOCUMENT_FIELDS}


def test_json_scan(posted):
    for row in collect_rows(payloads.parse_payloads(posted)):
        body = try_parse(json.loads, row["body"] or "")
        assert row["corrupt"] == (type(body) is not dict)
        assert (
            parse_fields(strictly, {} if row["corrupt"] else body).items()
            <= row.items()
        )


def test_json_intake(posted):
    for row in collect_rows(payloads.conform_payloads(posted)):
        body = try_parse(json.loads, row["body"] or "")
        if type(body) is not dict:
            assert row["reasons"] == "not_object"
            continue
        fields = parse_fields(leniently, payloads.INTAKE_DEFAULTS | body)
        invalid_fields = [
            name
            for name, v in fields.items()
            if v is None or type(v) is dict and None in v.values()
        ]
        assert fields.items() <= row.items() and row["reasons"] == ",".join(
            sorted(invalid_fields)
        )


def test_json_flattening(posted):
    flattened_by_id = {
        row.pop("payload_id"): row
        for row in collect_rows(payloads.flatten(posted).drop("station_id"))
    }
    for payload in collect_rows(posted):
        body = try_parse(json.loads, payload["body"] or "")
        if type(body) is not dict:
            continue
        weather = body["weather"] if type(body.get("weather")) is dict else {}
        assert flattened_by_id.pop(payload["payload_id"]) == {
            "date_time_text": strictly("holiday", body.get("date_time")),
            "holiday": strictly("holiday", body.get("holiday")) or "None",
            **{
                name: strictly("temp_kelvin", body.get(json_field, body.get(name, 0)))
                for name, json_field in payloads.MEASURE_MEMBERS.items()
            },
            **{
                name: strictly(
                    "main",
                    weather.get(name.removeprefix("weather_"), body.get(name, default)),
                )
                for name, default in DEFAULT_WEATHER.items()
            },
        }
    assert not flattened_by_id
