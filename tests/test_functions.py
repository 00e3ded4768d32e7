"""Tests for column expressions on hand-picked values. The malformed text is synthetic test data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seriesflow.functions import csv_text, json_text, labels, numbers, times

pytestmark = pytest.mark.usefixtures("as_if_huge")

DST_GAP_TIME = datetime(2013, 3, 10, 2, 30)


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on a string column against an {input: expected} dict."""

    def assert_maps(expression, cases: dict) -> None:
        input_df = spark.createDataFrame([(text,) for text in cases], "text string")
        assert (
            dict(input_df.select("text", expression(F.col("text"))).collect()) == cases
        )

    return assert_maps


def test_parses_day_first_timestamps(check):
    invalid = [
        "31-04-2013 00:00",
        "1-1-2013 24:00",
        "1-1-13 0:00",
        "1-1-0000 0:00",
        "",
        None,
    ]
    check(
        times.parse_day_first,
        {
            "02-10-2012 09:00": datetime(2012, 10, 2, 9),
            "2-1-2012 9:5": datetime(2012, 1, 2, 9, 5),
            "10-03-2013 02:30": DST_GAP_TIME,
            **dict.fromkeys([*invalid, "1-1-2013 0:00\n", "1-1-2013 0:00:00"]),
        },
    )


def test_parses_iso_timestamps(check):
    invalid = [
        "2013-02-29T00:00:00",
        "2013-01-01 00:00:00",
        "2013-01-01T00:00:00+01:00",
    ]
    check(
        times.parse_iso,
        {"2013-03-10T02:30:00Z": DST_GAP_TIME, **dict.fromkeys(invalid)},
    )


def test_format_time_preserves_wall_clock_time(check):
    check(
        lambda text: times.format_time(text.cast("timestamp_ntz")),
        {
            "2013-03-10 02:30": "2013-03-10T02:30:00",
            "1969-12-31 0:0:1.5": "1969-12-31T00:00:01.500000",
        },
    )


@pytest.mark.parametrize(
    ("to_even", "means"),
    [
        (False, {"5": 3, "7": 4, "-5": -3, "0": 0, "4": 2, str(2**60 + 1): 2**59 + 1}),
        (True, {"5": 2, "7": 4, "-5": -2, "-7": -4, "1": 0, str(2**60 + 1): 2**59}),
    ],
)
def test_rounded_mean_of_two_values_is_exact(check, to_even, means):
    check(
        lambda total: numbers.rounded_mean(total.cast("bigint"), F.lit(2), to_even),
        means,
    )


def test_converts_kelvin_to_celsius(check):
    check(
        lambda text: numbers.kelvin_to_celsius(text.cast("double")),
        {"280.28": 7.13, "0": -273.15},
    )


def test_holiday_flag_is_false_only_for_null_or_exact_none_label(check):
    check(labels.holiday_flag, {None: False, "None": False, "none": True, "": True})


def test_validates_and_normalizes_document_ids(check):
    malformed = ["a" * 23, "a" * 25, "a" * 24 + "\n", "g" * 24, None]
    check(labels.canonical_doc_id, {"aB" * 12: "ab" * 12, **dict.fromkeys(malformed)})


def test_parses_csv_fields(check):
    check(
        lambda line: F.transform(csv_text.split_fields(line), csv_text.field_text),
        {
            ", a ,": ["", "a", ""],
            ',"a,b", " c ""d"" " ,""': ["", "a,b", 'c "d"', ""],
            'so-called "pea",x': ['so-called "pea"', "x"],
            'a,"open': None,
            '"open"",b': None,
            '6" snow,12" drift': ['6" snow', '12" drift'],
            '6" snow,"a,b"': ['6" snow', "a,b"],
            '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        },
    )


def test_parses_csv_numbers(check):
    invalid_decimals = [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1_0",
        "٣",
        ".",
        "\t1",
    ]
    check(
        csv_text.parse_decimal,
        {"-1.5E2": -150.0, ".5": 0.5, **dict.fromkeys(invalid_decimals)},
    )
    check(
        csv_text.parse_integer,
        {"+007": 7, "2147483648": None, "5.0": None, "1e2": None},
    )


def make_field_reader(convert):
    return lambda text: convert(json_text.parse_object(text, ["a"])["a"])


def test_parse_object_requires_single_valid_json_object(spark, check):
    json_text.allow_duplicate_json_keys(spark)
    invalid = [
        '{"a":1}x',
        '{"a":1}]',
        '{"a":1},{}',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1,}',
        '{"a":1,"b":NaN}',
    ]
    cases = {' {"a":1} ': 1, '{"a":1,"a":2}': 2, '{"\\u0061":3}': 3, '{"A":1}': None}
    check(make_field_reader(json_text.as_integer), cases | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("read", "values"),
    [
        (
            json_text.as_integer,
            {"5": 5, "5.0": None, "5e0": None, '"5"': None, "2147483648": None},
        ),
        (
            json_text.coerce_integer,
            {"5.0": 5, "5e1": 50, '"5.0"': 5, "5.5": None, "true": None},
        ),
        (
            json_text.as_number,
            {"5": 5.0, "0.1": 0.1, "1e30": 1e30, '"5"': None, "null": None},
        ),
        (
            json_text.coerce_number,
            {'"-1.5"': -1.5, '"1e2"': None, '" 1"': None, '"NaN"': None},
        ),
        (json_text.as_string, {'"\\u00e9"': "é", '""': "", "5": None, "{}": None}),
        (json_text.as_boolean, {"false": False, "0": None, '"true"': None}),
    ],
)
def test_validates_and_coerces_json_field_types(check, read, values):
    check(
        make_field_reader(read),
        {f'{{"a":{text}}}': value for text, value in values.items()},
    )
