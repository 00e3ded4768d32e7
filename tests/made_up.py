"""Small synthetic test tables with far more edge cases than real data.

They include a station with many rows at one timestamp, a hot key targeted by a third of all requests,
timestamps in the daylight saving gap, extreme numbers, and deliberately malformed text.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesflow.schemas import (
    FACT_VALUE_COLUMNS,
    MEASURES,
    READING_COLUMNS,
    TABLE_SCHEMAS,
)

NAN, INF = math.nan, math.inf
HOUR = timedelta(hours=1)

HOLIDAYS = {1: "None", 2: "Kite Day", 3: "Fête", 5: "Kite Day", 7: "Unused", 9: ""}
WEATHER = {
    1: ("Fair", "blue"),
    2: ("Rain", "wet, very"),
    3: ("Rain", 'so-called "mist"'),
    4: ("Murk", "blue"),
    6: ("Fair", "blue"),
}
# The last two labels sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_LABELS = [
    None,
    "",
    "none",
    "FAIR",
    "Fair ",
    "Kite day",
    "x" * 101,
    "\uff5e",
    "\U0001f327",
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet. Omitted tables are empty and missing values are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_hourly_readings(
    station_id: int, start: datetime, count: int, seed: int = 0
) -> list[dict]:
    """Generate valid hourly readings with daily seasonality, lower holiday traffic and some noise."""
    rng, readings = random.Random(seed), []
    for time in (start + step * HOUR for step in range(count)):
        holiday = "Kite Day" if time.day == 13 else "None"
        main, description = rng.choice(list(WEATHER.values()))
        base_volume = (13 - abs(time.hour - 13)) * (400 if holiday == "None" else 200)
        readings.append(
            {
                "station_id": station_id,
                "date_time": time,
                "holiday": holiday,
                "temp": round(rng.uniform(260, 300), 2),
                "rain_1h": rng.choice([0.0, 0.0, 1.25]),
                "snow_1h": 0.0,
                "clouds_all": rng.randrange(101),
                "weather_main": main,
                "weather_description": description,
                "traffic_volume": base_volume + rng.randrange(200),
            }
        )
    return readings


def assign_ids(
    rows: list[dict], id_column: str, first: int = 1, step: int = 1
) -> list[dict]:
    return [{**row, id_column: first + step * index} for index, row in enumerate(rows)]


def as_csv(readings: list[dict], columns=READING_COLUMNS, line_end: str = "\n") -> str:
    def format_field(value) -> str:
        if isinstance(value, datetime):
            return value.strftime("%d-%m-%Y %H:%M")
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text

    lines = [
        ",".join(format_field(reading.get(name)) for name in columns)
        for reading in readings
    ]
    return line_end.join([",".join(columns), *lines])


def as_document(reading: dict) -> dict:
    time = reading["date_time"]
    time_features = (
        time.year,
        time.month,
        time.day,
        time.hour,
        time.weekday(),
        time.weekday() > 4,
    )
    return {
        "station_id": reading["station_id"],
        "date_time": time,
        "holiday": reading["holiday"],
        "is_holiday": reading["holiday"] != "None",
        "temp_kelvin": reading["temp"],
        "temp_celsius": round(reading["temp"] - 273.15, 2),
        "rain_1h_mm": reading["rain_1h"],
        "snow_1h_mm": reading["snow_1h"],
        "clouds_pct": reading["clouds_all"],
        "traffic_volume": reading["traffic_volume"],
        "weather": {
            "main": reading["weather_main"],
            "description": reading["weather_description"],
        },
        "time_features": dict(
            zip(
                ("year", "month", "day", "hour", "day_of_week", "is_weekend"),
                time_features,
            )
        ),
    }


def as_documents(readings: list[dict]) -> list[dict]:
    return [
        {"doc_id": f"add{n:021x}", **as_document(row)} for n, row in enumerate(readings)
    ]


def as_body(reading: dict) -> dict:
    fields = as_document(reading) | {"date_time": reading["date_time"].isoformat()}
    return {name: value for name, value in fields.items() if name != "station_id"}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    facts = _make_facts(rng)
    documents = _make_documents(rng)
    return {
        "csv_files": _make_csv_files(rng),
        "observations": _make_observations(rng),
        "traffic_records": facts,
        "holidays": [
            {"holiday_id": key, "holiday_name": name} for key, name in HOLIDAYS.items()
        ],
        "weather_conditions": [
            {
                "weather_id": key,
                "weather_main": main,
                "weather_description": description,
            }
            for key, (main, description) in WEATHER.items()
        ],
        "staged_records": _with_duplicates(
            rng, assign_ids(_make_candidate_facts(rng, facts), "stage_id", -9)
        ),
        "record_requests": _make_record_requests(rng, facts),
        "traffic_docs": documents,
        "doc_payloads": _make_payloads(rng),
        "doc_requests": _make_doc_requests(rng, documents),
        "read_requests": _make_read_requests(rng, facts),
        "model_terms": _make_model_terms(),
    }


def _inject_edge_cases(
    rng: random.Random, rows: list[dict], fraction: float, **edge_cases: list
) -> list[dict]:
    """For each given column, replace about `fraction` of the values with one of its edge cases."""
    return [
        {
            **row,
            **{
                name: rng.choice(values)
                for name, values in edge_cases.items()
                if rng.random() < fraction
            },
        }
        for row in rows
    ]


def _shuffle_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rng.sample(rows, len(rows))


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return _shuffle_rows(
        rng, rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30
    )


def _make_readings(rng: random.Random) -> list[dict]:
    def make_series(
        station_id: int, start: datetime, count: int, **overrides
    ) -> list[dict]:
        return [
            row | overrides
            for row in make_hourly_readings(station_id, start, count, rng.random())
        ]

    regular = make_series(1, datetime(2012, 9, 20), 500)
    same_timestamp = make_series(
        1, datetime(2012, 9, 20), 700, date_time=datetime(2012, 10, 2, 23, 59, 59)
    )
    across_dst = [
        row for row in make_series(2, datetime(2013, 2, 1), 1000) if rng.random() > 0.03
    ]
    constant = make_series(3, datetime(2012, 11, 3), 60, traffic_volume=777)
    outliers = _inject_edge_cases(
        rng,
        make_series(-4, datetime(1969, 12, 31), 40),
        0.3,
        traffic_volume=[-1, -5, 10**6],
    )
    irregular = [
        row | {"date_time": row["date_time"] + HOUR * rng.random()} for row in outliers
    ]
    single_reading = make_series(5, datetime(2012, 10, 2), 1)
    return _shuffle_rows(
        rng,
        regular + same_timestamp + across_dst + constant + irregular + single_reading,
    )


def _make_observations(rng: random.Random) -> list[dict]:
    labels = dict.fromkeys(
        ("holiday", "weather_main", "weather_description"), EDGE_CASE_LABELS
    )
    numbers = dict.fromkeys(("temp", "rain_1h", "snow_1h"), EDGE_CASE_NUMBERS)
    rows = _inject_edge_cases(
        rng,
        _make_readings(rng),
        0.02,
        date_time=[None],
        clouds_all=[None],
        **labels,
        **numbers,
    )
    rows = _inject_edge_cases(rng, rows, 0.002, traffic_volume=[None])
    return assign_ids(rows + [{"station_id": 6}] * 3, "obs_id", first=-5)


def _make_facts(rng: random.Random) -> list[dict]:
    facts = [
        row | {"holiday_id": 1, "weather_id": rng.choice(list(WEATHER))}
        for row in _make_readings(rng)
    ]
    facts = _inject_edge_cases(
        rng, facts, 0.04, holiday_id=[2, 3, 5, 9, 404], weather_id=[404]
    )
    facts = _inject_edge_cases(
        rng, facts, 0.01, temp=[NAN, INF], rain_1h=[NAN, -INF, 1e-300]
    )
    return assign_ids(
        [{name: row[name] for name in FACT_VALUE_COLUMNS} for row in facts],
        "record_id",
        -6,
        3,
    )


def _make_request_keys(
    rng: random.Random, existing_keys: list, unknown_keys: list, count: int
) -> list:
    """Generate skewed request keys: about a third hit one existing key, and some match no record."""
    sampled = rng.sample(existing_keys, 60)
    return [
        rng.choice(
            [sampled[0], rng.choice(sampled), rng.choice(sampled + unknown_keys)]
        )
        for _ in range(count)
    ]


def _make_candidate_facts(rng: random.Random, facts: list[dict]) -> list[dict]:
    ids = _make_request_keys(
        rng, [fact["record_id"] for fact in facts], [None, *range(6855, 6935, 2)], 400
    )
    rows = [rng.choice(facts) | {"record_id": key} for key in ids] + rng.sample(
        facts, 20
    )
    nulls = dict.fromkeys(
        ("station_id", "date_time", "holiday_id", "traffic_volume"), [None]
    )
    numbers = dict.fromkeys(("temp", "rain_1h", "snow_1h"), EDGE_CASE_NUMBERS)
    return _inject_edge_cases(
        rng, rows, 0.05, clouds_all=[-129, -128, 127, 128, None], **nulls, **numbers
    )


def _make_record_requests(rng: random.Random, facts: list[dict]) -> list[dict]:
    verbs = ["POST"] * 8 + ["GET"] * 12 + ["PUT"] * 18 + ["put", "PATCH"]
    requests = [
        row | {"verb": rng.choice(verbs)} for row in _make_candidate_facts(rng, facts)
    ]
    requests[250:] = _inject_edge_cases(rng, requests[250:], 0.15, verb=["DELETE"])
    partial_updates = _inject_edge_cases(
        rng, requests, 0.7, **dict.fromkeys(FACT_VALUE_COLUMNS, [None])
    )
    requests = [
        update if request["verb"] == "PUT" else request
        for request, update in zip(requests, partial_updates)
    ]
    return _with_duplicates(rng, assign_ids(requests, "request_id", first=-40, step=2))


def _make_documents(rng: random.Random) -> list[dict]:
    return _inject_edge_cases(
        rng,
        as_documents(_make_readings(rng)),
        0.1,
        holiday=EDGE_CASE_LABELS,
        is_holiday=[None, True],
        temp_kelvin=[NAN, 0.0],
        temp_celsius=EDGE_CASE_NUMBERS,
        rain_1h_mm=[None, NAN],
        clouds_pct=[None],
        weather=[
            {"main": None, "description": "blue"},
            {"main": "Fair"},
            {"main": "", "description": ""},
        ],
        time_features=[None, {"hour": 24}, {"year": 1999, "is_weekend": True}],
    )


def _make_doc_requests(rng: random.Random, documents: list[dict]) -> list[dict]:
    ids = [document["doc_id"] for document in documents]
    unknown_ids = [
        None,
        "",
        "f" * 24,
        "g" * 24,
        ids[0] + "\n",
        " " + ids[0][1:],
        ids[0][:23],
    ] * 3
    requests = [
        {"verb": rng.choice(["GET", "PUT", "PUT", "PUT", "POST"]), "doc_id": key}
        for key in _make_request_keys(rng, ids, unknown_ids, 400)
    ]
    requests[250:] = _inject_edge_cases(rng, requests[250:], 0.15, verb=["DELETE"])
    requests[::7] = [
        request | {"doc_id": request["doc_id"] and request["doc_id"].upper()}
        for request in requests[::7]
    ]
    requests = _inject_edge_cases(
        rng,
        requests,
        0.15,
        **dict.fromkeys(
            ("temp_kelvin", "temp_celsius", "rain_1h_mm", "snow_1h_mm"), [0.0, NAN]
        ),
        **dict.fromkeys(("clouds_pct", "traffic_volume"), [0, 1]),
        weather=[
            {"main": "Fair", "description": "blue"},
            {"main": "", "description": ""},
            {},
        ],
        holiday=["", "None"],
        is_holiday=[False, True],
    )
    return _with_duplicates(rng, assign_ids(requests, "request_id", first=-40))


def _make_read_requests(rng: random.Random, facts: list[dict]) -> list[dict]:
    requests = [
        {
            "kind": rng.choice(["range"] * 5 + ["page"] * 5 + ["Range"]),
            "station_id": fact["station_id"],
            "start_time": fact["date_time"],
            "end_time": fact["date_time"]
            + HOUR * rng.choice([-1, 0, 0.5, 30, 499, 500, 9000]),
            "page_limit": rng.choice([None, 0, 1, 7, 200, 201]),
            "page_offset": rng.choice([None, -1, 0, 55, 1190, 2**31 - 1]),
        }
        for fact in rng.sample(facts, 120)
    ]
    with_edge_cases = _inject_edge_cases(
        rng, requests, 0.08, start_time=[None], end_time=[None], station_id=[5, 99]
    )
    return assign_ids(with_edge_cases, "request_id")


def _make_csv_files(rng: random.Random) -> list[dict]:
    raw_numbers = [
        None,
        "n/a",
        "NaN",
        "inf",
        " 12 ",
        "+7",
        "1e2",
        "1e999",
        ".5",
        "5.",
        "0x1",
        "1d",
        "1,5",
    ]
    raw_times = [
        None,
        "1-2-2013 3:04",
        "31-02-2013 00:00",
        "1-1-2013 24:00",
        "2013-01-01T00:00:00",
    ]
    readings = _inject_edge_cases(
        rng,
        _make_readings(rng),
        0.01,
        date_time=raw_times,
        **dict.fromkeys(MEASURES, [*raw_numbers, 128, -128, 2**31]),
        **dict.fromkeys(
            ("holiday", "weather_main", "weather_description"), EDGE_CASE_LABELS
        ),
    )
    layouts = [
        READING_COLUMNS,
        READING_COLUMNS[::-1],
        (*READING_COLUMNS, "lanes", "holiday"),
        tuple(name for name in READING_COLUMNS if name not in ("snow_1h", "holiday")),
    ]
    files = []
    for station_id in sorted({reading["station_id"] for reading in readings}):
        station_readings = [
            reading for reading in readings if reading["station_id"] == station_id
        ]
        for start in range(0, len(station_readings), 300):
            text = as_csv(
                station_readings[start : start + 300],
                rng.choice(layouts),
                rng.choice(["\n", "\r\n"]),
            )
            prefix = rng.choice(["", "\ufeff", "\n\r\n"])
            suffix = rng.choice(
                ["", "\n\n", '\n1,"open', "\n \n,", "\n" + text.splitlines()[0]]
            )
            files.append({"station_id": station_id, "content": prefix + text + suffix})
    extra_contents = [
        None,
        "",
        "\n",
        "\ufeff",
        as_csv([]),
        as_csv(readings[:3], READING_COLUMNS[3:]),
    ]
    files += [
        files[0],
        *({"station_id": 8, "content": content} for content in extra_contents),
    ]
    return assign_ids(files, "file_id")


def _make_payloads(rng: random.Random) -> list[dict]:
    values = [
        None,
        "",
        "mild",
        "12",
        "1.5",
        "1e2",
        5,
        5.0,
        0.5,
        1e22,
        2**31,
        True,
        [],
        {},
    ]
    raw_times = [
        "2013-03-10T02:30:00Z",
        "2013-02-30T00:00:00",
        "1-2-2013 3:04",
        "2013-01-01T00:00:60",
    ]
    payloads = []
    for reading in rng.sample(_make_readings(rng), 700):
        body = as_body(reading)
        parent = rng.choice([body, body, body["weather"], body["time_features"]])
        name = rng.choice(list(parent))
        mutation_draw = rng.random()
        if mutation_draw < 0.4:
            parent[name] = rng.choice(values)
        elif mutation_draw < 0.6:
            parent[name.title()] = parent.pop(name)
        elif mutation_draw < 0.7:
            body["date_time"] = rng.choice(raw_times)
        if rng.random() < 0.3:
            body |= {
                flat_field: rng.choice(values)
                for flat_field in ("temp", "clouds_all", "weather_main")
            }
        payloads.append({"station_id": reading["station_id"], "body": json.dumps(body)})
    text = payloads[0]["body"]
    extra_bodies = [
        None,
        "",
        "null",
        "{}",
        text[:-1],
        f"[{text}]",
        text * 2,
        text + "]",
        f" {text}\n",
    ]
    return assign_ids(
        payloads + [{"station_id": 8, "body": body} for body in extra_bodies],
        "payload_id",
        -3,
    )


def _make_model_terms() -> list[dict]:
    models = {
        "echo": [("lag_1", 0.9), ("intercept", 100.0)],
        "blend": [
            *(
                ("temp", 0.5),
                ("rain_1h", -3.0),
                ("clouds_all", -0.25),
                ("is_holiday", -90.0),
            ),
            *(
                ("lag_24", 0.3),
                ("lag_168", 0.2),
                ("lag_720", 0.1),
                ("ma_24", 0.2),
                ("ma_168", 0.1),
            ),
            *(("holiday_", 11.0), ("holiday_None", 40.0), ("weather_main_Clear", 7.0)),
            *(
                ('weather_description_so-called "mist"', -20.0),
                ("wind", 5.0),
                ("lag_24", 0.05),
            ),
        ],
        "it's `empty`": [("Temp", 1.0)],
    }
    terms = [
        {"model_name": model, "feature_name": name, "weight": weight}
        for model, coefficients in models.items()
        for name, weight in coefficients
    ]
    return assign_ids(terms, "term_id", first=50, step=-1)
