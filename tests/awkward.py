"""A small edge-case dataset for tests. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from airshed.schema import (
    AIR_MEASURES,
    DATASET_MEASURES,
    KEY,
    MEASURES,
    RESPONSE_FIELDS,
    TABLE_SCHEMAS,
    WEATHER_MEASURES,
)

EDGE_CASE_NAMES = [
    "",
    " Padded ",
    "padded",
    'Quote "Old", Town',
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff21 wide",
    "\U0001f600 astral",
    "Two\nlines\r\nand\rmore",
    "Back\\slash\\",
    "NaN",
    "all",
    "L" * 300,
]


def at(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])), path
    )


def write_tables(
    data_dir: Path, rows_by_table: dict[str, list[dict]], n_files: int = 3
) -> str:
    """Write each table as a directory of Parquet files. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        for part in range(n_files):
            rows = rows_by_table.get(name, [])[part::n_files]
            write_table(data_dir / f"{name}.parquet" / f"{part}.parquet", name, rows)
    return str(data_dir)


def make_hourly_series(
    rng: random.Random, city: str, start: datetime, n_hours: int, latitude=31.5204
):
    """Generate hourly rows with gaps and missing values, deriving AQI from PM2.5 and ozone."""
    rows = []
    for hour in range(n_hours):
        row = {name: round(rng.uniform(0, 90), 1) for name in MEASURES}
        row["us_aqi"] = float(round(max(2 * row["pm2_5"], row["o3"])))
        row["precipitation"] = 0.0
        if rng.random() < 0.1:
            row[rng.choice(MEASURES)] = rng.choice([None, math.nan])
        if rng.random() < 0.95:
            rows.append(
                dict(zip(KEY, (start + timedelta(hours=hour), city, latitude, -0.1)))
                | row
            )
    return rows


def make_observations() -> list[dict]:
    rng = random.Random(7)
    before_dst_end = at(2021, 11, 5, 17)

    def copy_series(rows: list[dict], city: str, **overrides) -> list[dict]:
        """Copy a series to another city, swapping null and NaN values."""
        swapped = [
            {
                k: math.nan if v is None else None if v != v else v
                for k, v in row.items()
            }
            for row in rows
        ]
        return [row | {"city": city} | overrides for row in swapped]

    rows = [
        r
        for site in range(6)
        for r in make_hourly_series(rng, "Marovesh", before_dst_end, 130, 30.0 + site)
    ]
    rows += [row | {"us_aqi": rng.choice([None, 7.0])} for row in rng.sample(rows, 25)]
    rows += [rows[0]] * 30
    for index, name in enumerate(EDGE_CASE_NAMES):
        rows += make_hourly_series(
            rng, name, at(2021, 8 + index % 4, 7), 10 + 6 * index, 20.0 + index
        )
    rows += make_hourly_series(rng, "Before the epoch", at(1969, 12, 31, 9), 30)
    rows += make_hourly_series(rng, "Long silence", at(2020, 2, 27), 30)
    rows += make_hourly_series(rng, "Long silence", at(2021, 3, 13, 20), 30)
    rows += make_hourly_series(rng, "Single", at(2021, 11, 20), 3)[:1]
    rows += copy_series(
        make_hourly_series(rng, "", before_dst_end, 30), "No index", us_aqi=None
    )
    rows += copy_series(
        make_hourly_series(rng, "", at(2021, 11, 9), 60), "Flat index", us_aqi=57.0
    )

    original = make_hourly_series(rng, "Ildrava", before_dst_end, 60)
    original[3]["pm2_5"], original[4]["o3"], original[5]["humidity"] = None, 0.0, None
    duplicate = copy_series(original, "Ruskandel", latitude=33.0, temperature=1.5)
    duplicate[4]["o3"] = -0.0
    rows += original + duplicate + copy_series(original, "Aaa triplet", pressure=None)
    rows += copy_series(original[::-1], "Reversed") + copy_series(
        original[:-2], "Shorter"
    )
    base_series = make_hourly_series(rng, "", at(2021, 6, 1), 70)
    for i in range(7):
        rows += copy_series(base_series[3 * i : 3 * i + 40], f"Chain {(i * 3) % 7}")

    rows = [row | {"row_id": 3 * index - 500} for index, row in enumerate(rows)]
    rows[-1]["row_id"] = 2**62
    rng.shuffle(rows)
    return rows


def locations() -> list[dict]:
    names = [*EDGE_CASE_NAMES, "Marovesh", "Marovesh", "Never fetched"]
    return [
        {
            "location_id": 10 * index,
            "city": name,
            "latitude": 31.5204,
            "longitude": -0.1,
        }
        for index, name in enumerate(names)
    ]


def make_readings(feed: str) -> list[dict]:
    rng = random.Random(feed)
    starts = [at(2022, 12, 31), at(2023, 3, 14), at(2024, 12, 30), at(2025, 3, 14)]
    rows = [
        row
        for start in starts
        for row in make_hourly_series(rng, "Marovesh", start, 72)
    ]
    for name in [*EDGE_CASE_NAMES, f"Only {feed}", "Not in the archive"]:
        rows += make_hourly_series(rng, name, at(2023, 1, 1), 8)
    full_day_timestamps = [at(2023, 6, 1) + timedelta(hours=hour) for hour in range(48)]
    rows += [rows[1] | {"timestamp_utc": time} for time in full_day_timestamps]
    rows = [row | {"fetched_at": at(2025, 4, 2)} for row in rows]
    measure = DATASET_MEASURES[feed][-1]
    for day, value in [(1, 1.0), (3, None), (4, math.nan), (5, 2.5)]:
        rows += [
            r | {"fetched_at": at(2025, 4, day), measure: value}
            for r in rows[day:300:12]
        ]
        rows.append(rows[0] | {"fetched_at": at(2025, 4, day), measure: value})
    rows += rng.sample(rows, 40) + [rows[2]] * 15
    rng.shuffle(rows)
    return rows


def body(feed: str, times=("2023-01-01T00:00", "2023-01-01T01:00"), **overrides) -> str:
    values = {
        field: [
            None if (index + n) % 9 == 8 else index + n / 4 for n in range(len(times))
        ]
        for index, field in enumerate(RESPONSE_FIELDS[feed].values())
    }
    return json.dumps(
        {"latitude": 1, "hourly": {**values, "time": list(times), **overrides}}
    )


def make_response_body_cases(feed: str) -> list[tuple[str | None, str]]:
    """Return (response body, expected validation status) pairs."""
    valid = body(feed)
    field = list(RESPONSE_FIELDS[feed].values())[2]
    bad_times = [
        "2023-02-29T00:00",
        "2023-01-01T24:00",
        "2023-1-1T00:00",
        "2023-01-01",
        None,
        5,
    ]
    bad_times += [
        "2023-01-01T00:00:00",
        " 2023-01-01T00:00",
        "2023-01-01T00:00\n",
        ["x"],
    ]
    non_objects = [
        None,
        "",
        "null",
        "[]",
        "<html>",
        f"[{valid}]",
        valid[:-1],
        valid[:-9],
        valid + "x",
    ]
    non_objects += [valid + valid, valid + "}", valid.replace('"', "'")]
    non_objects += [
        valid + ',"elevation":12',
        'null,"answer":' + valid,
        f"{valid},{valid}",
        valid + "]",
    ]
    non_objects += [valid + ',"complete":true}']
    no_hourly = [
        '{"error":true}',
        '{"hourly":null}',
        '{"hourly":[{}]}',
        '{"hourly":""}',
    ]
    no_hourly += [valid.replace("hourly", "Hourly"), '{"outer":%s}' % valid]
    usable = [
        valid,
        " \n" + valid.replace(", ", " ,\n\t") + "\n",
        body(feed, times=[]),
        body(feed, european_aqi=["junk"], extra={"time": 1}),
        body(feed, times=["2023-03-12T02:00", "2024-02-29T23:00", "2023-03-12T02:00"]),
        body(feed, **{field: [None, None]}),
        body(feed, **{field: [1e-7, 123456789012345678901234567890]}),
        body(feed, **{field: [0.30000000000000004, -12]}),
    ]
    return [
        *[(text, "usable") for text in usable],
        *[(text, "no_hourly") for text in non_objects + no_hourly],
        ('{"hourly":{}}', "missing_array"),
        (valid.replace(field, field.upper()), "missing_array"),
        *[
            (body(feed, **{field: value}), "missing_array")
            for value in (None, 3, "[1,2]", {})
        ],
        (body(feed, **{field: ["short and bad"]}), "unequal_lengths"),
        (body(feed, time=[]), "unequal_lengths"),
        *[(body(feed, [time], **{field: ["x"]}), "bad_time") for time in bad_times],
        *[
            (body(feed, **{field: values}), "bad_value")
            for value in ("12", "NaN", "", True, [1], {})
            for values in ([1, value], [value, value])
        ],
    ]


def api_responses() -> list[dict]:
    responses = []
    for feed in RESPONSE_FIELDS:
        responses += [(130, feed, text) for text, _ in make_response_body_cases(feed)]
        responses += [
            (site["location_id"], feed, body(feed)) for site in locations()[:-1]
        ]
        responses += [(-1, feed, body(feed)), (0, feed.upper(), body(feed))]
    return [
        {
            "response_id": 2 * index,
            "location_id": location_id,
            "feed": feed,
            "start_date": date(2023, 1, 1),
            "end_date": date(2023, 1, 1),
            "fetched_at": at(2025, 4, 1 + index % 3),
            "http_status": [200, 200, 500, 200, None][index % 5],
            "body": text,
        }
        for index, (location_id, feed, text) in enumerate(responses)
    ]


def make_csv_line_cases(dataset: str) -> list[tuple[str, str]]:
    """Return (CSV line, expected validation status) pairs."""
    filler = ["57"] * (len(DATASET_MEASURES[dataset]) - 1)

    def make_line(
        time="2022-03-13 05:00:00+00:00",
        city="Marovesh",
        latitude="30.50",
        measure="1.5",
    ):
        return ",".join([time, city, latitude, "9", *filler, measure])

    bad_times = [
        "2022-02-30 05:00:00+00:00",
        "2022-03-13 24:00:00+00:00",
        "2022-03-13 05:00:00",
    ]
    bad_times += ["2022-03-13 05:00:00Z", "2022-03-13T05:00:00+00:00", "44633.21"]
    names = [
        '"A, ""B"""',
        " spaced ",
        '" "',
        "NaN",
        'in"side',
        "Back\\",
        '"%s"' % ('x""' * 3000),
    ]
    bad_measures = [
        "err",
        '"7,5"',
        "12.4.1",
        "<0.5",
        " 1",
        "1d",
        "0x1p3",
        "Infinity",
        "nan",
        "1e999",
        ".",
    ]
    return [
        (",".join(KEY + DATASET_MEASURES[dataset]), "skipped"),
        ("", "skipped"),
        (make_line(), "good"),
        (make_line(), "good"),
        (make_line(time='"2022-03-13 10:30:00+05:30"', latitude='"30.5"'), "good"),
        *[(make_line(city=name), "good") for name in names],
        *[
            (make_line(measure=value), "good")
            for value in ("", '""', "NaN", "-1e-3", "+.5", "5.")
        ],
        *[(make_line(city=name), "bad_quoting") for name in ('"open', '"a"b')],
        *[(text, "field_count") for text in (make_line() + ",", make_line()[:-4], " ")],
        *[
            (text, "empty_key")
            for text in (
                make_line(time=""),
                make_line(city='""'),
                make_line(latitude=""),
            )
        ],
        *[(make_line(time=time), "bad_time") for time in bad_times],
        *[(make_line(latitude=value), "bad_coordinate") for value in ("NaN", "north")],
        *[(make_line(measure=value), "bad_measure") for value in bad_measures],
    ]


def csv_lines() -> list[dict]:
    lines = []
    for dataset in DATASET_MEASURES:
        texts = [text for text, _ in make_csv_line_cases(dataset)]
        lines += [
            (f"{dataset} 1+1%.csv", dataset, text) for text in ["", *texts, texts[0]]
        ]
        lines += [(f"{dataset}_clean.csv", dataset, text) for text in texts[:4]]
        lines += [
            (f"{dataset}_header_only.csv", dataset, texts[0]),
            ("blank.csv", dataset, ""),
        ]
    other_lines = ['id,"a,b",id,', '1,"2",x,', "+3,NaN,4,", "too,short"]
    lines += [("other.csv", "Air", text) for text in other_lines]
    return [
        {"line_id": index, "file_name": name, "dataset": dataset, "line_text": text}
        for index, (name, dataset, text) in enumerate(lines)
    ]


def make_csv_files(dataset: str) -> dict[str, str]:
    """Return a dataset's CSV contents from `csv_lines`, keyed by file name."""
    files = {}
    for line in csv_lines():
        if line["dataset"] == dataset:
            files[line["file_name"]] = (
                files.get(line["file_name"], "") + line["line_text"] + "\n"
            )
    return files


def make_feeds() -> list[dict]:
    fields = {"air": [*AIR_MEASURES, None, "pm10"], "weather": list(WEATHER_MEASURES)}
    return [
        dict(
            feed=feed,
            url=f"https://{feed}.example/",
            time_zone="UTC",
            hourly_fields=names,
        )
        for feed, names in fields.items()
    ]


def tables() -> dict[str, list[dict]]:
    return {
        "feeds": make_feeds(),
        "locations": locations(),
        "api_responses": api_responses(),
        "csv_lines": csv_lines(),
        "air_readings": make_readings("air"),
        "weather_readings": make_readings("weather"),
        "observations": make_observations(),
    }
