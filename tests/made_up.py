"""Synthetic station network for tests, including deliberately malformed messages and responses.

Covers edge cases that are rare in real data: a skewed station with a third of all rows, boundary
timestamps, minimum and maximum integers, stations at a pole and on the date line, and a topic
whose offsets overlap the archive's.
"""

import json
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kickstand.sources.schemas import FEEDS, MESSAGE_SCHEMA

# 2023-10-30 00:00 UTC. The date range spans a month boundary and New York's DST transition.
START_EPOCH_SECONDS = 1_698_624_000
NUM_DAYS = 8
HUB_STATION_ID = "hub"
STATION_IDS = [
    HUB_STATION_ID,
    "",
    " a",
    "a",
    "A",
    "007",
    "3100000000000000001",
    "～",
    "\U0001f6b2",
    "far",
]

SCHEMAS = {
    f"{name}_{source_type}": to_arrow_schema(schema)
    for name, feed in zip(("status", "info", "weather"), FEEDS)
    for source_type, schema in dict(
        archive=feed.archive, topic=MESSAGE_SCHEMA, responses=feed.response
    ).items()
}

_COORDINATES = [
    (44.0, -33.0),
    (44.0, -33.0),
    (44.004, -33.0),
    (44.008, -33.0005),
    (-0.001, 179.999),
    (-0.001, -179.999),
    (90.0, 0.0),
    (89.998, 120.0),
    (0.0, 0.0),
    (442.5, None),
]
_BLANK_PAYLOADS = [None, b"", b" \n"]
_INVALID_PAYLOADS = [
    *_BLANK_PAYLOADS,
    b"[1, 2]",
    b"null",
    b"<html>",
    b'{"station_id": "a"',
    b"{}",
    b'{"a": 1} x',
]
_INVALID_TIMESTAMPS = [
    "",
    "2023-11-31T10:15",
    "2023-11-01T24:00",
    "2023-11-01T10:15:00",
    "2023-11-01T10:15\n",
]
_TEXT_FIELDS = ("station_id", "name", "location_name", "timestamp")
_WRONG_TYPE_VALUES = ["12", 7.5, True, [1], {"a": 1}, 2**70, 1e60]


def at(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def message(offset: int, received_seconds: float, **record) -> dict:
    return {
        "msg_offset": offset,
        "received_at": at(received_seconds),
        "value": json.dumps(record).encode(),
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {}
    feeds = (
        ("status", _generate_status_record, 1500),
        ("info", _generate_info_record, 120),
        ("weather", _generate_weather_record, 300),
    )
    for name, generate_record, count in feeds:
        archive = [
            {
                "msg_offset": 3 * index,
                "received_at": at(now),
                **generate_record(rng, now),
            }
            for index, now in enumerate(_generate_arrival_times(rng, count))
        ]
        archive += rng.sample(archive, count // 10)
        rng.shuffle(archive)
        tables[f"{name}_archive"] = archive
        tables[f"{name}_topic"] = [
            {
                **message(
                    3 * count - 60 + 2 * index,
                    now,
                    **_corrupt_record(rng, generate_record(rng, now)),
                ),
                **(
                    {"value": rng.choice(_INVALID_PAYLOADS)}
                    if rng.random() < 0.06
                    else {}
                ),
            }
            for index, now in enumerate(_generate_arrival_times(rng, count))
        ]
        tables[f"{name}_responses"] = [
            _generate_response(
                rng,
                5 * index,
                now,
                (
                    _generate_weather_body
                    if name == "weather"
                    else _make_list_body_generator(generate_record)
                ),
            )
            for index, now in enumerate(_generate_arrival_times(rng, 80))
        ]
    _add_rebalancing_trip(tables)
    return tables


def _add_rebalancing_trip(tables):
    """Add a transfer of 12 bikes between two stations that leaves both imbalanced."""
    reports = [
        ("from", 0, 14, 6),
        ("to", 0, 5, 15),
        ("from", 600, 2, 18),
        ("to", 600, 17, 3),
    ]
    end_time = START_EPOCH_SECONDS + NUM_DAYS * 86_400
    for index, (station_id, seconds, bikes, docks) in enumerate(reports):
        row = {
            "msg_offset": 3 * index + 1,
            "received_at": at(end_time),
            "station_id": station_id,
        }
        counts = {
            "num_bikes_available": bikes,
            "num_docks_available": docks,
            "is_renting": 1,
        }
        tables["status_archive"].append(
            {**row, **counts, "last_reported": end_time - 600 + seconds}
        )
        tables["info_archive"].append(
            {**row, "lat": 45.001, "lon": -33.001, "capacity": 20}
        )


def _generate_arrival_times(rng, count):
    timestamps = (
        START_EPOCH_SECONDS + 600 * rng.randrange(NUM_DAYS * 144) for _ in range(count)
    )
    return sorted(
        timestamp + rng.choice([0, 0, 0.5, -0.001, 17.25]) for timestamp in timestamps
    )


def _maybe_inject_edge_case(rng, default, *edge_cases):
    return rng.choice([None, *edge_cases]) if rng.random() < 0.08 else default


def _generate_status_record(rng, now):
    station_id = (
        HUB_STATION_ID
        if rng.random() < 1 / 3
        else _maybe_inject_edge_case(rng, rng.choice(STATION_IDS), "unlisted")
    )
    event_time = int(now) // 600 * 600 - rng.choice(
        [0, 0, 0, 0, 1, -1, 600, 7200, 86400, -7200]
    )
    return {
        "station_id": station_id,
        "last_reported": _maybe_inject_edge_case(
            rng, event_time, 0, -5, START_EPOCH_SECONDS, 253_402_300_800, 2**63 - 1
        ),
        "num_bikes_available": _maybe_inject_edge_case(
            rng, rng.choice([0, 0, 1, 3, 3]), -1, 999, 2**31 - 1
        ),
        "num_docks_available": _maybe_inject_edge_case(
            rng, rng.choice([0, 1, 5, 5]), -1, -(2**31) + 2**30
        ),
        "num_ebikes_available": _maybe_inject_edge_case(rng, rng.randrange(2)),
        "num_bikes_disabled": _maybe_inject_edge_case(rng, rng.randrange(2)),
        "num_docks_disabled": _maybe_inject_edge_case(rng, 0, 2**31 - 1),
        "is_renting": _maybe_inject_edge_case(rng, 1, 0, 0),
        "is_installed": _maybe_inject_edge_case(rng, 1, 0),
        "is_returning": _maybe_inject_edge_case(rng, 1, 0),
        "eightd_has_available_keys": _maybe_inject_edge_case(rng, rng.random() < 0.5),
    }


def _generate_info_record(rng, now):
    index = 0 if rng.random() < 1 / 3 else rng.randrange(len(STATION_IDS))
    lat, lon = _COORDINATES[index]
    return {
        "station_id": _maybe_inject_edge_case(rng, STATION_IDS[index], "silent"),
        "name": _maybe_inject_edge_case(
            rng, f"Stop {index}", "", "NULL", ' "x", \\ y\r\n\tz ', "駅前"
        ),
        "lat": lat,
        "lon": lon,
        "capacity": _maybe_inject_edge_case(rng, rng.choice([8, 8, 8, 6]), 0),
    }


def format_iso_minute(seconds):
    return at(seconds).strftime("%Y-%m-%dT%H:%M")


def _generate_weather_record(rng, now):
    observed_at = now - rng.choice([0, 0, 420, 3600])
    day = int(observed_at - START_EPOCH_SECONDS) // 86400
    return {
        "location_name": _maybe_inject_edge_case(rng, "Town"),
        "timestamp": (
            None
            if day == 2
            else _maybe_inject_edge_case(
                rng, format_iso_minute(observed_at), *_INVALID_TIMESTAMPS
            )
        ),
        "longitude": -33.0,
        "latitude": 44.0,
        "cloudiness": (
            None if day == 4 else _maybe_inject_edge_case(rng, rng.choice([0, 50, 100]))
        ),
        "precipitation": _maybe_inject_edge_case(rng, rng.choice([0, 0.4])),
        "wind_speed": _maybe_inject_edge_case(rng, rng.choice([3.5, 12.1])),
        "temperature": _maybe_inject_edge_case(
            rng, rng.choice([-5.0, -0.1, 0.0, 4.9, 5.0])
        ),
    }


def _corrupt_record(rng, record):
    if rng.random() < 0.1:
        non_text_fields = [name for name in record if name not in _TEXT_FIELDS]
        record[rng.choice(non_text_fields)] = rng.choice(_WRONG_TYPE_VALUES)
    if rng.random() < 0.05:
        del record[rng.choice(list(record))]
    if rng.random() < 0.1:
        extra_field_value = rng.choice([*_WRONG_TYPE_VALUES, None, '{"q": 1}'])
        record[rng.choice(["Station_Id", 'say "x" ', "é"])] = extra_field_value
    return record


def _make_list_body_generator(record):
    def generate_body(rng, now):
        stations = [
            _corrupt_record(rng, record(rng, now)) for _ in range(rng.randrange(7))
        ]
        stations += rng.choice(
            [[], [], [], [None, 7, "text", '{"station_id": "a"}', [1]]]
        )
        return {
            "data": _maybe_inject_edge_case(
                rng, {"stations": _maybe_inject_edge_case(rng, stations, 5, {})}, []
            )
        }

    return generate_body


def _generate_weather_body(rng, now):
    record = _generate_weather_record(rng, now)
    current = {
        "time": record["timestamp"],
        "temperature": _maybe_inject_edge_case(rng, record["temperature"], "3.5"),
        "windspeed": record["wind_speed"],
    }
    hours = [now // 86400 * 86400 + 3600 * hour for hour in (0, 1, 2, 1)]
    hourly = {
        "time": _maybe_inject_edge_case(
            rng,
            [
                _maybe_inject_edge_case(rng, format_iso_minute(hour), 5, "soon")
                for hour in hours
            ],
        ),
        "precipitation": rng.choice(
            [[0.5, None, 2, 3], [0.1], [], ["1", 2], [None], "x", None]
        ),
        "cloudcover": rng.choice([[10, 20, 30, 40, 50], [], [7.5, "8", True, 9], None]),
    }
    return {
        "current_weather": _maybe_inject_edge_case(rng, current, {}, "text", [1]),
        "hourly": _maybe_inject_edge_case(rng, hourly, 5),
    }


def _generate_response(rng, poll_id, now, generate_body):
    text = json.dumps(generate_body(rng, now), ensure_ascii=rng.random() < 0.5)
    return {
        "poll_id": poll_id,
        "fetched_at": at(now),
        "http_status": _maybe_inject_edge_case(rng, 200, 399, 400, 503),
        "body": _maybe_inject_edge_case(
            rng, text, "", "<html>", text[:-1], text + "}", f"[{text}]"
        ),
        "area_id": rng.choice([1, 1, 2, 3]),
        "location_name": rng.choice(["Town", "Bay"]),
        "latitude": 44.2117,
        "longitude": -33.4086,
    }
