"""Fuzz tests comparing JSON parsing with Python's json module on randomly corrupted input."""

import json
import random

from kickstand.feeds.decode import decode_info
from kickstand.feeds.responses import extract_weather_messages, with_station_list
from kickstand.sources.schemas import WEATHER
from tests.plain import get_json_value, frame

JSON_VALUES = [
    None,
    True,
    0,
    -7,
    2**31,
    1.5,
    "",
    "7",
    '}"\\',
    "{é",
    [],
    [1, {"capacity": 2}],
    {"a": {}},
]
NOISE_TOKENS = [*'{}[]",:\\ \n0-.e', "null", "{}", "'", "/*", "\x00"]


def record(rng):
    field_names = rng.sample(
        ["station_id", "capacity", "lat", "extra"], rng.randrange(5)
    )
    return {name: rng.choice(JSON_VALUES) for name in field_names}


def generate_corrupted_json(rng, value):
    text = json.dumps(
        value, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *NOISE_TOKENS])
            + text[index + rng.choice([0, 1, 99]) :]
        )
    return text


def as_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_message_decoding_matches_python_json(spark):
    rng = random.Random(10)
    payloads = {generate_corrupted_json(rng, record(rng)) for _ in range(20_000)}
    rows = decode_info(
        frame(spark, [(text,) for text in payloads], "value string")
    ).collect()
    assert len(rows) == len(payloads)
    for row in rows:
        fields = as_object(row.value)
        assert (row.fault in ("empty", "malformed")) == (fields is None), row
        capacity, station_id = (
            (fields or {}).get(name) for name in ("capacity", "station_id")
        )
        is_int32 = type(capacity) is int and -(2**31) <= capacity < 2**31
        assert row.capacity == (capacity if is_int32 else None), row
        assert row.station_id == station_id or not isinstance(
            station_id, str | None
        ), row


def test_station_list_parsing_matches_python_json(spark):
    rng = random.Random(11)

    def generate_body():
        stations = [
            rng.choice([record(rng), rng.choice(JSON_VALUES)])
            for _ in range(rng.randrange(3))
        ]
        data = {"stations": rng.choice([stations, stations, rng.choice(JSON_VALUES)])}
        return {
            "data": rng.choice([data, data, data, [data]]),
            "ttl": rng.choice(JSON_VALUES),
        }

    payloads = {generate_corrupted_json(rng, generate_body()) for _ in range(10_000)}
    responses_df = frame(spark, [(text,) for text in payloads], "body string")
    for row in with_station_list(responses_df).collect():
        expected = (
            get_json_value(as_object(row.body), "data", "stations", kind=list) or []
        )
        assert [json.loads(text) for text in row.stations or []] == expected, row


def test_weather_body_parsing_matches_python_json(spark):
    rng = random.Random(12)

    def maybe_corrupt(value):
        return rng.choice([value, value, rng.choice(JSON_VALUES)])

    def generate_body():
        hourly = {
            name: maybe_corrupt(rng.sample(JSON_VALUES, 2))
            for name in ("time", "precipitation")
        }
        current = {name: rng.choice(JSON_VALUES) for name in ("time", "temperature")}
        return {
            "hourly": maybe_corrupt(hourly),
            "current_weather": maybe_corrupt(current),
        }

    payloads = [generate_corrupted_json(rng, generate_body()) for _ in range(10_000)]
    responses_df = frame(
        spark,
        [
            (poll_id, None, 200, text, "Town", 1.0, 2.0)
            for poll_id, text in enumerate(payloads)
        ],
        WEATHER.response.toDDL(),
    )
    messages = {
        row.poll_id: json.loads(row.value)
        for row in extract_weather_messages(responses_df).collect()
    }
    for poll_id, parsed_body in enumerate(map(as_object, payloads)):
        current = get_json_value(parsed_body, "current_weather", kind=dict)
        assert (poll_id in messages) == (current is not None), payloads[poll_id]
        if current is not None:
            precipitation = get_json_value(
                parsed_body, "hourly", "precipitation", kind=list
            )
            expected = {
                "timestamp": get_json_value(current, "time", kind=str),
                "temperature": get_json_value(current, "temperature", kind=int | float),
                "precipitation": (
                    get_json_value(precipitation[0], kind=int | float)
                    if precipitation
                    else 0
                ),
            }
            assert {
                name: messages[poll_id][name] for name in expected
            } == expected, payloads[poll_id]
