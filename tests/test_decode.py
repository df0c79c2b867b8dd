"""Test decoding rules against synthetic and deliberately corrupted messages."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from kickstand.feeds.decode import decode_info, decode_status, decode_weather
from tests.plain import frame

NULL_FIELDS = (None, None, None)
LONG_ID = 31_000_000_000_000_000_000_001
OVERSIZED_NUMBER = b"9" * 1_200

# Maps each payload to its expected ((station_id, lat, capacity), fault).
INFO_CASES = {
    b'{"station_id": "007", "lat": 1.5, "capacity": 3}': (("007", 1.5, 3), None),
    b' {\n"capacity":3,\t"station_id":"\\u0061 "}\r\n': (("a ", None, 3), None),
    b'{"station_id": %d, "lat": 2}' % LONG_ID: ((str(LONG_ID), 2.0, None), None),
    '{"station_id": "駅\U0001f6b2"}'.encode(): (("駅\U0001f6b2", None, None), None),
    b'{"station_id": "", "extra": {"capacity": 9}}': (("", None, None), None),
    b'{"station_id": "}", "capacity": null, "Lat": "x"}': (("}", None, None), None),
    b'{"station_id": "a\xff"}': (("a�", None, None), None),
    b'{"station_id": "a", "capacity": 1, "capacity": 2}': (("a", None, 2), None),
    b'{"station_id": "a", "capacity": "3", "lat": 1}': (("a", 1.0, None), "wrong_type"),
    b'{"capacity": 3.0, "station_id": "a"}': (("a", None, None), "wrong_type"),
    b'{"capacity": true, "station_id": "a"}': (("a", None, None), "wrong_type"),
    b'{"capacity": [1, {"lat": 2}], "station_id": "a"}': (
        ("a", None, None),
        "wrong_type",
    ),
    b'{"capacity": 2147483648, "station_id": "a"}': (("a", None, None), "wrong_type"),
    b'{"lat": 1e39, "station_id": "a", "capacity": -1}': (
        ("a", None, -1),
        "wrong_type",
    ),
    b'{"lat": "NaN"}': (NULL_FIELDS, "wrong_type"),
    b'{"station_id": "a", "__end_of_object": "x"}': (("a", None, None), None),
    b'{"station_id": "a", "__end_of_object": true} junk': (NULL_FIELDS, "malformed"),
    b'{"station_id": 12345678.5}': (("12345678.5", None, None), None),
    b'{"station_id": 12.50, "x": {"station_id": 7.0}}': (("12.50", None, None), None),
    b'{"station_id" :-1e400}': (("-1e400", None, None), None),
    b'{"station_id": "1.50"}': (("1.50", None, None), None),
    b'{"station_id": "a", "capacity": %b}'
    % OVERSIZED_NUMBER: (("a", None, None), "wrong_type"),
    b'{"station_id": %b, "lat": 1.5}'
    % OVERSIZED_NUMBER: ((OVERSIZED_NUMBER.decode(), 1.5, None), None),
    b'{"station_id": "\\":%b"}'
    % OVERSIZED_NUMBER: ((f'":{OVERSIZED_NUMBER.decode()}', None, None), None),
    b'{"station_id": "a", %b: 1}' % OVERSIZED_NUMBER: (NULL_FIELDS, "malformed"),
    b'{"capacity": 3}': ((None, None, 3), "missing_key"),
    b"{ }": (NULL_FIELDS, "missing_key"),
    b'{"station_id": "a"': (NULL_FIELDS, "malformed"),
    b'{"station_id": "a", "x": {"y": 1}': (NULL_FIELDS, "malformed"),
    b'{"station_id": "a",}': (NULL_FIELDS, "malformed"),
    b'{"station_id": "a"} x': (NULL_FIELDS, "malformed"),
    b'{"station_id": "a"}{"station_id": "b"}': (NULL_FIELDS, "malformed"),
    b'{"name": [1, oops], "station_id": "a"}': (NULL_FIELDS, "malformed"),
    b"{'station_id': 'a'}": (NULL_FIELDS, "malformed"),
    b'{"station_id": "a", "lat": NaN}': (NULL_FIELDS, "malformed"),
    b'[{"station_id": "a"}]': (NULL_FIELDS, "malformed"),
    b"null": (NULL_FIELDS, "malformed"),
    b" \n\t": (NULL_FIELDS, "empty"),
    b"": (NULL_FIELDS, "empty"),
    None: (NULL_FIELDS, "empty"),
}


def decode_messages(spark, decoder, payloads):
    decoded_df = decoder(
        frame(spark, list(enumerate(payloads)), "msg_offset bigint, value binary")
    )
    return sorted(decoded_df.collect(), key=lambda row: row.msg_offset)


@pytest.fixture(scope="module")
def info_rows(spark):
    return dict(
        zip(INFO_CASES, decode_messages(spark, decode_info, INFO_CASES), strict=True)
    )


@pytest.mark.parametrize("value", INFO_CASES, ids=lambda value: repr(value)[:60])
def test_decode_info_returns_expected_fields_and_fault(info_rows, value):
    row = info_rows[value]
    assert ((row.station_id, row.lat, row.capacity), row.fault) == INFO_CASES[value]


def test_report_timestamps_are_utc_and_range_checked(spark):
    cases = {
        0: ("1970-01-01 00:00:00", 0, date(1970, 1, 1)),
        1_678_588_200: ("2023-03-12 02:30:00", 2, date(2023, 3, 12)),
        253_402_300_799: ("9999-12-31 23:59:59", 23, date(9999, 12, 31)),
        253_402_300_800: NULL_FIELDS,
        -1: NULL_FIELDS,
    }
    payloads = [
        b'{"station_id": "a", "last_reported": %d}' % seconds for seconds in cases
    ]
    for row, (seconds, expected) in zip(
        decode_messages(spark, decode_status, payloads), cases.items()
    ):
        assert (row.last_updated, row.status_hour, row.status_date) == expected
        expected_time_and_fault = (
            (seconds, None) if expected[0] else (None, "missing_key")
        )
        assert (row.last_reported, row.fault) == expected_time_and_fault


def test_weather_timestamp_must_be_valid_iso_minute(spark):
    valid = {
        "2024-02-29T23:59": (23, date(2024, 2, 29)),
        "2023-03-12T02:30": (2, date(2023, 3, 12)),
    }
    invalid = [
        "2023-02-29T10:00",
        "2023-11-01 10:00",
        "2023-11-01T10:00Z",
        "2023-1-01T10:00",
        "0000-01-01T00:00",
    ]
    payloads = [f'{{"timestamp": "{text}"}}'.encode() for text in [*valid, *invalid]]
    rows = decode_messages(spark, decode_weather, payloads)
    actual = {row.timestamp: (row.weather_hour, row.weather_date) for row in rows}
    assert actual == {**valid, **dict.fromkeys(invalid, (None, None))}


def test_filters_on_decoded_fields_do_not_reparse_json(spark, tiny_data):
    def count_json_parses(df):
        return df._jdf.queryExecution().optimizedPlan().toJSON().count("JsonToStructs")

    decoded_df = decode_status(spark.read.parquet(f"{tiny_data}/status_topic.parquet"))
    filtered_df = decoded_df.filter(
        F.col("station_id").isNotNull() & (F.col("status_hour") > 3)
    )
    assert count_json_parses(filtered_df) == count_json_parses(decoded_df) > 0
