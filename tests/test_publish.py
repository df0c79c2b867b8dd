"""Test the publishers using Python's JSON parser as the reference."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kickstand.jobs.publish import (
    publish_and_report,
    start_publisher,
    get_default_topic,
)
from kickstand.operators import numbering
from kickstand.plans import feeds
from kickstand.sources.dataset import LandingZones
from kickstand.sources.schemas import STATUS
from kickstand.streaming.runner import await_queries
from tests import made_up
from tests.feeder import IncrementalTopicWriter
from tests.plain import assert_tables_equal, get_json_value, run_reference_query


def iter_valid_responses(data_dir, table):
    for response in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        try:
            body = json.loads(response["body"] or "")
        except ValueError:
            continue
        if (response["http_status"] or 400) < 400:
            yield response, body


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
@pytest.mark.parametrize(
    "query, table, count",
    [
        (feeds.publish_station_status, "status_responses", "num_bikes_available"),
        (feeds.publish_station_information, "info_responses", "capacity"),
    ],
)
def test_each_station_element_is_published_unchanged(
    spark, request, data, query, table, count
):
    data_dir = request.getfixturevalue(data)
    expected = {
        (response["poll_id"], index): element
        for response, body in iter_valid_responses(data_dir, table)
        for index, element in enumerate(
            get_json_value(body, "data", "stations", kind=list) or []
        )
    }
    rows = query(spark, data_dir).collect()
    assert len(rows) == len(expected) > 0
    for row in rows:
        element = expected.pop((row.poll_id, row.list_index))
        raw_count = get_json_value(element, count, kind=int)
        assert json.loads(row.message) == element
        assert row[count] == (
            raw_count if raw_count is not None and abs(raw_count) < 2**31 else None
        )


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_each_weather_response_is_flattened_into_one_message(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = {}
    for response, body in iter_valid_responses(data_dir, "weather_responses"):
        if get_json_value(body, "current_weather", kind=dict) is None:
            continue
        precipitation = get_json_value(body, "hourly", "precipitation", kind=list)
        cloud_cover = get_json_value(body, "hourly", "cloudcover", kind=list)
        expected[response["poll_id"]] = {
            **{
                name: response[name]
                for name in ("location_name", "latitude", "longitude")
            },
            "temperature": get_json_value(
                body, "current_weather", "temperature", kind=int | float
            ),
            "wind_speed": get_json_value(
                body, "current_weather", "windspeed", kind=int | float
            ),
            "precipitation": (
                get_json_value(precipitation[0], kind=int | float)
                if precipitation
                else 0
            ),
            "cloudiness": (
                get_json_value(cloud_cover[0], kind=int) if cloud_cover else None
            ),
            "timestamp": get_json_value(body, "current_weather", "time", kind=str),
        }
    rows = [row.asDict() for row in feeds.publish_weather(spark, data_dir).collect()]
    assert len(rows) == len(expected) > 0
    for row in rows:
        assert expected.pop(row.pop("poll_id")) == json.loads(row.pop("message")) == row


def test_pipeline_restart_does_not_republish_responses(spark, awkward_data, tmp_path):
    tables = made_up.generate_edge_case_tables()
    output_dir = str(tmp_path / "out")
    landing_zones = LandingZones(
        *(str(tmp_path / feed) for feed in LandingZones._fields)
    )
    for part, poll_slice in enumerate((slice(0, 30), slice(30, None))):
        for feed, landing_dir in landing_zones._asdict().items():
            table = f"{feed}_responses"
            made_up.write_table(
                Path(landing_dir, f"{part}.parquet"), table, tables[table][poll_slice]
            )
        output_tables = publish_and_report(spark, landing_zones, output_dir)
    assert_tables_equal(
        output_tables["hourly_usage_summary"],
        run_reference_query("responses_to_usage_report", awkward_data),
    )

    published_df = (
        get_default_topic(output_dir, STATUS)
        .read_published(spark)
        .orderBy("poll_id", "list_index")
    )
    offsets = [row.msg_offset for row in published_df.collect()]
    assert offsets == sorted(set(offsets))


def test_offsets_are_contiguous_across_restarts_regardless_of_poll_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(numbering, "_ROWS_PER_RANGE", 5)
    writer, expected_keys = IncrementalTopicWriter(spark, tmp_path), []
    topic = get_default_topic(writer.output, STATUS)
    for step, sizes in enumerate([(3, 1, 40), (0,), (2, 5)]):
        poll_sizes = {2**62 + 10 * step + i: size for i, size in enumerate(sizes)}
        bodies = {
            poll_id: json.dumps({"data": {"stations": [{}] * size}})
            for poll_id, size in poll_sizes.items()
        }
        rows = [
            {"poll_id": poll_id, "http_status": 200, "body": bodies[poll_id]}
            for poll_id in poll_sizes
        ]
        writer.add("status_responses", rows[::-1])
        expected_keys += [
            (poll_id, index)
            for poll_id, size in poll_sizes.items()
            for index in range(size)
        ]
        landing_dir = writer.live.landings.status
        await_queries(
            [start_publisher(spark, STATUS, landing_dir, topic, writer.output)]
        )
        writer.forget_last_commit()
    published_df = topic.read_published(spark).select(
        "msg_offset", "poll_id", "list_index"
    )
    assert sorted(published_df.collect()) == [
        (offset, *key) for offset, key in enumerate(expected_keys)
    ]


def test_publishing_preserves_numeric_precision_and_escapes(spark, tmp_path):
    """The synthetic bodies contain values that a double or the parser cannot represent."""
    numbers = [
        "12345678901234567890.5",
        "1e400",
        "0.1234567890123456789",
        "9" * 1_200,
        "1.5",
    ]
    elements = [*numbers, *(f'{{"lat": [{n}], "name": "a\\": {n}"}}' for n in numbers)]
    stations_body = f'{{"data": {{"stations": [{", ".join(elements)}]}}}}'
    weather_body = r'{"current_weather": {"time": "a\u0022 b\" c\\u0022 d"}}'
    tables = {
        table: [{"poll_id": 1, "http_status": 200, "body": body}]
        for table, body in (
            ("info_responses", stations_body),
            ("weather_responses", weather_body),
        )
    }
    data_dir = made_up.write_dataset(tmp_path, tables)
    rows = sorted(feeds.publish_station_information(spark, data_dir).collect())
    decode_exact = json.JSONDecoder(parse_float=Decimal).decode
    assert [decode_exact(row.message) for row in rows] == [*map(decode_exact, elements)]
    assert (
        feeds.publish_weather(spark, data_dir).first().timestamp == r'a" b" c\u0022 d'
    )
