"""Tests for parsing and storing landed pages, using synthetic malformed bodies and records."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import md5

from airloom.sources import pages
from airloom.sources.landing import read_page_files
from tests.made_up import response_body, at, make_df, api_measurement


def make_pages(spark, bodies, kind="measurement"):
    rows = [
        (page_id, 7, at(24 * page_id), body, 1) for page_id, body in enumerate(bodies)
    ]
    return make_df(spark, rows, f"{kind}_pages")


def collect_sorted(parsed_df):
    return parsed_df.orderBy("page_id", "record_pos").collect()


def test_invalid_pages_have_rejection_reason(spark):
    reasons = {
        None: "no_body",
        "": "bad_json",
        "null": "bad_json",
        "[{}]": "bad_json",
        '{"results": [{}': "bad_json",
        '{"results": []} and more': "bad_json",
        '{"results": []}, {}': "bad_json",
        "{'results': []}": "bad_json",
        "{}": "no_results",
        '{"results": null}': "no_results",
        '{"results": "[{}]"}': "no_results",
        '{"Results": [{}]}': "no_results",
        ' {"results": []}\n': None,
    }
    parsed = collect_sorted(pages.parse_measurement_pages(make_pages(spark, reasons)))
    assert [(row.record_pos, row.problem) for row in parsed] == [
        (0, r) for r in reasons.values()
    ]
    assert [row.raw_content for row in parsed[:-1]] == list(reasons)[:-1]


def test_malformed_field_does_not_affect_other_fields_or_records(spark):
    records = [
        api_measurement(1, {"amount": 1}, locationId=3),
        "not a record",
        api_measurement(2, " 2.5", parameter=["o3"], locationId=None, location_id=4),
        api_measurement(3, 3, period="hourly", location_id=4),
        api_measurement(4, 4, period={"datetimeFrom": {"utc": 5}}, locationId=1.5),
    ]
    parsed = collect_sorted(
        pages.parse_measurement_pages(make_pages(spark, [response_body(records)]))
    )
    assert [
        (r.record_pos, r.value, r.parameter, r.location_id, r.problem) for r in parsed
    ] == [
        (1, None, "o3", 3, "bad_value"),
        (2, 2.5, None, None, None),
        (3, 3.0, "o3", 4, "no_time"),
        (4, 4.0, "o3", None, "bad_time"),
    ]
    assert parsed[1].datetime_local == at(2 + 2).replace(tzinfo=None)
    assert '"amount":1' in parsed[0].raw_content


JSON_EDGE_CASES = {
    "repeated key": '{"x": 1, "x": 2}',
    "long number": "7" * 1200,
    "deep nesting": '[{"a]":' * 20_000 + "0" + "}]" * 20_000,
    "long string": json.dumps("s" * 21_000_000),
    "long key": json.dumps({"k" * 60_000: 1}),
    "quoted object": json.dumps('{"value": 1}'),
}


@pytest.mark.parametrize("name", JSON_EDGE_CASES)
def test_valid_json_edge_cases_do_not_affect_other_fields_or_records(spark, name):
    records = [
        api_measurement(1, 1, extra="?"),
        api_measurement(2, "?"),
        api_measurement(3, 3),
    ]
    body = json.dumps({"meta": "?", "results": records}).replace(
        '"?"', JSON_EDGE_CASES[name]
    )
    parsed_df = pages.parse_measurement_pages(
        make_pages(spark, [body, body[:-1]])
    ).drop("raw_content")
    assert [
        (row.value, row.parameter, row.problem) for row in collect_sorted(parsed_df)
    ] == [
        (1.0, "o3", None),
        (None, "o3", "bad_value"),
        (3.0, "o3", None),
        (None, None, "bad_json"),
    ]


def test_duplicate_key_uses_last_value_and_timestamp_requires_offset(spark):
    naive_record = api_measurement(
        1, 1, period={"datetimeFrom": {"utc": "2025-11-05T23:00:00"}}
    )
    dup_key_json = json.dumps(api_measurement(1, 1))[:-1] + ', "valu\\u0065": 2}'
    body = f'{{"results": 0, "results": [{dup_key_json}, {json.dumps(dup_key_json)}, {json.dumps(naive_record)}]}}'
    parsed = collect_sorted(pages.parse_measurement_pages(make_pages(spark, [body])))
    assert [(row.value, row.problem) for row in parsed] == [
        (2.0, None),
        (1.0, "bad_time"),
    ]
    assert json.loads(parsed[1].raw_content) == naive_record


def test_fields_with_mismatched_types_are_null(spark):
    invalid = {
        "id": "12",
        "name": {"a": 1},
        "locality": 5,
        "isMobile": "yes",
        "distance": "1.5",
    }
    valid = {
        "id": 12,
        "name": '{"a":1}',
        "locality": "~",
        "isMobile": False,
        "distance": 1.5,
    }
    parsed_df = pages.parse_station_pages(
        make_pages(spark, [response_body([invalid, valid])], "station")
    )
    field_names = ("id", "name", "locality", "is_mobile", "distance")
    actual = [
        [row.record[name] for name in field_names] for row in collect_sorted(parsed_df)
    ]
    assert actual == [[None] * 5, list(valid.values())]


def test_station_records_conform_to_schema(spark):
    payload = {
        "licenses": {"id": 5, "dateFrom": "x"},
        "sensors": None,
        "country": "IT",
        "id": 2**40,
    }
    bodies = [response_body(payload), response_body([{"id": 1.5, "isMobile": True}])]
    first, second = collect_sorted(
        pages.parse_station_pages(make_pages(spark, bodies, "station"))
    )
    assert (first.record.id, first.record.country, first.record.sensors) == (
        2**40,
        None,
        [],
    )
    assert [(entry.id, entry.date_from) for entry in first.record.licenses] == [
        (5, "x")
    ]
    assert (second.record.id, second.record.is_mobile) == (None, True)


def test_landing_preserves_raw_bodies_and_deduplicates_pages(spark, warehouse):
    bodies = ['{"a":\r\n"µ \\"}', "", None, "\x00 <html>"]
    warehouse.landing.add(measurement=make_pages(spark, bodies[:2]))
    warehouse.landing.add(
        measurement=make_pages(spark, bodies), sensor=make_pages(spark, bodies[:1])
    )
    stored_rows = warehouse.landing.pages("measurement").collect()
    assert sorted(stored_rows) == make_pages(spark, bodies).collect()
    assert warehouse.landing.pages("measurement", since=at(48).date()).count() == 2
    assert warehouse.landing.pages("sensor").count() == 1
    assert warehouse.landing.pages("station").count() == 0


def test_landing_preserves_large_body_and_fails_on_corrupt_file(spark, warehouse):
    large_page_df = make_pages(spark, ["é" * 21_000_000])
    for _ in range(2):
        warehouse.landing.add(measurement=large_page_df)
    stored_df = warehouse.landing.pages("measurement")
    assert stored_df.select("page_id", md5("body")).collect() == [
        (0, large_page_df.select(md5("body")).first()[0])
    ]
    folder = Path(stored_df.inputFiles()[0].removeprefix("file:")).parent
    (folder / "damaged.json").write_text('{"page_id": 1, "bo')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.landing.read().select("page_id").collect()


def test_page_and_sensor_ids_are_parsed_from_file_paths(spark, tmp_path):
    (tmp_path / "42").mkdir()
    (tmp_path / "42" / "9.json").write_text(response_body([]))
    (tmp_path / "42" / "notes.json").write_text("{}")
    (page,) = read_page_files(spark, str(tmp_path), "sensor").collect()
    assert (page.page_id, page.sensor_id, page.body) == (9, 42, response_body([]))
    assert isinstance(page.fetched_at, dt.datetime)
