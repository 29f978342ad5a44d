"""Tests for the source decoders. All payloads are synthetic; many are deliberately malformed."""

import json
from datetime import date

import pytest

from civicspark import schemas
from civicspark.queries import loads, marts
from civicspark.sources import csv_files
from civicspark.sources.alert_feeds import decode_alert_feeds
from civicspark.sources.census import decode_census_responses
from civicspark.sources.json_pages import (
    decode_crosswalk_pages,
    decode_incident_pages,
    decode_request_pages,
)
from tests import plain
from tests.datasets import create_dataset
from tests.helpers import (
    assert_same_rows,
    parse_ts,
    make_df,
    get_single_row,
    request,
    values,
)

JANUARY_WINDOW = {"window_start": date(2024, 1, 1), "window_end": date(2024, 2, 1)}
CREATED_DATE_JSON = '"created_date": "2024-01-01T01:00:00.000"'


def decode_request_bodies(spark, *bodies):
    pages = [
        JANUARY_WINDOW | {"page_id": n, "body": body} for n, body in enumerate(bodies)
    ]
    return decode_request_pages(make_df(spark, "request_pages", pages))


def test_missing_fields_decode_as_null_columns(spark):
    body = f'[{{"borough": " Brooklyn", "Agency": "x", "extra": [1], {CREATED_DATE_JSON}, "unique_key": 1}}]'
    row = get_single_row(
        decode_request_bodies(spark, body).select(*schemas.RAW_REQUESTS.names)
    )
    populated = {
        "unique_key": "1",
        "created_date": parse_ts("2024-01-01 01:00"),
        "borough": " Brooklyn",
    }
    assert row == dict.fromkeys(schemas.RAW_REQUESTS.names) | populated


def test_invalid_value_nulls_only_its_own_column(spark):
    typed_fields = '"latitude": "n/a", "longitude": -73.5, "council_district": 4.0, "closed_date": 17'
    string_fields = (
        '"city": {"name":["x"]}, "status": true, "bbl": null, "descriptor": ""'
    )
    row = get_single_row(
        decode_request_bodies(
            spark, f"[{{{CREATED_DATE_JSON}, {typed_fields}, {string_fields}}}]"
        )
    )
    assert (row["latitude"], row["longitude"]) == (None, -73.5)
    assert (row["council_district"], row["closed_date"], row["bbl"]) == (
        None,
        None,
        None,
    )
    assert (row["city"], row["status"], row["descriptor"]) == (
        '{"name":["x"]}',
        "true",
        "",
    )


def test_json_numbers_preserve_original_text(spark):
    numeric_fields = '"bbl": 21999900.50, "incident_zip": 1e4, "unique_key": 123456789012345678901234'
    row = get_single_row(
        decode_request_bodies(spark, f"[{{{CREATED_DATE_JSON}, {numeric_fields}}}]")
    )
    assert (row["bbl"], row["incident_zip"]) == ("21999900.50", "1e4")
    assert row["unique_key"] == "123456789012345678901234"


def test_nested_json_numbers_are_preserved_when_keys_match_column_names(spark):
    nested_json = '{"status":5,"in":[{"bbl":1.50},{"bbl":"7"}]}'
    row = get_single_row(
        decode_request_bodies(
            spark,
            f'[{{{CREATED_DATE_JSON}, "descriptor": {nested_json}, "status": 5}}]',
        )
    )
    assert (row["descriptor"], row["status"], row["bbl"]) == (nested_json, "5", None)


def test_window_is_half_open_and_records_are_numbered_before_filtering(spark):
    timestamps = [
        "2023-12-31T23:59:59",
        "2024-01-01T00:00:00",
        None,
        "2024-01-31T23:59:59.999",
    ]
    body = json.dumps(
        [{"created_date": ts} for ts in [*timestamps, "2024-02-01T00:00:00"]]
    )
    assert values(decode_request_bodies(spark, body), "record_no") == [1, 3]


def test_page_body_must_be_json_array_of_objects(spark):
    record = f"{{{CREATED_DATE_JSON}}}"
    malformed_bodies = [
        "",
        "null",
        "<html>",
        record,
        f"[{record}",
        f"[{record}, {record[:9]}",
        f"[{record}] and more",
        f"[{record}]]",
        f"[{record}]}}",
        f'[{record}],"x":1',
        f'[{record}],"closed":true}} and more',
        f'[{record}]],"x":[1',
        f"[{record}],[{record}]",
        f"[{record}, 1]",
        f'[{record}, ""]',
        f"[{record}, null]",
        f"[[{record}]]",
        f"[{record}]".replace('"', "'"),
    ]
    decoded_df = decode_request_bodies(spark, "[]", f" [{record}]\n", *malformed_bodies)
    outcomes = [outcome for _, outcome in values(decoded_df, "page_id", "outcome")]
    assert outcomes == ["empty", "record"] + ["unreadable"] * len(malformed_bodies)


def test_page_metadata_sets_source_dataset_and_is_validated(spark):
    body = '[{"source_dataset": "other", "cmplnt_fr_dt": "2024-01-01T00:00:00"}]'
    pages = [
        JANUARY_WINDOW | {"source_dataset": "historic"},
        JANUARY_WINDOW | {"source_dataset": "YTD"},
        JANUARY_WINDOW | {"source_dataset": "ytd", "window_end": date(2024, 1, 1)},
    ]
    pages_df = make_df(
        spark, "incident_pages", [page | {"body": body} for page in pages]
    )
    assert values(decode_incident_pages(pages_df), "source_dataset", "outcome") == [
        ("YTD", "invalid"),
        ("historic", "record"),
        ("ytd", "invalid"),
    ]


def test_crosswalk_codes_preserve_leading_zeros(spark):
    body = '[{"geoid": 36005001901, "countyfips": "005", "boroname": "Bronx "}]'
    responses_df = make_df(
        spark,
        "geo_responses",
        [{"dataset": "crosswalk", "vintage": 2020, "body": body}],
    )
    row = get_single_row(decode_crosswalk_pages(responses_df))
    assert (row["geoid"], row["countyfips"], row["boroname"]) == (
        "36005001901",
        "005",
        "Bronx ",
    )
    assert row["cdtaname"] is None


def decode_census_bodies(spark, *bodies):
    defaults = {"dataset": "census", "vintage": 2023, "county_fips": "047"}
    responses = [
        defaults | {"response_id": n, "body": body} for n, body in enumerate(bodies)
    ]
    return decode_census_responses(make_df(spark, "geo_responses", responses))


def test_census_columns_are_resolved_by_header(spark):
    header = ["tract", "B19013_001E", "NAME", "B01003_001E", "B25064_001E"]
    body = json.dumps([header, ["000100", "-666666666", "Tract 1", 1000, "N/A"]])
    row = get_single_row(decode_census_bodies(spark, body))
    assert (row["acs_year"], row["geoid"], row["county_name"]) == (
        2023,
        "36047000100",
        "Brooklyn",
    )
    assert (row["total_population"], row["median_household_income"]) == (
        1000.0,
        -666666666.0,
    )
    assert (row["median_gross_rent"], row["poverty_count"]) == (None, None)


def test_census_responses_require_equal_length_rows_and_tract_headers(spark):
    expected_outcomes = {
        '[["NAME", "tract"]]': "empty",
        '[["NAME", "tract"], [null, "1"]]': "record",
        '[["NAME", "tract"], ["a", "1"], ["b"]]': "invalid",
        '[["NAME", "tract"], ["a", "1", "2"]]': "invalid",
        '[["NAME", "tract"], null]': "invalid",
        '[["name", "tract"], ["a", "1"]]': "invalid",
        "[]": "invalid",
        '[["NAME", "tract"], ["a"': "unreadable",
        '{"error": "unknown variable"}': "unreadable",
    }
    actual = values(
        decode_census_bodies(spark, *expected_outcomes), "response_id", "outcome"
    )
    assert actual == list(enumerate(expected_outcomes.values()))


def test_flattens_alerts_with_missing_fields(spark):
    def make_entity_with_header(*translations):
        entries = [
            {"language": language, "text": text} for language, text in translations
        ]
        return {"alert": {"header_text": {"translation": entries}}}

    periods = [
        {"start": 60, "end": "120"},
        {"start": "soon", "end": 1.5},
        {},
        {"end": 10**15},
    ]
    informed_entities = [
        {"route_id": "B"},
        {"route_id": "A", "agency_id": "T"},
        {"route_id": "B"},
        {},
    ]
    extension = {"alert_type": "", "created_at": True, "updated_at": "-1"}
    entities = [
        {},
        {"id": None, "alert": None},
        {
            "id": 7,
            "alert": {"active_period": periods, "informed_entity": informed_entities},
        },
        {"alert": {"active_period": [], "transit_realtime.mercury_alert": extension}},
        make_entity_with_header(
            ("es", "uno"), ("en", "&nbsp;A &amp;amp; B\n"), ("en", "later")
        ),
        make_entity_with_header(("es", "uno"), ("en", None)),
        make_entity_with_header((None, "first"), ("EN", "second")),
        make_entity_with_header(),
    ]
    valid_body = json.dumps({"header": {"timestamp": "86400"}, "entity": entities})
    bodies = [
        valid_body,
        "{}",
        '{"entity": null}',
        valid_body[:-1],
        f"[{valid_body}]",
        "null",
        "",
    ]
    poll_metadata = {"snapshot_ts": parse_ts("2025-01-01"), "mode": "bus"}
    feeds = [
        poll_metadata | {"feed_id": n, "body": body} for n, body in enumerate(bodies)
    ]
    decoded_df = decode_alert_feeds(make_df(spark, "alert_feeds", feeds))

    assert_same_rows(
        decoded_df.filter("outcome = 'record'").drop("outcome"),
        plain.decode_alert_rows(feeds),
    )
    assert {"A &amp; B", "first"} < set(values(decoded_df, "header_text"))
    other_outcomes = values(decoded_df.filter("feed_id > 0"), "feed_id", "outcome")
    assert [outcome for _, outcome in other_outcomes] == ["empty"] * 2 + [
        "unreadable"
    ] * 4


def test_field_type_mismatch_does_not_drop_alerts(spark):
    entities = [
        {"id": "a", "alert": {"header_text": "text", "active_period": 5}},
        {"id": "b"},
    ]
    feed = {"feed_id": 1, "body": json.dumps({"header": [], "entity": entities})}
    decoded_df = decode_alert_feeds(make_df(spark, "alert_feeds", [feed]))
    assert values(decoded_df, "alert_id", "outcome") == [
        ("a", "record"),
        ("b", "record"),
    ]


def test_array_element_type_mismatch_does_not_drop_valid_elements(spark):
    invalid_items = [
        5,
        "text",
        "",
        None,
        True,
        [{"id": "nested", "route_id": "N", "start": 1}],
    ]
    alert = {
        "active_period": [{"start": 60}, *invalid_items, {"end": 120}],
        "informed_entity": [{"route_id": "B"}, *invalid_items, {"route_id": "A"}],
        "header_text": {
            "translation": [*invalid_items, {"language": "en", "text": "Delays"}]
        },
    }
    body = json.dumps(
        {"entity": [{"id": "a", "alert": alert}, *invalid_items, {"id": "b"}]}
    )
    feeds = [
        {
            "feed_id": 1,
            "snapshot_ts": parse_ts("2025-01-01"),
            "mode": "bus",
            "body": body,
        }
    ]
    decoded_df = decode_alert_feeds(make_df(spark, "alert_feeds", feeds))
    assert_same_rows(decoded_df.drop("outcome"), plain.decode_alert_rows(feeds))
    first_alert_df = decoded_df.filter("alert_id = 'a'")
    assert values(first_alert_df, "route_ids", "header_text") == [("A,B", "Delays")] * 8


def test_non_array_entity_field_marks_feed_invalid_not_empty(spark):
    bodies = [
        json.dumps({"entity": value}) for value in (5, "", "none", {}, {"id": "a"})
    ]
    decoded_df = decode_alert_feeds(
        make_df(spark, "alert_feeds", [{"body": body} for body in bodies])
    )
    assert values(decoded_df, "outcome") == ["invalid"] * len(bodies)


@pytest.fixture(params=["bodies", "folder"])
def csv_rows(request, spark, tmp_path):
    """Return a reader that parses CSV strings via DataFrame rows or files in a directory."""

    def read_from_bodies(*bodies):
        files_df = make_df(spark, "building_files", [{"body": body} for body in bodies])
        return csv_files.parse_csv_bodies(files_df)

    def read_from_folder(*bodies):
        for index, body in enumerate(bodies):
            (tmp_path / f"100% [{index}]+.csv").write_bytes((body or "").encode())
        return csv_files.read_csv_folder(spark, str(tmp_path))

    return read_from_bodies if request.param == "bodies" else read_from_folder


def test_each_csv_file_is_parsed_with_its_own_header(csv_rows):
    body_with_bom = '\N{ZERO WIDTH NO-BREAK SPACE}"NOTES",Lot.No,bbl\r\nb,7,2\r\n'
    df = csv_rows("BBL,Notes\n1,a\n\n3\n4,d,surplus", body_with_bom, "bbl\n", "", None)
    assert values(df, "bbl", "notes", "lot.no") == [
        ("1", "a", None),
        ("2", "b", "7"),
        ("3", None, None),
        ("4", "d", None),
    ]


def test_csv_round_trip_preserves_text(csv_rows):
    notes = [
        'a,"b"',
        "x\r\ny\n\nz\r",
        " padded ",
        "back\\",
        '\\"',
        "#1",
        "long " * 50_000,
        '"',
    ]
    quoted_rows = [
        f'{n},"{note.replace(chr(34), chr(34) * 2)}"' for n, note in enumerate(notes)
    ]
    body = "\n".join(["n,note", *quoted_rows, '8,""', '9,6" pipe\\'])
    actual = [note for _, note in values(csv_rows(body), "n", "note")]
    assert actual == [*notes, None, '6" pipe\\']


def test_csv_schema_is_inferred_from_all_values(csv_rows):
    df = csv_rows(
        "whole,mixed,word,padded,code,none\n1.00,1,1,10,10,\n-2,2.5,x,007,07,"
    )
    dtypes = [
        field.dataType.simpleString() for field in csv_files.infer_schema(df, ["code"])
    ]
    assert dtypes == ["bigint", "double", "string", "bigint", "string", "string"]


def test_building_queries_parse_values_consistently(spark, tmp_path):
    body = "BBL,Address,Notes,UnitsRes\n1000010010.00,12.50,+5,4\n2.5,7,1,1e1"
    requests = [request("1", "2025-01-01", bbl="1000010010")]
    data_dir = create_dataset(
        tmp_path, building_files=[{"body": body}], raw_requests=requests
    )
    converted_df = loads.convert_building_files(spark, data_dir)
    assert values(converted_df, "bbl", "address", "notes", "unitsres") == [
        (None, "7", "1", 10),
        (1000010010, "12.50", "+5", 4),
    ]
    profile = get_single_row(marts.building_request_profile(spark, data_dir))
    assert (profile["has_attributes"], profile["unitsres"]) == (True, 4)


def test_schema_is_empty_without_csv_files(csv_rows):
    assert csv_rows().columns == []


def test_rejects_csv_header_exceeding_max_columns(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_COLUMNS", 2)
    with pytest.raises(ValueError, match="header"):
        csv_files.parse_csv_bodies(
            make_df(spark, "building_files", [{"body": "1,2,3"}])
        )
