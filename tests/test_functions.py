"""Edge-case tests for column expressions."""

from urllib.parse import quote

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from civicspark.functions import casts, entities, numbers, text, times
from civicspark.functions.choices import first_match, lookup
from civicspark.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, columns
from tests.helpers import parse_ts, make_df, records


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, data_type=TEXT):
        input_df = make_df(
            spark, columns(given=data_type), [{"given": value} for value in cases]
        )
        results = records(input_df.select(expression(col("given")).alias("result")))
        assert dict(zip(cases, [row["result"] for row in results])) == cases

    return assert_cases


def test_to_long_accepts_only_digits_with_optional_sign(check):
    invalid = dict.fromkeys([None, "", " 1", "1\n", "1.0", "1e3", "n/a", "9" * 20])
    check(casts.to_long, {"12": 12, "+7": 7, "-007": -7} | invalid)


def test_to_double_accepts_only_finite_decimals(check):
    invalid = dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "4,5", " 1.5", "1.5d", "0x1p3"]
    )
    check(
        casts.to_double, {"40.5": 40.5, "-3": -3.0, ".5": 0.5, "2E2": 200.0} | invalid
    )


def test_to_timestamp_accepts_only_complete_valid_timestamps(check):
    valid = {
        "2024-02-29T23:59:59": parse_ts("2024-02-29 23:59:59"),
        "2024-01-01T01:00:00.250": parse_ts("2024-01-01 01:00:00.250"),
    }
    invalid = [
        "2025-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01",
        "2024-01-01 01:00:00",
        "2024-01-01T01:00:00Z",
        "",
    ]
    check(casts.to_timestamp, valid | dict.fromkeys(invalid))


def test_cast_lossless_returns_null_instead_of_truncating(check):
    check(
        lambda value: casts.cast_lossless(value, DOUBLE, LONG),
        {3.0: 3, 3.5: None, 1e30: None},
        DOUBLE,
    )


def test_clean_label_trims_whitespace_and_uppercases(check):
    cases = {
        "\t caf\xe9\xa0\n": "CAF\xc9",
        "a  b": "A  B",
        "(null)": "(NULL)",
        "\xa0": None,
    }
    check(text.clean_label, cases | {None: None})


def test_strip_preserves_inner_whitespace(check):
    inner = "a" + " \n" * 200_000 + "\N{GRINNING FACE}"
    check(
        text.strip,
        {f"\N{IDEOGRAPHIC SPACE}{inner}\x85\r\n": inner, "x": "x", " \t": "", "": ""},
    )


def test_single_line(check):
    check(text.single_line, {" a\n\xa0 b\t": "a b", None: "", "\x85": ""})


def test_joined_set(check):
    cases = {("b", "", None, "a", "b", "B"): "B,a,b", (): "", None: ""}
    check(text.joined_set, cases, ArrayType(TEXT))


def test_percent_encode_matches_url_component_encoding(check):
    samples = ["a b+c", "-_.!~*'()", "%21 100%", "\xe9/\N{SNOWMAN}?&="]
    check(
        text.percent_encode, {s: quote(s, safe="!*'()") for s in samples} | {None: None}
    )


def test_entities_are_decoded_once(check):
    cases = {
        "A &amp;amp; B": "A &amp; B",
        "&#8217;&eacute;": "\N{RIGHT SINGLE QUOTATION MARK}\xe9",
    }
    check(
        entities.unescape, cases | {"R&D": "R&D", "plain": "plain", "": "", None: None}
    )


def test_invalid_time_defaults_to_midnight(check):
    day = times.timestamp_literal(parse_ts("2024-01-01 05:00"))
    invalid = dict.fromkeys(
        [None, "(null)", "24:00:00", "13:45", " 1:02:03"], parse_ts("2024-01-01")
    )
    valid = {
        "23:59:59": parse_ts("2024-01-01 23:59:59"),
        "1:2:3": parse_ts("2024-01-01 01:02:03"),
    }
    check(lambda time_col: times.combine_date_and_time(day, time_col), valid | invalid)


def test_elapsed_hours_are_truncated_toward_zero(check):
    start = times.timestamp_literal(parse_ts("2024-01-01 02:30"))
    cases = {
        parse_ts("2024-01-01 03:29"): 0,
        parse_ts("2024-01-01 01:00"): -1,
        parse_ts("2024-01-02 02:30"): 24,
    }
    check(lambda end: times.elapsed_hours(start, end), cases | {None: None}, TIMESTAMP)


def test_epoch_seconds(check):
    valid = {
        "0": parse_ts("1970-01-01"),
        "253402300799": parse_ts("9999-12-31 23:59:59"),
    }
    check(
        times.from_epoch_seconds,
        valid | dict.fromkeys(["253402300800", "1.5", "soon", ""]),
    )


def test_iso_feed_date_preserves_utc_offset(check):
    converted = {
        "Tue, 04 Mar 2025 14:05:00 EST": "2025-03-04T14:05:00-05:00",
        "4 Mar 2025 14:05 GMT": "2025-03-04T14:05:00+00:00",
        "Tue, 04 Mar 25 04:05:06 +0530": "2025-03-04T04:05:06+05:30",
        "Tue, 04 Mar 2025 14:05:00 -0000": "2025-03-04T14:05:00+00:00",
    }
    unchanged = ["last night", "2025-03-04", "Mon, 31 Feb 2025 14:05:00 GMT"]
    check(
        times.iso_feed_date,
        converted | dict(zip(unchanged, unchanged)) | {"": None, None: None},
    )


def test_half_up_and_half_even_rounding(check):
    check(numbers.half_up, {2.5: 3, 3.5: 4, 2.49: 2, None: None}, DOUBLE)
    check(numbers.half_even, {2.5: 2, 3.5: 4, None: None}, DOUBLE)


def test_clamp_applies_bounds_and_preserves_null(check):
    check(
        lambda value: numbers.clamp(value, 1, 5), {0: 1, 3: 3, 9: 5, None: None}, LONG
    )


def test_stable_hash(check):
    check(numbers.stable_hash, {"abc": 648541476951500027, None: None})


def test_lookup_and_first_match(check):
    check(lambda key: lookup(key, {"a": 1}, default=0), {"a": 1, "A": 0, None: 0})
    sizes = {9: "large", 3: "small", 0: None}
    check(lambda n: first_match([(n > 5, "large"), (n > 1, "small")]), sizes, LONG)
