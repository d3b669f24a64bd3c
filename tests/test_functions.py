"""Edge-case tests for column expressions. The malformed JSON and dates are synthetic."""

import sys
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobledger.functions.json_text import parse_json_object
from jobledger.functions.keys import fingerprint
from jobledger.functions.listing_ids import parse_listing_ids, normalize_listing_id
from jobledger.functions.text import (
    STRIP_CHARS,
    descending_sort_key,
    spelling_key,
    stripped,
)
from jobledger.functions.times import (
    detect_timestamp_format,
    epoch_millis,
    parse_iso_date,
)
from jobledger.schemas import TEXT, build_struct


def assert_maps(spark, column, cases):
    df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert dict(df.select("text", column).collect()) == cases


def test_stripped_matches_python_strip(spark):
    assert set(STRIP_CHARS) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = {
        None: "",
        "": "",
        STRIP_CHARS: "",
        f"{STRIP_CHARS}a  b{STRIP_CHARS}": "a  b",
        zero_width: zero_width,
    }
    assert_maps(spark, stripped("text"), cases)


def test_spelling_key_normalizes_case_unicode_and_whitespace(spark):
    cases = {
        " CAFE\N{COMBINING ACUTE ACCENT}\t\N{NO-BREAK SPACE}Bar\n": "caf\xe9 bar",
        "A\x1fB": "a\x1fb",
        "": "",
    }
    assert_maps(spark, spelling_key("text"), cases)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text("a\0b\xe9\N{FULLWIDTH TILDE}\N{SEEDLING}", max_size=3), min_size=15
    )
)
def test_descending_sort_key_reverses_code_point_order(spark, texts):
    df = spark.createDataFrame([(text,) for text in [None, *texts]], "text STRING")
    sorted_texts = [
        row.text for row in df.orderBy(descending_sort_key("text")).collect()
    ]
    assert sorted_texts == [*sorted(texts, reverse=True), None]


def test_fingerprint_distinguishes_null_empty_and_shifted_values(spark):
    values = [None, "", "|", "a", "-1", "1|a", "a|1|a", "0|"]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a STRING, b STRING"
    )
    assert pairs_df.select(fingerprint("a", "b")).distinct().count() == len(values) ** 2


def test_detects_timestamp_format_and_converts_to_epoch_millis(spark):
    base_millis = 1_700_000_000_000
    unreadable = ("unreadable", None)
    cases = {
        "1700000000": ("s", base_millis),
        "1700000000.0019": ("s", base_millis + 1),
        "1.700000000123E9": ("s", base_millis + 123),
        "9999999999.9999": ("s", 9_999_999_999_999),
        "-0.0001": ("s", -1),
        "10000000000": ("ms", 10**10),
        "1700000000000999": ("us", base_millis),
        "-10000000000001": ("us", -(10**10) - 1),
        "1700000000000999999": ("ns", base_millis),
        f"{2**63 - 1}999999": ("ns", 2**63 - 1),
        "2023-11-14T22:13:20Z": ("iso", base_millis),
        "2023-11-14 22:13:20.0019999999": ("iso", base_millis + 1),
        "2023-11-14T17:13:20-05:00": ("iso", base_millis),
        "1969-12-31T23:59:59.9995": ("iso", -1),
        "1970-01-02": ("iso", 86_400_000),
        None: ("missing", None),
        **dict.fromkeys(
            [f"{2**63}000000", "1e400", "", " 17", "17\n", "NaN", "x"], unreadable
        ),
        **dict.fromkeys(
            ["2023-02-29", "2023-11-14T25:00:00", "2023-11-14T22:13"], unreadable
        ),
    }
    assert_maps(
        spark, F.struct(detect_timestamp_format("text"), epoch_millis("text")), cases
    )


def test_parse_iso_date_returns_null_for_invalid_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29 ",
        "2024-02-29T01",
        "0000-01-01",
        None,
    ]
    assert_maps(
        spark,
        parse_iso_date("text"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_parse_json_object_accepts_only_one_complete_object(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        None,
        "",
        "null",
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}',
    ]
    malformed += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":1,"b":[1,,2]}',
        '{"a":1}]}',
    ]
    cases = {
        ' {"a": [1, "x"]}\n': ('[1,"x"]',),
        '{"a":"007"}': ("007",),
        '{"A":1}': (None,),
    }
    assert_maps(
        spark,
        parse_json_object("text", build_struct(a=TEXT)),
        cases | dict.fromkeys(malformed),
    )


def test_normalizes_and_parses_listing_id_formats(spark):
    cases = {
        None: ("", []),
        "None": ("", []),
        "[]": ("[]", []),
        "L 1": ("L 1", ["L 1"]),
        "['a', 'b', 'a', '']": ('["a","b","a",""]', ["a", "b"]),
        '["a",7]': ('["a",7]', ["a", "7"]),
    }
    assert_maps(
        spark, F.struct(normalize_listing_id("text"), parse_listing_ids("text")), cases
    )
