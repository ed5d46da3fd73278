"""Test the parsers against reference implementations of the feed grammars. All malformed input is synthetic."""

import math
import re
from datetime import datetime, timedelta, timezone
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from streamguard.functions.text import PADDING_CHARS
from streamguard.operators import parsing
from streamguard.settings import ScoreWeights
from streamguard.sources import schemas
from tests.support import (
    make_access_row,
    assert_rows_equal,
    at,
    make_dataframe,
    make_topic_rows,
    rows_of,
)

INTEGER_PATTERN = re.compile(r"[+-]?[0-9]+")
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

NUMERIC_EDGE_CASES = [
    *(
        "NaN",
        "nan",
        "Infinity",
        "-inf",
        "1e999",
        "1e-999",
        "0x1p3",
        "1_0",
        "1,5",
        "١",
        "１",
        "1\u00a0",
        "\u00851",
        "1L",
    ),
    *(str(2**63 - 1), str(2**63), str(-(2**63)), str(-(2**63) - 1), "0" * 40 + "7"),
    *("253402300799999", "253402300800000"),
]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def split_fields(text, separator):
    fields = text.split(separator)
    while text and fields and not fields[-1]:
        fields.pop()
    return fields


def expected_access(line):
    fields = split_fields(line, " ")
    if len(fields) != 2:
        return "field_count", None, None
    user_id = fields[0].strip(PADDING_CHARS)
    if not INTEGER_PATTERN.fullmatch(user_id) or not -(2**63) <= int(user_id) < 2**63:
        return "bad_id", None, None
    return "ok", int(user_id), fields[1]


def expected_record(value):
    fields = split_fields(value, "::")
    if len(fields) != 6:
        return "field_count", None, None, None
    *numbers, millis = (field.strip(PADDING_CHARS) for field in fields[1:])
    if not all(
        NUMBER_PATTERN.fullmatch(number) and math.isfinite(float(number))
        for number in numbers
    ):
        return "bad_number", None, None, None
    if not INTEGER_PATTERN.fullmatch(millis) or not 0 <= int(millis) <= 253402300799999:
        return "bad_time", None, None, None
    views, stay, collected, bought = map(float, numbers)
    return (
        "ok",
        fields[0],
        EPOCH + timedelta(milliseconds=int(millis)),
        views * 0.8 + stay * 0.6 + collected + bought,
    )


def make_lines_df(spark, lines):
    return make_dataframe(
        spark, schemas.LINE_SCHEMA, [make_access_row(line, 0) for line in lines]
    )


def make_messages_df(spark, values, key=None):
    return make_dataframe(
        spark,
        schemas.MESSAGE_SCHEMA,
        make_topic_rows((key, value, at(0)) for value in values),
    )


def test_parse_accesses_matches_reference_parser(spark):
    user_ids = generate_all_strings("1+-.e\t\0\x7f", 4) + NUMERIC_EDGE_CASES
    lines = generate_all_strings("1 é\t", 6) + [
        f"{user_id} ann" for user_id in user_ids
    ]
    parsed_df = parsing.parse_accesses(make_lines_df(spark, lines)).select(
        "line", "status", "user_id", "name"
    )
    assert_rows_equal(parsed_df, [(line, *expected_access(line)) for line in lines])


def test_parse_messages_matches_reference_parser(spark):
    numbers = generate_all_strings("1+-.eEdf \0\x7f", 4) + NUMERIC_EDGE_CASES
    values = [f"p::1::{number}::0::2::5" for number in numbers] + [
        f"p::1::1::0::2::{millis}" for millis in numbers
    ]
    values += [
        f"{prefix}::1::1::1{suffix}"
        for prefix in generate_all_strings(":é ", 3)
        for suffix in generate_all_strings(":1", 9)
    ]
    parsed_df = parsing.parse_messages(make_messages_df(spark, map(str.encode, values)))
    actual_df = parsed_df.select(
        "msg_value", "status", "product_id", "event_time", "score"
    )
    assert_rows_equal(
        actual_df, [(value.encode(), *expected_record(value)) for value in values]
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(',,a É，"\n', max_size=8), min_size=30), st.sampled_from(",a"))
def test_split_words_drops_trailing_empty_fields(spark, lines, separator):
    words_df = parsing.split_words(
        make_lines_df(spark, [*lines, None]), separator
    ).select("word")
    assert_rows_equal(
        words_df, [(word,) for line in lines for word in split_fields(line, separator)]
    )


def test_null_timestamp_is_rejected_only_when_required(spark):
    lines_df = make_dataframe(
        spark,
        schemas.LINE_SCHEMA,
        [make_access_row("1 ann", None, 0), make_access_row(None, 0)],
    )
    assert rows_of(parsing.parse_accesses(lines_df).select("status")) == [
        ("missing",),
        ("missing",),
    ]
    assert rows_of(
        parsing.parse_accesses(lines_df, require_ts=False).select("status")
    ) == [("missing",), ("ok",)]


@pytest.mark.parametrize(
    "broken", [b"\xff", b"\xc0\x80", b"\xed\xa0\x80", b"\xe2\x82", b"\xf4\x90\x80\x80"]
)
def test_invalid_utf8_rejects_value_and_nulls_sender(spark, broken):
    parsed_df = parsing.parse_messages(
        make_messages_df(
            spark, [broken + b"::1::1::1::1::1", b"p::1::1::1::1::1"], broken
        )
    )
    assert rows_of(parsed_df.select("status", "sender")) == [
        ("not_utf8", None),
        ("ok", None),
    ]


def test_score_uses_configured_weights(spark):
    messages_df = make_messages_df(spark, [b"g1::10::5::1::2::1528347720000"])
    assert rows_of(parsing.parse_valid_records(messages_df).select("score")) == [
        (14.0,)
    ]
    assert rows_of(
        parsing.parse_valid_records(messages_df, ScoreWeights(1, -1, 100, 1e-3)).select(
            "score"
        )
    ) == [(105.002,)]


def test_rejected_rows_keep_their_raw_columns(spark):
    rejected_df = parsing.filter_invalid(
        parsing.parse_messages(
            make_messages_df(spark, [None, b"p::1::1::1::1::1"], b"ann")
        )
    )
    assert rows_of(rejected_df) == [(0, 0, b"ann", None, at(0), "missing")]


def test_strict_parsing_error_includes_invalid_row(spark):
    assert (
        parsing.strict(parsing.parse_accesses(make_lines_df(spark, ["1 ann"]))).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="x ann.*bad_id"):
        parsing.strict(
            parsing.parse_accesses(make_lines_df(spark, ["1 ann", "x ann"]))
        ).count()
