"""Tests for column expressions."""

import ast
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from playfactor.functions.entry_keys import key_fields, format_key, unquote
from playfactor.functions.numeric import is_finite, power_of_four_floor
from playfactor.functions.text import clean_title, merged_title
from playfactor.functions.times import utc_date, utc_hour_start
from playfactor.runtime import create_small_df
from tests.helpers import collect_tuples
from tests.odd_tables import INFINITY, NAN, EDGE_CASE_TITLES

SPECIAL_CHAR_TEXT = strategies.text("\\'\"tnr\t\n\r, ()1é\U0001f3ae")


def apply(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_tuples(df.select(column_fn(col("value"))))]


def key_of(title):
    return format_key(lit(17), lit(4), lit("503"), title, lit("train"))


def test_clean_title(spark):
    cases = {
        "Far-Reef 2: Lost Coast": "far reef 2  lost coast",
        "Café™": "caf  ",
        "Cafe\u0301": "cafe ",
        "a\tb_c": "a b c",
        "İx": "i x",
        "\u212a\U0001f3ae": "k ",
        "": "",
        None: None,
    }
    assert apply(spark, clean_title, cases) == list(cases.values())
    assert apply(spark, clean_title, cases.values()) == list(cases.values())


def test_merged_title_preserves_titles_without_ascii_letters(spark):
    cases = {
        " Reef -- RUN!": "reef run",
        "2048!": "2048!",
        "ゲーム 2": "ゲーム 2",
        "": "",
    }
    assert apply(spark, merged_title, cases) == list(cases.values())


def test_formatted_keys_match_python_tuple_repr(spark):
    expected = [repr((17, 4, "503", title, "train")) for title in EDGE_CASE_TITLES]
    assert apply(spark, key_of, EDGE_CASE_TITLES) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(strategies.lists(SPECIAL_CHAR_TEXT, min_size=40, max_size=80))
def test_keys_round_trip_special_characters(spark, titles):
    keys = apply(spark, key_of, titles)
    assert [ast.literal_eval(key)[3] for key in keys] == titles
    assert apply(spark, lambda key: unquote(key_fields(key)[3]), keys) == titles


def test_long_title_is_parsed_without_truncation(spark):
    title = 'it\'s "long"\\' * 50_000
    [key] = apply(spark, key_of, [title])
    assert apply(spark, lambda key: unquote(key_fields(key)[3]), [key]) == [title]


def test_malformed_keys_parse_to_null(spark):
    # Synthetic keys, each malformed in one way.
    keys = [
        "(1, 2)",
        "(1, 2, 'u', 'g', 'train'",
        "(1, 2, 'u', 'g', 'train')\n",
        " (1, 2, 'u', 'g', 'train')",
        "(1,2, 'u', 'g', 'train')",
        "(-1, 2, 'u', 'g', 'train')",
        "(١, 2, 'u', 'g', 'train')",
        "(1234567890123456789, 2, 'u', 'g', 'train')",
        "(1, 2, 'u', 'g\\x41', 'train')",
        "(1, 2, 'u', 'g\\', 'train')",
        "(1, 2, 'u', 'it's', 'train')",
        "(1, 2, 'u', 'g', 'train', 'more')",
        "(1, 2, 'u', str(1), 'train')",
        "",
        None,
    ]
    assert apply(spark, key_fields, keys) == [None] * len(keys)


def test_power_of_four_floor_is_exact_at_boundaries(spark):
    cases = {
        None: 0,
        0: 0,
        1: 1,
        3: 1,
        4: 4,
        63: 16,
        64: 64,
        4**29 - 1: 4**28,
        4**29: 4**29,
    }
    assert apply(spark, power_of_four_floor, cases, "bigint") == list(cases.values())


def test_is_finite(spark):
    values = [0.0, -1e308, NAN, INFINITY, -INFINITY]
    assert apply(spark, is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.usefixtures("tight_limits")
def test_utc_date_and_hour_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    assert apply(spark, utc_date, timestamps, "timestamp") == [
        date(2024, 3, 1),
        date(1969, 12, 31),
    ]
    hours = [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]
    assert apply(spark, utc_hour_start, timestamps, "timestamp") == hours
