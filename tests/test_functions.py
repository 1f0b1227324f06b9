import re
import sys
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from nightmart.clock import days_between, report_day
from nightmart.functions import dates, text
from nightmart.functions.numbers import coerce_integer, money_total
from tests.tables import at, create_df


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


def coerce(spark, values, data_type):
    source_type = create_df(spark, f"value {data_type}", []).schema["value"].dataType
    return apply_column_function(
        spark, lambda value: coerce_integer(value, source_type), values, data_type
    )


@pytest.mark.parametrize(
    ("clean", "expected"),
    [
        (text.clean_letters, ["Dr Jos ONeil", "Jl Mawar  RT"]),
        (text.clean_alphanumeric, ["Dr Jos ONeil2", "Jl Mawar 12 RT3"]),
        (text.clean_address, ["Dr. Jos ONeil2", "Jl. Mawar 12, RT3"]),
    ],
)
def test_cleaning_removes_disallowed_characters_without_trimming(
    spark, clean, expected
):
    # The name and address are synthetic test data.
    values = ["Dr. José O'Neil-2", "Jl. Mawar #12, RT/3", " a\xa0b\x1cc_ ", "@#!", None]
    assert apply_column_function(spark, clean, values) == [
        *expected,
        " a\xa0b\x1cc ",
        "",
        None,
    ]


def test_clean_letters_keeps_only_ascii_letters_and_unicode_whitespace(spark):
    all_chars = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    )
    (cleaned,) = apply_column_function(spark, text.clean_letters, [all_chars])
    assert cleaned == "".join(
        c for c in all_chars if c.isspace() or (c.isascii() and c.isalpha())
    )


@settings(max_examples=10, deadline=None, database=None)
@given(values=st.lists(st.text(), min_size=20, max_size=40))
def test_clean_address_is_idempotent(spark, values):
    cleaned = apply_column_function(spark, text.clean_address, values)
    assert apply_column_function(spark, text.clean_address, cleaned) == cleaned
    assert all(re.fullmatch(r"[A-Za-z0-9.,\s]*", value) for value in cleaned)


def test_normalizes_emails_and_phone_numbers(spark):
    # The contact details are synthetic test data.
    emails = [" A@X.example ", "\tÉ@x.example", "  ", None]
    assert apply_column_function(spark, text.comparable_email, emails) == [
        "a@x.example",
        emails[1],
        None,
        None,
    ]
    phones = ["+1 (234) 567", "123456", "123456٧", None]
    assert apply_column_function(spark, text.comparable_phone_number, phones) == [
        "1234567",
        None,
        None,
        None,
    ]


def test_coerce_integer_parses_numeric_strings_exactly(spark, either_ansi_mode):
    cases = {
        "12": 12,
        " 0012\t\n\x0b": 12,
        "12.0": 12,
        "12.": 12,
        "+1.2E3": 1200,
        ".5e1": 5,
        "1200e-2": 12,
        "0.00120e4": 12,
        "-0": 0,
        "0e99999999999999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808E18": -(2**63),
        "1" + "0" * 60 + "e-59": 10,
    }
    assert coerce(spark, list(cases), "string") == list(cases.values())


def test_coerce_integer_returns_null_for_non_numeric_strings(spark, either_ansi_mode):
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "NaN",
        "inf",
        "1,000",
        "12-34",
        "1.2.3",
        "12d",
    ]
    invalid += ["٣", "12\x85", "\xa012", "0x1F", "1 2"]
    assert coerce(spark, invalid, "string") == [None] * len(invalid)


def test_coerce_integer_handles_numeric_types(spark, either_ansi_mode):
    assert coerce(spark, [12.0, 2.0**62, float("nan"), None], "double") == [
        12,
        2**62,
        None,
        None,
    ]
    assert coerce(spark, [Decimal("12.00"), None], "decimal(9,2)") == [12, None]
    assert coerce(spark, [12, None], "int") == [12, None]


@pytest.mark.parametrize(
    ("value", "data_type"),
    [
        ("12.5", "string"),
        ("1." + "0" * 50 + "1", "string"),
        ("1e-400", "string"),
        ("9223372036854775808", "string"),
        ("1e99999999999999999999", "string"),
        (12.5, "double"),
        (2.0**63, "double"),
        (float("inf"), "double"),
    ],
)
def test_coerce_integer_raises_on_fraction_or_overflow(
    spark, either_ansi_mode, value, data_type
):
    with pytest.raises(Exception, match="Not a whole 64-bit number"):
        coerce(spark, [value], data_type)


def test_money_total_returns_zero_for_all_nulls(spark):
    total = partial(money_total, as_type=DecimalType(28, 2))
    assert apply_column_function(spark, total, [None, None], "decimal(18,2)") == [
        Decimal("0.00")
    ]


def test_parse_timestamp_does_not_convert_time_zones(spark, either_ansi_mode):
    values = ["2024-01-15", "2023-03-12T02:30:00.000001", "", None]
    expected = [at("2024-01-15"), at("2023-03-12 02:30:00.000001"), None, None]
    assert apply_column_function(spark, dates.parse_timestamp, values) == expected
    assert (
        apply_column_function(spark, dates.parse_timestamp, expected, "timestamp_ntz")
        == expected
    )
    assert apply_column_function(
        spark, dates.parse_timestamp, [date(2024, 1, 15)], "date"
    ) == [at("2024-01-15")]


@pytest.mark.parametrize("value", ["nope", "2024-02-30", "2024", "today", " "])
def test_parse_timestamp_raises_on_invalid_date(spark, either_ansi_mode, value):
    with pytest.raises(Exception, match="Not a date"):
        apply_column_function(spark, dates.parse_timestamp, [value])


def test_strict_day_accepts_only_valid_iso_dates(spark, either_ansi_mode):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T00",
        "0000-01-01",
    ]
    assert apply_column_function(spark, dates.strict_day, invalid) == [None] * len(
        invalid
    )
    assert apply_column_function(spark, dates.strict_day, ["2024-02-29"]) == [
        date(2024, 2, 29)
    ]


def test_seconds_between_ignores_daylight_saving(spark):
    start = dates.timestamp_literal(at("2023-03-12 01:00:00.5"))
    ends = [at("2023-03-12 02:30:00"), at("2023-03-12 04:00:00.5")]
    seconds = apply_column_function(
        spark, lambda end: dates.seconds_between(start, end), ends, "timestamp_ntz"
    )
    assert seconds == [5399, 10800]


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    timestamps = [
        at("1969-12-31 23:59:59.5"),
        at("1970-01-01"),
        at("1970-01-01 00:29:59.999999"),
    ]
    half_hour = timedelta(minutes=30)
    buckets = apply_column_function(
        spark,
        lambda value: dates.time_bucket(value, half_hour),
        timestamps,
        "timestamp_ntz",
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1]


def test_report_day_is_day_before_run():
    assert report_day(at("2024-03-01 00:00:00")) == date(2024, 2, 29)


def test_days_between_rejects_reversed_range():
    assert len(days_between(date(2024, 1, 1), date(2024, 1, 15))) == 15
    with pytest.raises(ValueError, match="lies before"):
        days_between(date(2024, 1, 2), date(2024, 1, 1))
