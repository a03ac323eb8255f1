"""Tests for row-level expressions against Python's own numeric and date handling."""

import hashlib
import random
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest

from tests.support import make_trips_df
from tripyard.functions import casts, dates, keys, payments, quoting
from tripyard.months import Month, months_in_years
from tripyard.operators.frames import create_literal_df
from tripyard.services import GREEN, get_service
from tripyard.sources import field_patterns


def evaluate(spark, expression, values, sql_type):
    df = create_literal_df(spark, zip(values), f"x {sql_type}")
    return [value for (value,) in df.selectExpr(expression).collect()]


def test_formats_doubles_as_shortest_plain_decimals(spark):
    rng = random.Random(1)
    values = [10.0, 0.5, -7.25, 0.0004, 0.001, 9999999.5, 1e7, 12345678.5, 1e-12, 1e15]
    for _ in range(2000):
        values.append(
            round(rng.uniform(-1, 1), rng.randint(1, 9)) * 10 ** rng.randint(-6, 9)
        )
    expected = [format(Decimal(repr(value + 0.0)).normalize(), "f") for value in values]
    assert (
        evaluate(spark, keys.to_canonical_string("x", "double"), values, "double")
        == expected
    )


def test_formats_extreme_doubles_with_fewest_significant_digits(spark):
    values = [
        2e23,
        -2.82879384806159e17,
        1e23,
        1.7976931348623157e308,
        -2.5e-300,
        1e7 + 0.1,
    ]
    expected = [format(Decimal(repr(value)).normalize(), "f") for value in values]
    assert (
        evaluate(spark, keys.to_canonical_string("x", "double"), values, "double")
        == expected
    )


def test_special_doubles_have_canonical_strings(spark):
    actual = evaluate(
        spark,
        keys.to_canonical_string("x", "double"),
        [nan, inf, -inf, -0.0, None],
        "double",
    )
    assert actual == ["NaN", "Infinity", "-Infinity", "0", None]


def test_fingerprint_hashes_key_columns_and_separator_prevents_collision(spark):
    trips = make_trips_df(
        spark, GREEN, {}, {"pulocationid": 41, "dolocationid": 7}, {"vendorid": None}
    )
    key_exprs = keys.key_columns_as_strings(GREEN, GREEN.layout)
    baseline, colliding, null_vendor = trips.selectExpr(
        keys.fingerprint(*key_exprs), keys.fingerprint(*key_exprs, separator="|")
    ).collect()
    concatenated = "2019-01-05 08:00:002019-01-05 08:10:00417101.5"
    assert (
        baseline[0]
        == colliding[0]
        == hashlib.md5(f"1{concatenated}".encode()).hexdigest()
    )
    assert null_vendor[0] == hashlib.md5(concatenated.encode()).hexdigest()
    assert baseline[1] != colliding[1]


def test_surrogate_key_distinguishes_null_positions(spark):
    pairs = [("1", "NULL"), ("NULL", "1"), ("NULL", "NULL"), ("1", "1")]
    actual = (
        spark.range(1)
        .selectExpr(*(keys.surrogate_key(*pair) for pair in pairs))
        .first()
    )
    assert None not in actual and len(set(actual)) == len(pairs)


@pytest.mark.parametrize(
    ("sql_type", "values", "expected"),
    [
        (
            "double",
            [2.0, -0.0, 1.5, nan, inf, 2.0**63, -(2.0**63)],
            [2, 0, *[None] * 4, -(2**63)],
        ),
        ("string", ["2", "2.0", ".0", "1.5", "x"], [2, 2, 0, None, None]),
        ("string", [str(2**53 + 1)], [2**53 + 1]),
        ("int", [7, None], [7, None]),
    ],
)
def test_to_integer_never_rounds(spark, sql_type, values, expected):
    assert (
        evaluate(spark, casts.to_integer("x", sql_type), values, sql_type) == expected
    )


def test_to_amount_rounds_half_up_and_returns_null_out_of_range(spark):
    actual = evaluate(
        spark,
        casts.to_amount("x"),
        [0.1, 1.0000000005, -2.5e-9, 1e29, nan, inf],
        "double",
    )
    assert actual == [
        Decimal("0.1"),
        Decimal("1.000000001"),
        Decimal("-3e-9"),
        None,
        None,
        None,
    ]


def test_payment_descriptions(spark):
    actual = evaluate(
        spark, payments.payment_type_description("x"), [1, 6, 0, 7, None], "bigint"
    )
    assert actual == ["Credit card", "Voided trip", "EMPTY", "EMPTY", "EMPTY"]


def test_date_range_includes_entire_end_date_unlike_timestamp_range(spark):
    times = [
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(2024, 3, 15),
        datetime(2024, 3, 15, 9),
    ]
    date_filter = dates.within_date_range("x", date(2024, 3, 1), date(2024, 3, 15))
    timestamp_filter = dates.between_timestamps(
        "x", datetime(2024, 3, 1), datetime(2024, 3, 15)
    )
    assert evaluate(spark, date_filter, times, "timestamp_ntz") == [False, True, True]
    assert evaluate(spark, timestamp_filter, times, "timestamp_ntz") == [
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "value", ["it's", "a\\b", "\\'", "two\nlines", "", "${user.name}", "{x}"]
)
def test_quoted_string_literal_round_trips(spark, value):
    assert spark.range(1).selectExpr(quoting.text(value)).first()[0] == value


def test_timestamp_pattern_accepts_only_valid_timestamps(spark):
    def is_valid(text):
        try:
            return bool(datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return False

    years = (0, 4, 400, 1900, 2000, 2019, 2020, 2096, 2100)
    texts = [
        f"{y:04}-{m:02}-{d:02} 00:00:00"
        for y in years
        for m in range(14)
        for d in range(33)
    ]
    texts += [f"{year:04}-02-29 23:59:59" for year in range(10_000)]
    texts += [
        f"2020-01-01 {time}"
        for time in ("24:00:00", "12:60:00", "12:00:62", "19:59:59")
    ]
    pattern = field_patterns.matches("x", field_patterns.TIMESTAMP)
    assert evaluate(spark, pattern, texts, "string") == [
        is_valid(text) for text in texts
    ]


def test_int32_pattern_accepts_only_values_in_range(spark):
    offsets = [0, *(sign * 10**power for power in range(11) for sign in (1, -1))]
    numbers = [
        boundary + offset for boundary in (0, 2**31 - 1, -(2**31)) for offset in offsets
    ]
    pattern = field_patterns.matches("x", field_patterns.INT32)
    for template in ("{}", "{}.00", "{:015}"):
        actual = evaluate(spark, pattern, map(template.format, numbers), "string")
        assert actual == [-(2**31) <= number < 2**31 for number in numbers]


def test_month_range_spans_year_boundary():
    months = Month(2019, 12).through(Month.parse("2020-02"))
    assert list(map(str, months)) == ["2019-12", "2020-01", "2020-02"]
    assert months[-1].last_day == date(2020, 2, 29)
    assert len(months_in_years([2020, 2019, 2020])) == 24


@pytest.mark.parametrize(
    "mistake",
    [
        lambda: Month(2019, 13),
        lambda: Month(2020, 1).through(Month(2019, 1)),
        lambda: get_service("blue"),
    ],
)
def test_rejects_invalid_months_and_services(mistake):
    with pytest.raises(ValueError):
        mistake()
