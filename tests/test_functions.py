"""Tests that compare column expressions with plain Python equivalents."""

import re
from datetime import datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies

from footfall.functions import clock, fractions, parsing
from footfall.functions.columns import is_in
from footfall.operators.distribution import unpivot_bands, count_bands
from footfall.sources.tables import literal_table
from tests.comparing import rows_of


def evaluate(spark, expression, texts):
    df = literal_table(spark, {"text": "string"}, [{"text": text} for text in texts])
    return [row[0] for row in df.selectExpr(expression).collect()]


ID_TOKENS = strategies.one_of(
    strategies.integers(-(2**63) - 2, 2**63 + 2).map(str),
    strategies.text("0123456789+- .e\n٣", max_size=4),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(ID_TOKENS, min_size=1, max_size=6), min_size=30, max_size=60
    )
)
def test_id_list_keeps_only_valid_bigint_tokens(spark, token_lists):
    def parse_ids(tokens):
        numbers = (int(token) for token in tokens if re.fullmatch("[+-]?[0-9]+", token))
        return [number for number in numbers if -(2**63) <= number < 2**63]

    assert evaluate(spark, parsing.id_list("text"), map(",".join, token_lists)) == list(
        map(parse_ids, token_lists)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_requires_valid_value_and_exact_format(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    expected = {
        "2024-02-29 7:05:09": datetime(2024, 2, 29, 7, 5, 9),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 0:00:00": datetime.min,
        **dict.fromkeys(
            [
                "2023-02-29 7:05:09",
                "2024-2-29 7:05:09",
                "2024-02-29 7:5:09",
                "2024-02-29 24:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-02-29 7:05:09Z",
                " 2024-02-29 7:05:09",
                "2024-02-29 7:05:09\n",
                "2024-02-29",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, parsing.parse_timestamp("text"), expected) == list(
        expected.values()
    )


def test_epoch_conversions_ignore_time_zone_and_support_pre_1970_dates(spark):
    epoch_expr = clock.to_epoch_seconds(parsing.parse_timestamp("text"))
    texts = [
        "2024-03-10 2:59:59",
        "2024-11-03 1:30:00",
        "1969-12-31 23:59:59",
        "9999-12-31 23:59:59",
    ]
    timestamps = [datetime.strptime(text, "%Y-%m-%d %H:%M:%S") for text in texts]
    assert evaluate(spark, epoch_expr, texts) == [
        (ts - datetime(1970, 1, 1)).total_seconds() for ts in timestamps
    ]
    assert evaluate(spark, clock.epoch_to_date(epoch_expr), texts) == [
        ts.date() for ts in timestamps
    ]
    hour_expr = clock.epoch_to_timestamp(clock.floor_to(epoch_expr, clock.HOUR))
    assert evaluate(spark, hour_expr, texts) == [
        ts.replace(minute=0, second=0) for ts in timestamps
    ]


def test_json_parsing_requires_single_well_formed_object(spark):
    field_expr = parsing.parse_json_object("text", {"a": "STRING"}) + ".a"
    assert evaluate(
        spark, field_expr, [' {"a":"x"} ', '{"a":1,"a":[2]}', '{"A":1}']
    ) == ["x", "[2]", None]
    invalid = [
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1}],"seal":0}',
        "{'a':1}",
        '{"a":NaN}',
        '[{"a":1}]',
        '{"a":1',
        None,
    ]
    assert evaluate(spark, field_expr, invalid) == [None] * len(invalid)


def test_is_in_prevents_sql_injection(spark):
    values = ["') OR true --", "${env:HOME}", "back\\slash", "", None]
    assert evaluate(spark, is_in("text", values), [*values, "other"]) == [True] * len(
        values
    ) + [False]
    assert evaluate(spark, is_in("text", []), ["other"]) == [False]


def test_rounded_ratio_rounds_half_up_exactly(spark):
    ratio_exprs = (
        fractions.rounded_ratio(num, denom)
        for num, denom in [("29", "200"), ("1", "3"), ("0", "0")]
    )
    assert tuple(spark.range(1).selectExpr(*ratio_exprs).first()) == (0.15, 0.33, None)


def test_fraction_digits_orders_values_beyond_double_precision(spark):
    small = Fraction(10**15 - 2, 10**15 - 1)
    large = Fraction(10**15 - 1, 10**15)
    assert float(small) == float(large)
    digit_exprs = (
        fractions.fraction_digits(f"{frac.numerator}L", f"{frac.denominator}L")
        for frac in (small, large)
    )
    small_digits, large_digits = (
        tuple(spark.range(1).selectExpr(*exprs).first()) for exprs in digit_exprs
    )
    assert small_digits < large_digits


def test_band_bounds_are_inclusive(spark):
    durations = [
        None,
        0,
        1,
        3,
        4,
        6,
        7,
        9,
        10,
        30,
        31,
        60,
        61,
        180,
        181,
        600,
        601,
        1800,
        1801,
        10**9,
    ]
    depths = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 10**9]
    rows = [{"visit_length": value} for value in durations] + [
        {"step_length": value} for value in depths
    ]
    sessions_df = literal_table(
        spark, {"visit_length": "bigint", "step_length": "bigint"}, rows
    )
    assert (
        rows_of(unpivot_bands(count_bands(sessions_df)), "sessions", "session_count")
        == [(2, len(rows))] * 15
    )
