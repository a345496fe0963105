from __future__ import annotations

import hashlib
import hmac
import re
import sys
import unicodedata
from datetime import date, datetime
from functools import partial
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.errors import ParameterError
from tripmart.functions import dates, numbers, text
from tripmart.functions.dates import DayRange
from tripmart.functions.pseudonyms import Pseudonymizer


def apply(spark, function, *inputs):
    """Apply a column function to lists of strings, one list per column, and collect the results."""
    table = pa.table(
        {f"c{i}": pa.array(values, pa.string()) for i, values in enumerate(inputs)}
    )
    result_df = spark.createDataFrame(table).select(
        function(*map(F.col, table.column_names))
    )
    return result_df.toArrow().column(0).to_pylist()


def assert_cases(spark, function, cases: dict):
    assert dict(zip(cases, apply(spark, function, list(cases)))) == cases


@pytest.mark.parametrize("ansi", [True, False])
def test_ids_are_cleaned(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    unknown = dict.fromkeys([None, "nan", "NaN", "-inf", "financeiro"], 0)
    invalid = dict.fromkeys(
        ["", "abc", "Infinity", "1d", "0x10", "1e19", str(2**63), "7\n"]
    )
    valid = {
        "12.0": 12,
        "-7.9": -7,
        "2e3": 2000,
        " 148 ": 148,
        "+.5": 0,
        str(2**53 + 1): 2**53,
    }
    assert_cases(spark, numbers.clean_id, unknown | invalid | valid)


def test_parse_double_returns_finite_64_bit_values(spark):
    invalid = dict.fromkeys([None, "", "12,50", "NaN", "1e999", "1f", "1 2", "\t1"])
    assert_cases(
        spark,
        numbers.parse_double,
        invalid | {"1234567.89": 1234567.89, " -1E2 ": -100.0},
    )


def test_parses_money_and_integers(spark):
    money_cases = {
        " 184.5 ": "184.50",
        "-3": "-3.00",
        "1.234": None,
        "+1": None,
        "12345678901": None,
    }
    assert_cases(
        spark, lambda value: numbers.parse_money(value).cast("string"), money_cases
    )
    integer_cases = {"+42": 42, "-007": -7, "42.0": None, " 42": None, str(2**31): None}
    assert_cases(
        spark, lambda value: numbers.parse_integer(value, "int"), integer_cases
    )


def test_invalid_or_malformed_dates_parse_to_null(spark):
    invalid_dates = dict.fromkeys(
        ["2023-02-29", "01/04/2024", " 2024-04-01", "2024-04", "0000-01-01", ""]
    )
    assert_cases(
        spark, dates.parse_typed_day, invalid_dates | {"2024-4-1": date(2024, 4, 1)}
    )
    assert_cases(
        spark,
        dates.parse_day,
        invalid_dates | {"2024-4-1": None, "2024-02-29": date(2024, 2, 29)},
    )
    invalid_times = dict.fromkeys(
        ["2024-04-01 24:00", "2024-04-01 7:05", "2024-04-01 17:05:00"]
    )
    assert_cases(
        spark,
        dates.parse_minute,
        invalid_times | {"2024-03-10 02:30": datetime(2024, 3, 10, 2, 30)},
    )


def test_micros_between_ignores_daylight_saving(spark):
    starts = ["2024-01-01 10:00", "2024-03-10 01:00", "0001-01-01", None]
    ends = ["1990-01-01", "2024-03-10 02:30:00.000001", "9999-12-31", "2024-01-01"]
    expected = [-1072951200000000, 90 * dates.MINUTE + 1, 3652058 * dates.DAY, None]
    assert apply(spark, dates.micros_between, starts, ends) == expected


def test_floor_to_units_rounds_down(spark):
    cases = {"59999999": 0, "60000000": 1, "-1": -1}
    assert_cases(
        spark,
        lambda micros: dates.floor_to_units(micros.cast("bigint"), dates.MINUTE),
        cases,
    )


def test_day_ranges(spark):
    def collect_days(day_range: DayRange) -> list[date]:
        return [row[0] for row in spark.range(1).select(day_range.each_day()).collect()]

    leap_range = DayRange.of("2024-02-28", "2024-3-1")
    reversed_range = DayRange.of("2024-03-02", "2024-03-01")
    assert (
        collect_days(leap_range)
        == list(leap_range)
        == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    )
    assert collect_days(reversed_range) == list(reversed_range) == []
    assert DayRange.day_before("2024-01-01") == DayRange.of("2023-12-31")
    assert DayRange.day_after("2024-01-01") == DayRange.of("2024-01-02")


@given(st.dates())
def test_parse_date_param_accepts_padded_and_unpadded_dates(day):
    unpadded = f"{day.year:04d}-{day.month}-{day.day}"
    assert (
        dates.parse_date_param(unpadded)
        == dates.parse_date_param(day.isoformat())
        == dates.parse_date_param(day)
        == day
    )


@pytest.mark.parametrize(
    "value", ["ontem", "2024-02-30", "01/04/2024", None, datetime(2024, 4, 1)]
)
def test_parse_date_param_rejects_invalid_values(value):
    with pytest.raises(ParameterError, match="date"):
        dates.parse_date_param(value)


def test_matches_pattern_agrees_with_equivalent_regex(spark):
    def reference_match(value: str, pattern: str) -> bool:
        tokens = re.findall(r"\\.|.", pattern)
        wildcards = {"_": ".", "%": ".*", "\\": "(?!)"}
        return bool(
            re.fullmatch(
                "".join(wildcards.get(t) or re.escape(t[-1]) for t in tokens), value
            )
        )

    strings = [
        "".join(chars)
        for length in range(4)
        for chars in product("Ss_%\\", repeat=length)
    ]
    pairs = list(product(strings[:31], strings))
    assert apply(spark, text.matches_pattern, *zip(*pairs)) == [
        reference_match(*pair) for pair in pairs
    ]


def test_name_normalization_follows_unicode_nfd(spark):
    def reference_normalize(name: str) -> str | None:
        base_chars = [
            c
            for c in unicodedata.normalize("NFD", name)
            if unicodedata.category(c)[0] != "M"
        ]
        return re.sub("[^A-Z]+", " ", "".join(base_chars).upper()).strip() or None

    # Limit the input to Unicode 3.2 characters, which are old enough for Java and Python to agree.
    category = unicodedata.ucd_3_2_0.category
    assigned = [
        c
        for c in map(chr, range(sys.maxunicode))
        if category(c) not in ("Cn", "Cs", "Co")
    ]
    names = [f"a{character}b" for character in assigned] + [
        "  João  d'Ávila ",
        "123",
        "",
    ]
    assert apply(spark, text.tidy_name, names) == [
        reference_normalize(name) for name in names
    ]


# These are dummy secrets used only by this test.
@pytest.mark.parametrize("secret", ["short secret", "long secret " * 9])
def test_tokens_are_hmacs(spark, secret):
    tokenize = partial(Pseudonymizer(spark, secret).token, "card")
    tokens = apply(spark, tokenize, ["12", "1", "1"], ["3", "23", None])
    message = b'["card","12","3"]'
    assert tokens[0] == hmac.new(secret.encode(), message, hashlib.sha256).hexdigest()
    assert tokens[1] not in (tokens[0], None) and tokens[2] is None
