"""Tests for text cleaning, type conversions, date expressions and business rules. Malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from registry_lake.functions.conversions import parse_date, parse_int, parse_money
from registry_lake.functions.stamps import (
    month_end,
    month_label,
    month_start,
    timestamp_literal,
    time_bucket,
)
from registry_lake.functions.text import (
    clean_columns,
    squeeze_name,
    strip_mask,
    to_ascii,
    trim_space,
)
from registry_lake.rules import DEFAULT_RULES, Rules

VALID_MONEY = {
    "000000001000,50": "1000.50",
    "1,005": "1.01",
    "-1,005": "-1.01",
    "1500.75": "1500.75",
    ",5": "0.50",
    "5.": "5",
    "+1E+2": "100",
    "0e99": "0",
    "1e-999999999": "0",
    "999999999999999999,994": "999999999999999999.99",
}
INVALID_MONEY = [
    "1.000,50",
    "999999999999999999,995",
    "1e2147483647",
    "1e",
    ".",
    "",
    " 1",
    "1\n",
    "NaN",
    "١٢",
    None,
]
CASES = [
    (
        parse_money,
        {text: Decimal(value) for text, value in VALID_MONEY.items()}
        | dict.fromkeys(INVALID_MONEY),
    ),
    (
        parse_int,
        {"+049": 49, "-2147483648": -(2**31)}
        | dict.fromkeys(["2147483648", "20.0", "206-2", " 1", "", "-"]),
    ),
    (
        parse_date,
        {
            "20200229": date(2020, 2, 29),
            "0001-01-01": date.min,
            "15821010": date(1582, 10, 10),
        },
    ),
    (
        parse_date,
        dict.fromkeys(
            [
                "20210229",
                "00000101",
                "2019",
                "2020-1-2",
                "2020-0102",
                "20200101\n",
                "",
                None,
            ]
        ),
    ),
    (
        trim_space,
        {"\xa0\tAÇÃO \x1f\x85": "AÇÃO", "A \n B": "A \n B", " ": "", None: None},
    ),
    (to_ascii, {" JOÃO ": "JOO", "Ã A": "A", "Ã": "", None: None}),
    (strip_mask, {"***123456**": "123456", "* A *": "A", "***": "", None: None}),
    (squeeze_name, {"ana   luz ": "ANA LUZ ", "é": "é"}),
    (
        DEFAULT_RULES.size_label,
        {"03": "Médio Porte"} | dict.fromkeys(["3", "05", None], "Desconhecido"),
    ),
    (
        DEFAULT_RULES.is_foreign,
        {"BRA": False, "BRASIL": False, "brasil": True, "": True, None: None},
    ),
    (Rules(domestic_countries=("105",)).is_foreign, {"105": False, "BRA": True}),
]


def apply_to_values(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function, expected", CASES)
def test_known_values(spark, settings, ansi, function, expected):
    settings({"spark.sql.ansi.enabled": ansi})
    assert apply_to_values(spark, function, expected) == expected


@hypothesis.settings(max_examples=8, deadline=None, database=None)
@hypothesis.given(st.lists(st.text(st.characters(codec="latin-1")), min_size=40))
def test_cleaners_match_python_and_are_idempotent(spark, texts):
    def keep_printable_ascii(text):
        return "".join(character for character in text if " " <= character <= "~")

    def apply_cleaners(value):
        return array(
            trim_space(value),
            to_ascii(value),
            strip_mask(value),
            strip_mask(strip_mask(to_ascii(value))),
        )

    for text, results in apply_to_values(spark, apply_cleaners, texts).items():
        unmasked = keep_printable_ascii(text.replace("*", "")).strip()
        assert results == [
            text.strip(),
            keep_printable_ascii(text).strip(),
            unmasked,
            unmasked,
        ]


def test_clean_columns_preserves_non_string_columns(spark):
    df = spark.createDataFrame(
        [(" É a", 7, " b ")], "first string, number int, second string"
    )
    assert tuple(clean_columns(df, to_ascii).first()) == ("a", 7, "b")


def test_month_includes_last_microsecond(spark):
    timestamp = timestamp_literal(datetime(2025, 12, 31, 23, 59, 59, 999999))
    row = (
        spark.range(1)
        .select(month_label(timestamp), month_start(timestamp), month_end(timestamp))
        .first()
    )
    assert tuple(row) == ("2025_12", date(2025, 12, 1), date(2026, 1, 1))


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 29),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1, 0, 29, 59),
    ]
    assert tuple(
        spark.range(1)
        .select(*(time_bucket(timestamp_literal(ts), 30) for ts in timestamps))
        .first()
    ) == (-2, -1, 0)


def test_is_target_never_returns_null(spark):
    df = spark.createDataFrame(
        [("03", 2), ("03", 1), ("3", 2), (None, 2)], "code string, partners int"
    )
    flags = df.select(DEFAULT_RULES.is_target(df.code, df.partners)).collect()
    assert [flag for (flag,) in flags] == [True, False, False, False]
