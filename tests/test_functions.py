"""Edge case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from lendmark import feeds
from lendmark.functions import keys, numbers, parsing, periods
from lendmark.operators.snapshots import with_key_parts

PARSER_CASES = {
    parsing.parse_amount: {
        " 007.5 ": Decimal("7.5"),
        "0": 0,
        "1e3": None,
        "-1": None,
        "5\n": None,
    },
    parsing.parse_reading: {
        "-0.000001": Decimal("-0.000001"),
        ".": None,
        "1,2": None,
        "NaN": None,
    },
    parsing.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
    },
    parsing.loan_date: {
        "2/9/2024": date(2024, 2, 9),
        "29/2/2024": None,
        "1899-12-31": None,
    },
    parsing.compact_date: {
        "20240229": date(2024, 2, 29),
        "00000101": None,
        "2024": None,
    },
    parsing.utc_time: {
        "2026-03-08T04:30:00+02:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "noon": None,
    },
}


def _apply_to_values(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parsers_accept_only_supported_formats(spark, reader):
    expected = {**PARSER_CASES[reader], "": None, None: None}
    assert _apply_to_values(spark, reader, expected) == expected


def test_only_monthly_periods_parse_and_strict_parser_raises_on_invalid_month(spark):
    def parse_lenient(period):
        return parsing.parse_period_date(lit("2026"), period)

    def parse_strict(period):
        return parsing.parse_period_date_strict(lit("2026"), period)

    expected = {"M01": date(2026, 1, 1), "M13": None, "Q01": None, "m01": None}
    assert _apply_to_values(spark, parse_strict, expected) == expected
    assert _apply_to_values(spark, parse_lenient, [*expected, "M14"]) == {
        **expected,
        "M14": None,
    }
    with pytest.raises(PySparkException, match="cannot date period M14"):
        _apply_to_values(spark, parse_strict, ["M14"])


def test_fiscal_year_starts_in_october(spark):
    expected = {date(2025, 9, 30): 2025, date(2025, 10, 1): 2026}
    assert _apply_to_values(spark, periods.fiscal_year, expected, "date") == expected


def test_plain_decimal_formats_without_exponent_or_trailing_zeros(spark):
    expected = {
        0.0: "0",
        100.0: "100",
        1e-5: "0.00001",
        3 / 2**20: "0.00000286102294921875",
    }
    assert (
        _apply_to_values(spark, numbers.plain_decimal, expected, "double") == expected
    )


def test_loan_object_key_round_trips(spark):
    pull_date = date(2026, 5, 4)

    def round_trip(stem):
        folder = keys.loan_folder(stem)
        extension = keys.loan_extension(stem)
        key = keys.build_loan_key(
            folder, stem, lit("251231"), lit(pull_date), extension
        )
        parsed_df = with_key_parts(
            spark.range(1).select(key.alias("object_key")), *keys.KEY_FORMATS
        )
        return parsed_df.drop("object_key").first()

    assert {
        stem: round_trip(lit(stem)) for stem in ["foia_504_x", "a_dictionary", "Upper"]
    } == {
        "foia_504_x": (feeds.LOANS, "foia_504_x", date(2025, 12, 31), pull_date, "csv"),
        "a_dictionary": (
            feeds.DICTIONARY,
            "a_dictionary",
            date(2025, 12, 31),
            pull_date,
            "xlsx",
        ),
        "Upper": (None,) * 5,
    }
