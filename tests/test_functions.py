"""Edge-case tests for column functions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tillstream.functions import dates, text
from tillstream.functions.money import exact_total


def check(spark, column_fn, data_type: str, cases: dict) -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_floor_division_is_exact_for_any_bigint(spark):
    numbers = [0, 9, 10, -1, -10, -11, 2**63 - 1, -(2**63)]
    check(
        spark, lambda n: dates.floor_div(n, 10), "long", {n: n // 10 for n in numbers}
    )


def test_epoch_seconds_are_read_as_utc(spark):
    timestamps = {
        0: "1970-01-01 00:00:00",
        -1: "1969-12-31 23:59:59",
        1710037800: "2024-03-10 02:30:00",
        2**31 - 1: "2038-01-19 03:14:07",
        -(2**31): "1901-12-13 20:45:52",
    }
    check(spark, dates.epoch_text, "int", {**timestamps, None: None})
    days = {
        seconds: date.fromisoformat(value[:10]) for seconds, value in timestamps.items()
    }
    check(spark, dates.epoch_date, "int", days)


def test_year_extraction_requires_valid_timestamp_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "2000-02-29 00:00:00", "0001-01-01 00:00:00"]
    invalid = [
        "1900-02-29 00:00:00",
        "2024-04-31 00:00:00",
        "2024-13-01 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00\n",
        " 2024-01-01 00:00:00",
        "2024-01-01",
        "２０２４-01-01 00:00:00",
        None,
    ]
    cases = {value: int(value[:4]) for value in valid} | dict.fromkeys(invalid)
    check(spark, dates.year_of_text, "string", cases)


def test_epoch_seconds_are_parsed_from_date_strings_and_milliseconds(spark):
    parseable = {
        "1704067200": 1704067200,
        "-1": -1,
        "1704067200999": 1704067200,
        "2147483648": 2147483,
        "17040672000": 17040672,
        "20150304": 1425427200,
        "-100000000001": -100000001,
        "2024-03-10T02:30:00": 1710037800,
        "2024-03-10 02:30:00Z": 1710037800,
    }
    out_of_range = ["9999999999999", "2040-01-01 00:00:00"]
    unparseable = [
        "20150230",
        "2023-02-29T00:00:00",
        "2024-03-10T02:30:00+01:00",
        "1.5",
        "",
        None,
    ]
    cases = parseable | dict.fromkeys(out_of_range + unparseable)
    check(spark, dates.epoch_seconds_of_text, "string", cases)


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    ages = {
        date(2000, 2, 28): None,
        date(2000, 2, 29): 0,
        date(2010, 2, 28): 9,
        date(2010, 3, 1): 10,
        date(2020, 2, 29): 20,
    }
    check(
        spark,
        lambda as_of: dates.age_in_years(F.lit(date(2000, 2, 29)), as_of),
        "date",
        ages,
    )


def test_customer_key_is_trimmed_and_ascii_lowercased_email(spark):
    cases = {
        " A.B@x ": "a.b@x",
        "ÉA@x": "Éa@x",
        "\ta b": "\ta b",
        "  ": None,
        "": None,
        None: None,
    }
    check(spark, text.customer_of, "string", cases)


def test_phone_normalization_keeps_only_ascii_digits(spark):
    check(
        spark, text.phone_digits, "string", {"+01-2 ٣": "012", "n/a": None, None: None}
    )


def test_only_plain_decimal_strings_are_parsed_as_numbers(spark):
    valid = {"07": 7.0, " -2.5e1 ": -25.0, "+.5": 0.5, "5.": 5.0}
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1f", "0x1p3", "\t1", "1\n", ".", "1e", "", None]
    )
    check(spark, text.decimal_number, "string", valid | invalid)


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2], 0.3),
        ([0.01] * 1000 + [999999999999.99, -999999999999.99], 10.0),
        ([1.005, -0.004, None], 1.01),
        ([-0.125, 0.375], 0.25),
        ([1e17, 0.01, -1e17], 0.01),
        ([9e16] * 200, 1.8e19),
        ([1e300, 5.0], 1e300),
        ([1e300, 5.0, -1e300], 5.0),
        ([None], None),
    ],
)
def test_exact_total_sums_all_amounts_with_cent_precision(spark, amounts, total):
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    assert df.agg(exact_total(F.col("amount"))).first()[0] == total
