import re
import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col

from indexledger.functions.arrays import array_median, median_absolute_deviation
from indexledger.functions.dates import (
    date_as_text,
    date_in_file_name,
    format_session_date,
    parse_session_date,
)
from indexledger.functions.names import name_key
from indexledger.functions.numbers import parse_decimal_comma, parse_grouped_integer
from indexledger.session import session_setting
from tests.support import make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with session_setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


def test_parse_grouped_integer(spark, any_ansi_mode):
    cases = {
        "4.394.245.879": 4394245879,
        "1.2.3": 123,
        "-007": -7,
        "9.223.372.036.854.775.807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        **dict.fromkeys(["-", "2,541", "+5", " 5", "5\n", "٣", "", ".", None]),
    }
    assert evaluate(spark, parse_grouped_integer, cases) == list(cases.values())


def test_parse_decimal_comma(spark, any_ansi_mode):
    cases = {
        "2,541": 2.541,
        "2,5": 2.5,
        "100": 100.0,
        "-1.234,567": -1234.567,
        "2.5": 25.0,
        **dict.fromkeys([",5", "5,", "1,2,3", "1e3", "NaN", "2,5%", "2,5 ", "", None]),
    }
    assert evaluate(spark, parse_decimal_comma, cases) == list(cases.values())


def test_parse_session_date_requires_valid_date_in_exact_format(spark, any_ansi_mode):
    cases = {
        "14-03-2025": date(2025, 3, 14),
        "29-02-2024": date(2024, 2, 29),
        "01-01-0001": date.min,
        "10-10-1582": date(1582, 10, 10),
        **dict.fromkeys(
            ["29-02-2025", "2025-03-14", "4-3-2025", "14-03-25", "01-01-0000", None]
        ),
        **dict.fromkeys(
            ["14/03/2025", "14-03-2025 ", "14-03-2025\n", "00-03-2025", "NaT", ""]
        ),
    }
    assert evaluate(spark, parse_session_date, cases) == list(cases.values())


def test_session_date_format_and_parse_round_trip(spark):
    dates = [date(2025, 2, 3), date(987, 12, 31), date.max]
    formatted = evaluate(spark, format_session_date, dates, "date")
    assert (
        formatted
        == ["03-02-2025", "31-12-0987", "31-12-9999"]
        == list(map(date_as_text, dates))
    )
    assert evaluate(spark, parse_session_date, formatted) == dates


def test_date_in_file_name(spark):
    keys = ["IDX/14-03-2024.parquet", "14-03-2024.parquet", "IDX/latest.parquet", ""]
    assert (
        evaluate(spark, date_in_file_name, keys) == [date(2024, 3, 14)] * 2 + [None] * 2
    )


def test_name_key_equals_unicode_decomposition_for_every_character(spark):
    decomposable = "".join(
        filter(unicodedata.decomposition, map(chr, range(sys.maxunicode)))
    )
    names = [decomposable, "Energética S/A ", "ENERGÉTICA s.a.", "øß-ı", ""]
    expected = [
        re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", n)).upper()
        for n in names
    ]
    assert evaluate(spark, name_key, names) == expected


def test_array_median_and_deviation(spark):
    arrays = [[5], [9, 1, 2], [4, 1, 2, 10], [2**63 - 1] * 2, []]
    medians = evaluate(spark, array_median, arrays, "array<long>")
    deviations = evaluate(
        spark,
        lambda a: median_absolute_deviation(a, array_median(a)),
        arrays,
        "array<long>",
    )
    assert medians == [5, 2, 3, 2.0**63, None]
    assert deviations == [0, 1, 1.5, 0, None]
