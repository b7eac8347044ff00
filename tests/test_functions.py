import math
import sys
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from skyledger.functions import dates, geo, keys, text
from tests.support import make_df, collect_sorted_rows


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [result for _, result in collect_sorted_rows(df, "place", expression)]


def test_date_validation_matches_gregorian_calendar(spark):
    def expected_day_key(year, month, day):
        try:
            return f"{date(year, month, day):%Y%m%d}" if year >= 1000 else None
        except (TypeError, ValueError):
            return None

    years = [None, 999, 1000, 1900, 2000, 2007, 2008, 9999, 10000]
    date_parts = list(product(years, range(14), [None, 0, 1, *range(28, 33)]))
    df = dates.with_date_keys(
        make_df(spark, "year int, month int, day int", date_parts)
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            df, "year", "month", "day", "day_key", dates.has_invalid_date()
        )
    }
    assert actual == {
        ymd: (expected_day_key(*ymd), expected_day_key(*ymd) is None)
        for ymd in date_parts
    }


def test_parse_day_key_requires_exact_format(spark):
    inputs = [
        "20080229",
        "20070229",
        "2007011",
        "20070101\n",
        " 20070101",
        "09990101",
        "２００７０１０１",
        None,
    ]
    assert evaluate(spark, "string", inputs, dates.parse_day_key(F.col("value"))) == [
        date(2008, 2, 29),
        *[None] * 7,
    ]


def test_valid_hhmm_from_0000_to_2400_converts_to_minutes(spark):
    minutes = F.when(dates.is_valid_hhmm("value"), dates.hhmm_to_minutes("value"))
    hhmm_values = [0, 59, 905, 2400, 60, 2401, -1, None]
    assert evaluate(spark, "int", hhmm_values, minutes) == [
        0,
        59,
        545,
        1440,
        None,
        None,
        None,
        None,
    ]


def test_next_month_rolls_over_at_year_end(spark):
    assert evaluate(
        spark, "int", [200711, 200712], dates.next_month(F.col("value"))
    ) == [200712, 200801]


def test_ceil_to_minute_rounds_timestamps_up():
    assert dates.ceil_to_minute(datetime(1970, 1, 1, 0, 1)) == 1
    assert dates.ceil_to_minute(datetime(1970, 1, 1, 0, 1, 1)) == 2
    assert dates.ceil_to_minute(datetime(1969, 12, 31, 23, 58, 30)) == -1


def test_strip_whitespace_matches_python_strip(spark):
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    padded = [
        f"{text.WHITESPACE}a \t b{text.WHITESPACE}",
        "\u200ba",
        text.WHITESPACE,
        None,
    ]
    assert evaluate(spark, "string", padded, text.strip_whitespace("value")) == [
        "a \t b",
        "\u200ba",
        "",
        None,
    ]


def test_parse_strict_int_accepts_only_plain_integers(spark):
    inputs = [
        "7",
        "-007",
        "-2147483648",
        "2147483648",
        "+7",
        " 7",
        "7\n",
        "7.0",
        "12:05",
        "-",
        "",
        "NA",
    ]
    assert evaluate(spark, "string", inputs, text.parse_strict_int(F.col("value"))) == [
        7,
        -7,
        -(2**31),
        *[None] * 9,
    ]


def test_parse_strict_decimal_accepts_only_plain_decimals(spark):
    inputs = ["-12.50", "3", "1e3", ".5", "5.", "NaN", "1d"]
    assert evaluate(
        spark, "string", inputs, text.parse_strict_decimal(F.col("value"))
    ) == [-12.5, 3.0, *[None] * 5]


def test_rank_labels_are_zero_padded_without_truncation(spark):
    assert evaluate(
        spark, "int", [1, 10, 123456, None], keys.rank_label(F.col("value"))
    ) == [
        "00001",
        "00010",
        "123456",
        None,
    ]


def test_great_circle_distance_handles_date_line_and_antipode(spark):
    miles = geo.great_circle_miles(F.lit(0.0), F.lit(179.5), F.lit(0.0), F.col("value"))
    miles_per_degree = math.radians(geo.EARTH_RADIUS_MILES)
    actual = evaluate(spark, "double", [179.5, -179.5, -0.5, None], miles)
    assert actual == pytest.approx([0, miles_per_degree, 180 * miles_per_degree, None])
