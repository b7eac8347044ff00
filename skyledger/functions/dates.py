"""Helpers for calendar dates, ``hhmm`` times and timezone-naive epoch minutes (minutes since 1970-01-01)."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

_VALID_DATE_SQL = """
    year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1 AND day <= CASE
        WHEN month IN (4, 6, 9, 11) THEN 30
        WHEN month <> 2 THEN 31
        WHEN year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0) THEN 29
        ELSE 28 END
"""


def has_valid_date() -> Column:
    """Check whether ``year``, ``month`` and ``day`` form a Gregorian date with a four-digit year; may return null."""
    return F.expr(_VALID_DATE_SQL)


def has_invalid_date() -> Column:
    """Return the null-safe negation of ``has_valid_date``: true if any date component is null."""
    return F.expr(f"({_VALID_DATE_SQL}) IS NOT TRUE")


def is_on_date(target: date) -> Column:
    """Check whether ``year``, ``month`` and ``day`` match the target date."""
    return (
        (F.col("year") == target.year)
        & (F.col("month") == target.month)
        & (F.col("day") == target.day)
    )


def with_date_keys(df: DataFrame) -> DataFrame:
    """Add ``flight_date``, ``day_key`` (YYYYMMDD) and ``ym`` (YYYYMM); all are null if the date is invalid."""
    return df.selectExpr(
        "*",
        f"IF({_VALID_DATE_SQL}, make_date(year, month, day), NULL) AS flight_date",
        f"IF({_VALID_DATE_SQL}, CAST(year * 10000 + month * 100 + day AS STRING), NULL) AS day_key",
        f"IF({_VALID_DATE_SQL}, year * 100 + month, NULL) AS ym",
    )


def parse_day_key(day_key: Column) -> Column:
    """Parse a strict YYYYMMDD string as a date, returning null if it is invalid."""
    iso_date = F.concat_ws(
        "-", day_key.substr(1, 4), day_key.substr(5, 2), day_key.substr(7, 2)
    )
    return F.when(day_key.rlike(r"\A[1-9][0-9]{7}\z"), iso_date.try_cast("date"))


def to_year_month(date_col: Column | str) -> Column:
    """Convert a date or timestamp to a YYYYMM integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def next_month(year_month: Column) -> Column:
    """Return the month after ``year_month`` as YYYYMM."""
    return year_month + F.when(year_month % 100 == 12, 89).otherwise(1)


def is_valid_hhmm(hhmm_col: str) -> Column:
    """Check whether an ``hhmm`` column holds a valid time; null for null input. 2400 is accepted as end of day."""
    return F.expr(f"{hhmm_col} >= 0 AND {hhmm_col} <= 2400 AND {hhmm_col} % 100 < 60")


def hhmm_to_minutes(hhmm_col: str) -> Column:
    """Convert a valid ``hhmm`` column to minutes since midnight."""
    return F.expr(f"{hhmm_col} DIV 100 * 60 + {hhmm_col} % 100")


def midnight_minute() -> Column:
    """Return the start of ``flight_date`` in epoch minutes."""
    return F.unix_date("flight_date").cast("bigint") * MINUTES_PER_DAY


def minute_to_timestamp(epoch_minute: Column) -> Column:
    """Convert epoch minutes to a ``TIMESTAMP_NTZ``."""
    return F.timestamp_add(
        "MINUTE", epoch_minute, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def ceil_to_minute(timestamp: datetime) -> int:
    """Convert ``timestamp`` to epoch minutes, rounding up."""
    return -((datetime(1970, 1, 1) - timestamp) // timedelta(minutes=1))
