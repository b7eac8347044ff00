"""Audit the data lost during a load when later records overwrite earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.windows import SplitWindow, lead_row
from skyledger.plans.records import filter_valid_keys
from skyledger.schemas import FLIGHT_DETAILS, FLIGHT_KEY, FLIGHT_MEASURES

_COMPARED_COLUMNS = [*FLIGHT_DETAILS, *FLIGHT_MEASURES]


def find_overwritten_records(legs: DataFrame) -> DataFrame:
    """Return each record superseded under its flight key, with the fields that the next version changes."""
    records = filter_valid_keys(legs).select(*FLIGHT_KEY, "seq", *_COMPARED_COLUMNS)
    versions = SplitWindow(records, FLIGHT_KEY, ["seq"]).apply(
        records, successor=lead_row("seq", *_COMPARED_COLUMNS)
    )
    changed_fields = [
        F.expr(f"IF({name} <=> successor.{name}, NULL, '{name}')")
        for name in _COMPARED_COLUMNS
    ]
    loses_value_sql = " OR ".join(
        f"{name} IS NOT NULL AND successor.{name} IS NULL" for name in _COMPARED_COLUMNS
    )
    return versions.filter("successor IS NOT NULL").select(
        "seq",
        F.col("successor.seq").alias("next_seq"),
        *FLIGHT_KEY,
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
        F.expr(loses_value_sql).alias("loses_value"),
    )
