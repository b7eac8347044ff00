"""Exact counts of the raw records and of a wide-column store, used to reconcile a load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aggregates import top_value
from skyledger.functions.dates import is_on_date
from skyledger.schemas import DATE_PARTS, RAW_FLIGHT_KEY, ROUTE_KEY


def count_records(legs: DataFrame, day: date, flight_num: int) -> DataFrame:
    """Return one row counting all records, those of a given day and flight, and distinct keys, including nulls."""
    return legs.agg(
        F.count("*").alias("n_records"),
        F.count_if(is_on_date(day)).alias("n_on_day"),
        F.count_if(is_on_date(day) & (F.col("flight_num") == flight_num)).alias(
            "n_on_day_and_number"
        ),
        F.count_distinct(F.struct(*DATE_PARTS)).alias("n_days"),
        F.count_distinct(F.struct(*ROUTE_KEY)).alias("n_routes"),
        F.count_distinct(F.struct(*RAW_FLIGHT_KEY)).alias("n_flight_keys"),
    )


def count_cells(cells: DataFrame) -> DataFrame:
    """Return one row with the row key, cell and cell version counts of a wide-column dump, and its widest row."""
    per_key = cells.groupBy("row_key").agg(
        F.count_distinct("qualifier").alias("cells"), F.count("*").alias("versions")
    )
    return per_key.agg(
        F.count("*").alias("n_row_keys"),
        F.zeroifnull(F.sum("cells")).alias("n_cells"),
        F.zeroifnull(F.sum("versions")).alias("n_versions"),
        top_value("row_key", "cells").alias("widest_row_key"),
        F.max("cells").alias("widest_row_cells"),
    )
