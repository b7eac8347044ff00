"""Completeness checks: codes missing from the reference tables, and date gaps in each carrier's records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import anti_join_aggregated
from skyledger.plans.records import filter_valid_dates


def find_unregistered_codes(
    legs: DataFrame, airport_records: DataFrame, carriers: DataFrame, planes: DataFrame
) -> DataFrame:
    """Return airport, carrier and aircraft codes missing from the reference tables, with counts and first ``seq``."""
    reference_codes = {
        "origin": airport_records.select("iata"),
        "dest": airport_records.select("iata"),
        "carrier": carriers.select("carrier"),
        "tail_num": planes.select("tail_num"),
    }
    known_codes = (
        codes.toDF("code").withColumn("column_name", F.lit(name))
        for name, codes in reference_codes.items()
    )
    used_codes = (
        legs.unpivot("seq", list(reference_codes), "column_name", "code")
        .filter("code IS NOT NULL")
        .groupBy("column_name", "code")
        .agg(F.count("*").alias("n_records"), F.min("seq").alias("first_seq"))
    )
    return anti_join_aggregated(
        used_codes, reduce(DataFrame.unionByName, known_codes), ["column_name", "code"]
    )


def find_coverage_gaps(legs: DataFrame) -> DataFrame:
    """Return the date ranges with no records between each carrier's first and last flight date."""
    # Deduplicate to one row per day, so window partition size is bounded by the date range, not the carrier's volume.
    carrier_dates = (
        filter_valid_dates(legs.filter("carrier IS NOT NULL"))
        .select("carrier", "flight_date")
        .distinct()
    )
    previous_date = F.lag("flight_date").over(
        Window.partitionBy("carrier").orderBy("flight_date")
    )
    return carrier_dates.select(
        "carrier",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("flight_date", 1).alias("gap_end"),
        (F.date_diff("flight_date", previous_date) - 1).alias("n_days"),
    ).filter("n_days > 0")
