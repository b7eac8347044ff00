"""Airport attribute history, rebuilt from the log of cell writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import strip_whitespace
from skyledger.operators.versions import get_latest_records
from skyledger.operators.windows import (
    SplitWindow,
    last_non_null,
    lead_row,
    lag_row,
    row_number,
)
from skyledger.plans.records import (
    get_latest_airports,
    get_latest_flights,
    filter_valid_keys,
)
from skyledger.schemas import AIRPORT_CELL_KEY, PUT_ORDER


def build_cell_history(puts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each cell: its successive values and their validity intervals.

    Late-arriving writes are ordered by event time. A write that repeats the previous value creates no new version.
    """
    window = SplitWindow(puts, AIRPORT_CELL_KEY, PUT_ORDER)
    writes = window.apply(puts.distinct(), before=lag_row("cell_value"))
    changes = writes.filter("before IS NULL OR NOT before.cell_value <=> cell_value")
    return window.apply(
        changes, version_no=row_number(), successor=lead_row("put_at")
    ).select(
        *AIRPORT_CELL_KEY,
        F.col("version_no").cast("int"),
        "cell_value",
        F.col("put_at").alias("valid_from"),
        F.col("successor.put_at").alias("valid_to"),
    )


def join_origin_names_as_of(
    legs: DataFrame, puts: DataFrame, airport_records: DataFrame
) -> DataFrame:
    """Join each flight to its origin airport's name as of the start of the flight date.

    Flights and name changes are unioned into one timeline per airport, and the name is forward-filled. This
    takes one shuffle and never matches a flight to more than one version.
    """

    def to_events(flights: DataFrame) -> DataFrame:
        return flights.selectExpr(
            "origin", "flight_date AS since", "TRUE AS is_flight", "seq", "day_key"
        )

    # Names sort before flights on the same date. The initial name has a null date, so it sorts first.
    window = SplitWindow(
        to_events(filter_valid_keys(legs)), ["origin"], ["since", "is_flight", "seq"]
    )
    events = to_events(get_latest_flights(legs)).unionByName(
        _build_name_history(puts, airport_records), allowMissingColumns=True
    )
    enriched = window.apply(events, held=last_non_null(F.col("name"))).filter(
        "is_flight"
    )
    return enriched.select(
        "seq", "day_key", "origin", "held.origin_airport", "held.put_seq"
    )


def _build_name_history(puts: DataFrame, airport_records: DataFrame) -> DataFrame:
    """Return each airport's initial name from the reference data, and the last name change up to each midnight."""
    put_date = F.col("put_at").cast("date")
    effective_date = F.when(
        F.col("put_at") == put_date.cast("timestamp_ntz"), put_date
    ).otherwise(F.date_add(put_date, 1))
    name_changes = puts.filter("qualifier = 'airport'").select(
        "iata",
        effective_date.alias("since"),
        *PUT_ORDER,
        strip_whitespace("cell_value").alias("airport"),
    )
    daily_names = get_latest_records(name_changes, ["iata", "since"], PUT_ORDER)
    return daily_names.unionByName(
        get_latest_airports(airport_records, "airport"), allowMissingColumns=True
    ).selectExpr(
        "iata AS origin",
        "since",
        "FALSE AS is_flight",
        "struct(airport AS origin_airport, put_seq) AS name",
    )
