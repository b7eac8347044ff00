"""Aircraft rotations. Placeholder tail numbers are treated as real ones, so window partitions can be heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.snapshots import snapshot
from skyledger.operators.windows import SplitWindow, lag_row, row_number
from skyledger.plans.records import (
    LATE_THRESHOLD_MINUTES,
    all_not_null,
    get_latest_flights,
    filter_valid_keys,
    with_actual_times,
)

_AIRCRAFT_DAY_KEY = ["tail_num", "day_key"]
_SCHEDULE_ORDER = ["sched_dep_time", "seq"]


def compute_turnarounds(legs: DataFrame) -> DataFrame:
    """Return the ground minutes between each aircraft's consecutive flights, and whether the airports match."""

    def prepare_flights(df: DataFrame) -> DataFrame:
        return with_actual_times(df.filter("tail_num IS NOT NULL"))

    window = SplitWindow(
        prepare_flights(filter_valid_keys(legs)), ["tail_num"], ["departs", "seq"]
    )
    flights = prepare_flights(
        get_latest_flights(legs, "tail_num", "dep_time", "arr_time")
    )
    turnarounds = window.apply(
        flights, inbound=lag_row("seq", "dest", "arrives")
    ).filter("inbound IS NOT NULL")
    return turnarounds.selectExpr(
        "seq",
        "inbound.seq AS previous_seq",
        "tail_num",
        "origin",
        "departs - inbound.arrives AS ground_minutes",
        "inbound.dest = origin AS same_airport",
    )


def find_propagated_delays(legs: DataFrame) -> DataFrame:
    """Return each delay chain's root flight, with the count and total delay of the same-day departures it affected.

    A delay propagates when a flight departs late from the airport where its aircraft has just arrived late.
    """
    is_scheduled = all_not_null("tail_num", "sched_dep_time")
    window = SplitWindow(
        filter_valid_keys(legs).filter(is_scheduled), _AIRCRAFT_DAY_KEY, _SCHEDULE_ORDER
    )
    flights = get_latest_flights(
        legs, "tail_num", "sched_dep_time", "dep_delay", "arr_delay"
    ).filter(is_scheduled)
    propagated_delays = snapshot(
        window.apply(
            flights,
            place=row_number(),
            inbound=lag_row("seq", "origin", "dest", "arr_delay"),
        )
        .filter(
            f"dep_delay >= {LATE_THRESHOLD_MINUTES} AND inbound.arr_delay >= {LATE_THRESHOLD_MINUTES} AND inbound.dest = origin"
        )
        .select(*_AIRCRAFT_DAY_KEY, *_SCHEDULE_ORDER, "place", "inbound", "dep_delay")
    )
    # Gaps and islands: the difference between the row numbers before and after filtering is constant within a chain.
    chains = (
        window.apply(propagated_delays.rows, heir_no=row_number())
        .groupBy(*_AIRCRAFT_DAY_KEY, F.col("place") - F.col("heir_no"))
        .agg(
            F.min_by("inbound", "place").alias("root"),
            F.count("*").cast("int").alias("n_following"),
            F.sum("dep_delay").alias("knock_on_minutes"),
        )
    )
    return chains.selectExpr(
        "root.seq AS root_seq",
        *_AIRCRAFT_DAY_KEY,
        "root.origin AS root_origin",
        "n_following",
        "knock_on_minutes",
    )
