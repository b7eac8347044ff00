"""Match the inbound and outbound legs of a stopover on one flight number, whichever is ingested first.

A stream-stream join would keep every leg in its state store indefinitely. Instead, legs are stored in a table ordered
by day, and each batch is matched against the stored legs with the same days and flight numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.dates import hhmm_to_minutes, is_valid_hhmm
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import snapshot
from skyledger.plans.records import filter_valid_keys
from skyledger.schemas import FLIGHT_KEY, FLIGHT_NUMBER_KEY
from skyledger.sources.tables import Batch, Table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import foreach_batch

_STOPOVER_KEY = [*FLIGHT_NUMBER_KEY, "via"]
_ARRIVAL_KEY = [*_STOPOVER_KEY, "lands", "first_is_new"]
_DEPARTURE_KEY = [*_STOPOVER_KEY, "leaves", "second_is_new"]


def match_stopovers(legs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each pair of an inbound leg and a later outbound leg to ``stopovers`` exactly once."""
    return foreach_batch(legs, "stopovers", warehouse, _match_batch)


def read_matching_legs(state_table: Table, new_legs: DataFrame) -> DataFrame:
    """Read the stored legs that match ``new_legs`` on day, carrier and flight number, skipping all other days."""
    # The number of collected days is bounded by the date range.
    flight_keys = snapshot(
        new_legs.select(*FLIGHT_NUMBER_KEY).distinct(), days=F.collect_set("day_key")
    )
    days = flight_keys.metrics["days"]
    same_day_legs = state_table.read({int(day[:6]) for day in days}).filter(
        F.col("day_key").isin(days)
    )
    return lookup_join(same_day_legs, flight_keys, FLIGHT_NUMBER_KEY, "left_semi")


def _match_batch(legs: DataFrame, batch: Batch, warehouse: Warehouse) -> None:
    columns = [
        "ym",
        *FLIGHT_KEY,
        "seq",
        "dep_time",
        "arr_time",
        f"{batch.number}L AS batch_no",
    ]
    candidate_legs = new_legs = snapshot(
        filter_valid_keys(legs).selectExpr(*columns)
    ).rows
    state_table = warehouse.table("stopover_legs")
    if state_table.exists():
        previous_legs = read_matching_legs(state_table, new_legs).filter(
            F.col("batch_no") < batch.number
        )
        candidate_legs = new_legs.unionByName(snapshot(previous_legs).rows)
    candidate_legs = candidate_legs.withColumn(
        "is_new", F.col("batch_no") == batch.number
    )
    run_concurrently(
        warehouse.spark,
        lambda: state_table.append(new_legs, batch),
        lambda: warehouse.table("stopovers").append(
            _find_new_pairs(candidate_legs), batch
        ),
    )


def _find_new_pairs(candidate_legs: DataFrame) -> DataFrame:
    """Return the stopover pairs that include at least one new leg.

    Distinct arrival and departure times are paired first, then joined back to the legs, so duplicate records
    cannot inflate the join beyond the matches they actually produce.
    """
    arrivals = (
        candidate_legs.filter(is_valid_hhmm("arr_time"))
        .withColumn("lands", hhmm_to_minutes("arr_time"))
        .selectExpr(
            *FLIGHT_NUMBER_KEY,
            "dest AS via",
            "lands",
            "is_new AS first_is_new",
            "seq AS first_seq",
            "origin",
        )
    )
    departures = (
        candidate_legs.filter(is_valid_hhmm("dep_time"))
        .withColumn("leaves", hhmm_to_minutes("dep_time"))
        .selectExpr(
            *FLIGHT_NUMBER_KEY,
            "origin AS via",
            "leaves",
            "is_new AS second_is_new",
            "seq AS second_seq",
            "dest",
        )
    )
    stops = (
        arrivals.select(*_ARRIVAL_KEY)
        .distinct()
        .join(departures.select(*_DEPARTURE_KEY).distinct(), _STOPOVER_KEY)
    )
    new_stops = stops.filter("lands < leaves AND (first_is_new OR second_is_new)")
    inbound = lookup_join(arrivals, new_stops, _ARRIVAL_KEY, "inner")
    pairs = lookup_join(departures, inbound, _DEPARTURE_KEY, "inner").filter(
        "first_seq <> second_seq"
    )
    return pairs.selectExpr(
        "first_seq",
        "second_seq",
        *FLIGHT_NUMBER_KEY,
        "origin",
        "via",
        "dest",
        "INT(leaves - lands) AS stop_minutes",
    )
