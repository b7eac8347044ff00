"""Reports on the state of the flights and routes tables after an update or a file withdrawal."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.plans.loading.current import read_current_rows
from skyledger.schemas import FLIGHT_DETAILS, FLIGHT_KEY, ROUTE_CARRIER_KEY
from skyledger.sources.warehouse import Warehouse

_ROUTE_METRICS = ["n_flights", "carrier_rank", "route_avg_air_time"]


def routes_with_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the routes with control totals per route and carrier: the stored flight count and the sum of ``arr_time``."""
    by_carrier = read_current_rows(warehouse, "flights").groupBy(*ROUTE_CARRIER_KEY)
    control_totals = by_carrier.agg(
        F.count("*").alias("n_stored"), F.sum("arr_time").alias("arr_time_total")
    )
    return (
        read_current_rows(warehouse, "routes")
        .join(control_totals, ROUTE_CARRIER_KEY, "left")
        .fillna({"n_stored": 0})
    )


def get_withdrawal_outcomes(
    before: DataFrame, file_names: Collection[str], warehouse: Warehouse
) -> DataFrame:
    """Return the current values and route metrics for each flight in ``before``, the pre-withdrawal snapshot.

    ``outcome`` is ``kept`` if the flight did not come from a withdrawn file, ``restored`` if it reverted to a previously
    overwritten record, and ``removed`` otherwise. Only flights from the withdrawn files are looked up again.
    """
    columns = [*FLIGHT_KEY, *FLIGHT_DETAILS]
    was_withdrawn = F.col("file_name").isin(list(file_names)).eqNullSafe(True)
    withdrawn_keys = before.filter(was_withdrawn).select(*FLIGHT_KEY)
    current = read_current_rows(warehouse, "flights").select(
        *columns, F.lit("restored").alias("outcome")
    )
    affected = withdrawn_keys.join(current, FLIGHT_KEY, "left").fillna(
        {"outcome": "removed"}
    )
    outcomes = (
        before.filter(~was_withdrawn)
        .select(*columns, F.lit("kept").alias("outcome"))
        .unionByName(affected)
    )
    route_metrics = read_current_rows(warehouse, "routes").select(
        *ROUTE_CARRIER_KEY, *_ROUTE_METRICS
    )
    enriched = lookup_join(outcomes, route_metrics, ROUTE_CARRIER_KEY, like=before)
    return enriched.select(*FLIGHT_KEY, "outcome", *FLIGHT_DETAILS, *_ROUTE_METRICS)
