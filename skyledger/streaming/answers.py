"""Answer a stream of route lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import Snapshot
from skyledger.schemas import ROUTE_KEY
from skyledger.sources.tables import Batch
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import foreach_deduplicated_batch


def answer_route_stream(
    requests: DataFrame, warehouse: Warehouse, overview: Snapshot
) -> DataStreamWriter:
    """Append one answer per route request to ``route_answers``, deduplicating retries.

    ``overview`` holds one row per route, as returned by ``build_route_overview``. Unknown routes report zero flights.
    """

    def append_answers(
        new_requests: DataFrame, batch: Batch, warehouse: Warehouse
    ) -> None:
        answers = lookup_join(new_requests, overview, ROUTE_KEY).selectExpr(
            "request_id",
            *ROUTE_KEY,
            "coalesce(n_flights, 0) AS n_flights",
            "top_carrier",
            "route_avg_air_time",
        )
        warehouse.table("route_answers").append(answers.hint("rebalance"), batch)

    route_requests = requests.filter("kind = 'route'").select("request_id", *ROUTE_KEY)
    return foreach_deduplicated_batch(
        route_requests, "request_id", "route_answers", warehouse, append_answers
    )
