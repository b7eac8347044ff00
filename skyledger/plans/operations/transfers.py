"""Transfer analysis: connection counts per airport and one-stop alternatives for routes with no direct service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import MINUTES_PER_DAY
from skyledger.operators.joins import (
    lookup_join,
    join_origin_and_dest,
    anti_join_aggregated,
)
from skyledger.operators.snapshots import snapshot
from skyledger.plans.lookups.batch import get_distinct_requests
from skyledger.plans.records import (
    MIN_TRANSFER_MINUTES,
    get_latest_flights,
    build_route_edges,
    with_actual_times,
)
from skyledger.schemas import ROUTE_KEY


def count_connections(
    legs: DataFrame, min_wait: int = MIN_TRANSFER_MINUTES, max_wait: int = 180
) -> DataFrame:
    """Count arrivals and connections with a layover of ``min_wait`` to ``max_wait`` per airport and flight date.

    To avoid a range join, movements are counted per minute and an arrival's connections are the difference of two
    running departure totals. Window partitions span one airport and day, with a few rows per minute and carrier at most.
    """
    if min_wait > max_wait:
        raise ValueError(
            f"The shortest wait, {min_wait}, exceeds the longest, {max_wait}"
        )
    flights = with_actual_times(get_latest_flights(legs, "dep_time", "arr_time"))
    # Only arrivals keep their flight date. Each departure is replicated to every day on which its feeders can land.
    movements = flights.selectExpr(
        "carrier",
        f"""stack(2, dest, arrives, day_key, arrives, arrives,
                     origin, departs, NULL, departs - {max_wait}, departs - {min_wait})
            AS (iata, minute, day_key, first_landing, last_landing)""",
    )
    days = F.sequence(
        *(
            F.floor(F.col(bound) / MINUTES_PER_DAY)
            for bound in ("first_landing", "last_landing")
        )
    )
    counts = (
        movements.withColumn("landing_day", F.explode(days))
        .groupBy("iata", "landing_day", "carrier", "minute", "day_key")
        .agg(F.count("*").alias("n"))
    )

    def count_departures(*partition_cols: str) -> Column:
        window = Window.partitionBy("iata", "landing_day", *partition_cols).orderBy(
            "minute"
        )
        departures = F.expr("sum(IF(day_key IS NULL, n, 0))")
        n_through_max_wait, n_before_min_wait = (
            F.zeroifnull(
                departures.over(window.rangeBetween(Window.unboundedPreceding, wait))
            )
            for wait in (max_wait, min_wait - 1)
        )
        return n_through_max_wait - n_before_min_wait

    # In this order, the per-carrier window reuses the shuffle of the all-carrier window.
    with_connections = counts.withColumn("onward", count_departures()).withColumn(
        "own_onward", count_departures("carrier")
    )
    return (
        with_connections.filter("day_key IS NOT NULL")
        .groupBy("iata", "day_key")
        .agg(
            F.sum("n").alias("n_arrivals"),
            F.expr("sum(n * onward) AS n_connections"),
            F.expr("sum(n * own_onward) AS n_same_carrier"),
        )
    )


def find_one_stop_alternatives(requests: DataFrame, legs: DataFrame) -> DataFrame:
    """Count the one-stop options and find the fastest for each requested route with no direct service.

    The search starts from the lower-degree endpoint, so a request to or from a hub does not fan out to its neighbours.
    """
    # Key each edge by both of its endpoints.
    edges = snapshot(
        build_route_edges(legs).selectExpr(
            "stack(2, origin, TRUE, dest, dest, FALSE, origin) AS (iata, leaves, via)",
            "minutes",
        )
    )
    outbound = F.col("leaves")
    degrees = edges.rows.groupBy("iata").agg(
        F.count_if(outbound).alias("n_out"), F.count_if(~outbound).alias("n_in")
    )
    direct = edges.rows.filter("leaves").selectExpr("iata AS origin", "via AS dest")
    route_requests = get_distinct_requests(requests, "route", *ROUTE_KEY).filter(
        "origin <> dest"
    )
    unserved = anti_join_aggregated(
        route_requests.groupBy(*ROUTE_KEY).agg(F.count("*").alias("n_requests")),
        direct,
        ROUTE_KEY,
    )

    with_degrees = join_origin_and_dest(unserved, edges.part(degrees), like=requests)
    with_direction = with_degrees.withColumn(
        "leaves", F.col("origin_n_out") <= F.col("dest_n_in")
    )
    start_nodes = snapshot(
        with_direction.selectExpr(
            *unserved.columns, "IF(leaves, origin, dest) AS iata", "leaves"
        )
    )
    first_hops = lookup_join(
        start_nodes.rows, edges, ["iata", "leaves"], like=start_nodes
    ).selectExpr(
        *unserved.columns,
        "IF(leaves, dest, origin) AS iata",
        "NOT leaves AS leaves",
        "via",
        "minutes AS first_minutes",
    )
    candidate_paths = lookup_join(first_hops, edges, ["iata", "leaves", "via"])
    fastest = F.expr(
        "min(IF(minutes IS NULL, NULL, struct(first_minutes + minutes AS total, via)))"
    )
    return candidate_paths.groupBy(*unserved.columns).agg(
        F.count("minutes").cast("int").alias("n_options"),
        fastest["via"].alias("via"),
        fastest["total"].alias("total_minutes"),
    )
