"""String keys for the wide-column layout.

The keys have no delimiters, so different codes can collide. Jobs group and join on the individual
columns and derive these keys for output only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flight_id() -> Column:
    """Build the key that identifies a flight within a day: carrier, flight number, origin and destination."""
    return F.expr(
        "concat(carrier, CAST(flight_num AS STRING), origin, dest) AS flight_id"
    )


def route_key() -> Column:
    """Concatenate origin and destination into a route key."""
    return F.concat("origin", "dest").alias("route_key")


def rank_label(rank: Column, width: int = 5) -> Column:
    """Zero-pad a rank so that it sorts lexicographically. Unlike ``lpad``, this never truncates longer numbers."""
    return F.when(rank.isNotNull(), F.format_string(f"%0{width}d", rank))
