"""Point-in-time airport lookups, based on the initially loaded values and the write log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.projections import create_empty_df
from skyledger.operators.windows import SplitWindow, last_non_null
from skyledger.plans.loading.airports import with_history_columns
from skyledger.plans.lookups.batch import (
    attribute_value,
    get_distinct_requests,
    requested_attributes,
)
from skyledger.plans.records import resolve_airport_attributes
from skyledger.schemas import AIRPORT_CELL_KEY, INPUT_SCHEMAS
from skyledger.sources.warehouse import Warehouse


def answer_point_in_time_requests(
    requests: DataFrame, warehouse: Warehouse, code: str | None = None
) -> DataFrame:
    """For each distinct airport request, return the values as of its ``asked_at`` and the puts that wrote them.

    A put takes effect at its event time ``put_at``, even if it arrived late. An airport created only by puts does not
    exist before the first one. Requests and writes are unioned into one timeline per attribute and the last write is
    forward-filled, so each request matches at most one version. If all requests are for one airport, pass its ``code``
    to read only its rows.
    """

    def read_table(name: str) -> DataFrame:
        return (
            warehouse.table(name).read()
            if code is None
            else warehouse.table(name).get(iata=code)
        )

    def build_timeline(requests_df: DataFrame) -> DataFrame:
        request_events = requests_df.withColumn(
            "qualifier", F.explode(requested_attributes())
        ).selectExpr(
            *AIRPORT_CELL_KEY,
            "asked_at AS moment",
            "TRUE AS is_question",
            "request_id AS number",
        )
        return request_events.unionByName(write_events, allowMissingColumns=True)

    has_log = warehouse.table("airport_writes").exists()
    log = (
        read_table("airport_writes")
        if has_log
        else create_empty_df(warehouse.spark, INPUT_SCHEMAS["airport_puts"])
    )
    write_events = log.selectExpr(
        *AIRPORT_CELL_KEY,
        "put_at AS moment",
        "FALSE AS is_question",
        "put_seq AS number",
        "(cell_value, put_seq) AS write",
    )
    requests = requests.filter("kind = 'airport' AND iata IS NOT NULL")
    events_with_retries = build_timeline(requests)
    events = build_timeline(
        get_distinct_requests(requests, "airport", "asked_at", "iata", "wanted")
    )
    # Writes sort before requests with the same timestamp.
    window = SplitWindow(
        events_with_retries, AIRPORT_CELL_KEY, ["moment", "is_question", "number"]
    )
    filled = window.apply(
        events, summarized=events_with_retries, held=last_non_null(F.col("write"))
    ).filter("is_question")

    initial_state = with_history_columns(read_table("airports")).select(
        "iata", "loaded", "first_put_at"
    )
    matched = lookup_join(filled, initial_state, ["iata"], "inner", like=requests)
    value = F.when(F.isnull("held"), attribute_value("qualifier", "loaded.")).otherwise(
        F.col("held.cell_value")
    )
    return matched.filter("loaded IS NOT NULL OR first_put_at <= moment").select(
        F.col("number").alias("request_id"),
        F.col("qualifier").alias("attribute_name"),
        "iata",
        value.alias("attribute_value"),
        "held.put_seq",
    )


def find_airport_as_of(
    warehouse: Warehouse, code: str, as_of: datetime, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each of an airport's given ``attributes`` (all by default), with its value at ``as_of``."""
    request = warehouse.spark.range(1, numPartitions=1).select(
        F.col("id").alias("request_id"),
        F.lit("airport").alias("kind"),
        F.lit(as_of.isoformat()).cast("timestamp_ntz").alias("asked_at"),
        F.lit(code).alias("iata"),
        F.lit(resolve_airport_attributes(attributes)).alias("wanted"),
    )
    return answer_point_in_time_requests(request, warehouse, code).select(
        "iata", "attribute_name", "attribute_value", "put_seq"
    )
