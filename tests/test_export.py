import json
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.plans.export import cells, queries, wide_rows
from skyledger.plans.routes.summary import summarize_routes
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_legs,
    collect_sorted_rows,
)


def carrier_document(route):
    return [
        ("UniqueCarrier", route["carrier"]),
        ("AvgDelayDep", route["avg_dep_delay"]),
        ("AvgDelayArr", route["avg_arr_delay"]),
        ("Nroutes", route["n_flights"]),
        ("TailNum", route["top_tail_num"]),
        ("NroutesAirplane", route["top_tail_flights"]),
    ]


def flat(fields):
    return [part for field in fields for part in field]


def parsed(document):
    return json.loads(document, object_pairs_hook=flat)


def test_route_cells_match_route_summary_and_end_with_duration_cell(spark, awkward_dir):
    expected = []
    for route in run_sql_definition("route_summary", awkward_dir):
        row = (route["origin"], route["dest"], route["origin"] + route["dest"], "C")
        expected.append(
            (
                *row,
                f"{route['carrier_rank']:05d}",
                route["carrier"],
                *flat(carrier_document(route)),
            )
        )
        if route["carrier_rank"] == 1:
            expected.append(
                (*row, "99999", None, "Route_avg_duration", route["route_avg_air_time"])
            )
    actual = queries.route_cells(spark, awkward_dir).collect()
    assert_same_rows([(*row[:-1], *parsed(row.document)) for row in actual], expected)


def test_route_documents_match_route_summary(spark, awkward_dir):
    actual = queries.route_documents(spark, awkward_dir).collect()
    assert_same_rows(
        [
            (
                row.origin,
                row.dest,
                *parsed(row.carrier_document),
                *parsed(row.route_document),
            )
            for row in actual
        ],
        [
            (
                row["origin"],
                row["dest"],
                *flat(carrier_document(row)),
                "Route_avg_duration",
                row["route_avg_air_time"],
            )
            for row in run_sql_definition("route_summary", awkward_dir)
        ],
    )


def test_rank_colliding_with_reserved_qualifier_raises(spark):
    routes = summarize_routes(make_legs(spark, {}))
    assert collect_sorted_rows(
        cells.to_route_cells(routes.withColumn("carrier_rank", F.lit(99998))),
        "qualifier",
    ) == [("99998",)]
    with pytest.raises(PySparkException, match="Carrier rank 99999 on route AAA-BBB"):
        cells.to_route_cells(routes.withColumn("carrier_rank", F.lit(99999))).collect()


def test_cell_files_are_sorted_and_their_key_ranges_do_not_overlap(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_cells = session.range(1000).selectExpr(
        "STRING(id % 3) AS row_key", "STRING(id * 7 % 1000) AS qualifier"
    )
    files = sorted(
        cells.write_cells(unsorted_cells, str(tmp_path / "cells")).inputFiles()
    )
    keys = [
        tuple(row.values())
        for file in files
        for row in pq.read_table(urlparse(file).path).to_pylist()
    ]
    assert len(files) > 1 and len(keys) == 1000
    assert all(prev_key < next_key for prev_key, next_key in pairwise(keys))


def test_concatenated_daily_pages_match_the_wide_row(spark):
    legs = make_legs(spark, *({"flight_num": flight_num} for flight_num in range(250)))
    pages = collect_sorted_rows(
        wide_rows.to_daily_pages(legs, 100), "page_no", "n_flights", "flights"
    )
    assert [page[:2] for page in pages] == [(1, 100), (2, 100), (3, 50)]
    assert [(sum((page[2] for page in pages), ()),)] == collect_sorted_rows(
        wide_rows.to_daily_wide_rows(legs), "flights"
    )
