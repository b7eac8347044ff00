"""Explicit schemas for the input tables, and column groups shared across jobs.

Schemas are never inferred: codes such as ``0E0`` or ``007`` look numeric but must remain strings.
"""

INPUT_SCHEMAS = {
    "legs": (
        "seq bigint, received_at timestamp_ntz, year int, month int, day int, carrier string, flight_num int, "
        "origin string, dest string, dep_time int, arr_time int, tail_num string, distance int, air_time int, "
        "dep_delay int, arr_delay int, sched_dep_time int, cancelled int"
    ),
    "flight_lines": "file_name string, byte_offset bigint, line string",
    "flight_cells": "write_seq bigint, row_key string, qualifier string, cell_value string",
    "airport_records": (
        "seq bigint, iata string, airport string, city string, state string, country string, lat string, long string"
    ),
    "airport_lines": "file_name string, byte_offset bigint, line string",
    "airport_fixes": (
        "fix_id bigint, file_name string, line_no bigint, "
        "iata string, airport string, city string, state string, country string, lat string, long string"
    ),
    "airport_puts": "put_seq bigint, put_at timestamp_ntz, iata string, qualifier string, cell_value string",
    "lookup_requests": (
        "request_id bigint, asked_at timestamp_ntz, kind string, iata string, wanted array<string>, "
        "date_prefix string, origin string, dest string"
    ),
    "planes": "tail_num string, model string",
    "carriers": "carrier string, carrier_name string",
}

AIRPORT_ATTRIBUTES = ["airport", "city", "state", "country", "lat", "long"]
AIRPORT_COLUMNS = ["iata", *AIRPORT_ATTRIBUTES]
CARRIER_COLUMNS = ["carrier", "carrier_name"]
PLANE_COLUMNS = ["tail_num", "model"]
AIRPORT_CELL_KEY = ["iata", "qualifier"]
PUT_ORDER = ["put_at", "put_seq"]

ROUTE_KEY = ["origin", "dest"]
ROUTE_CARRIER_KEY = [*ROUTE_KEY, "carrier"]

DATE_PARTS = ["year", "month", "day"]
INTRADAY_FLIGHT_KEY = ["carrier", "flight_num", *ROUTE_KEY]
RAW_FLIGHT_KEY = [*DATE_PARTS, *INTRADAY_FLIGHT_KEY]
FLIGHT_KEY = ["day_key", *INTRADAY_FLIGHT_KEY]
FLIGHT_NUMBER_KEY = ["day_key", "carrier", "flight_num"]
FLIGHT_DETAILS = ["dep_time", "arr_time", "tail_num", "distance"]
FLIGHT_MEASURES = ["air_time", "dep_delay", "arr_delay"]
RECORD_COLUMNS = [*RAW_FLIGHT_KEY, *FLIGHT_DETAILS, *FLIGHT_MEASURES]

# Maps each flight column to its name in CSV headers and stored documents.
HEADER_NAMES = {
    "year": "Year",
    "month": "Month",
    "day": "DayofMonth",
    "carrier": "UniqueCarrier",
    "flight_num": "FlightNum",
    "origin": "Origin",
    "dest": "Dest",
    "dep_time": "DepTime",
    "arr_time": "ArrTime",
    "tail_num": "TailNum",
    "distance": "Distance",
    "air_time": "AirTime",
    "dep_delay": "DepDelay",
    "arr_delay": "ArrDelay",
    "sched_dep_time": "SchedDepTime",
    "cancelled": "Cancelled",
}
TEXT_COLUMNS = {"carrier", "origin", "dest", "tail_num"}

CELL_KEY = ["row_key", "qualifier"]
# The fields of a flight cell, in their stored order.
CELL_FIELDS = [
    "dep_time",
    "arr_time",
    "flight_num",
    "origin",
    "dest",
    "tail_num",
    "distance",
]
