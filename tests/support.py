"""Helpers for building test data and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.definitions import load_sql_definition
from skyledger.schemas import INPUT_SCHEMAS
from skyledger.sources.tables import Table

FLIGHT_HEADER = "Year,Month,DayofMonth,UniqueCarrier,FlightNum,Origin,Dest,DepTime,ArrTime,TailNum,Distance,AirTime"
AIRPORT_HEADER = "iata,airport,city,state,country,lat,long"
FLIGHT_CELL = "{'DepTime': 905.0, 'ArrTime': nan, 'FlightNum': 7, 'Origin': 'A', 'Dest': 'B', 'TailNum': 'T', 'Distance': 3}"

DEFAULT_LEG = {
    "received_at": datetime(2007, 1, 2),
    "year": 2007,
    "month": 1,
    "day": 1,
    "carrier": "WX",
    "flight_num": 10,
    "origin": "AAA",
    "dest": "BBB",
    "dep_time": 900,
    "arr_time": 1000,
    "tail_num": "T1",
    "distance": 300,
    "air_time": 50,
    "dep_delay": 0,
    "arr_delay": 0,
    "sched_dep_time": 900,
    "cancelled": 0,
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts that may omit columns, given a DDL schema or input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def leg_rows(*overrides):
    """Build one record per dict of overrides to DEFAULT_LEG, with seq numbered from 1."""
    return [
        DEFAULT_LEG | {"seq": seq} | override
        for seq, override in enumerate(overrides, 1)
    ]


def make_legs(spark, *overrides):
    return make_df(spark, "legs", leg_rows(*overrides))


def line_rows(files):
    return [
        (name, 100 * index, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def make_lines(spark, files):
    return make_df(
        spark, "file_name string, position bigint, line string", line_rows(files)[::-1]
    )


def write_tables(data_dir, tables):
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(base_dir, files):
    """Write text files from a mapping of relative paths to lists of lines."""
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text("".join(f"{line}\n" for line in lines))
    return base_dir


def stopped_before_writing(table_name):
    """Return a context manager that expects a write to the table and injects a failure just before the commit."""
    return _fail_on_publish(table_name, after=False)


def stopped_after_writing(table_name):
    """Return a context manager that expects a write to the table and injects a failure just after the commit."""
    return _fail_on_publish(table_name, after=True)


def collect_sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples, optionally selecting columns first."""
    return sorted(
        map(plain, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(statement, data_dir):
    """Run a statement in DuckDB over the tables in data_dir and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def run_sql_definition(name, data_dir):
    """Run the named SQL definition and return its rows as dicts."""
    columns, rows = run_sql(load_sql_definition(name), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring row order and floating-point rounding."""
    actual, expected = (
        sorted(map(plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def plain(value):
    """Recursively convert rows, lists and structs to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


@contextmanager
def _fail_on_publish(table_name, after):
    original_publish = Table._publish

    def publish_with_failure(table, *args, **kwargs):
        is_target = table.path.endswith(f"/{table_name}")
        if after or not is_target:
            original_publish(table, *args, **kwargs)
        if is_target:
            raise InterruptedError("stopped for the test")

    with patch.object(Table, "_publish", publish_with_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def _values_match(actual, wanted):
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(wanted) and actual == wanted


def _sort_key(value):
    if isinstance(value, tuple):
        return True, [_sort_key(item) for item in value]
    return value is not None, round(value, 6) if isinstance(value, float) else value
