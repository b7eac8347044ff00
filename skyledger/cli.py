"""Load airline CSV files into a warehouse directory, look up records, and run the built-in queries."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import discover_queries
from skyledger.plans.audit.fixes import audit_fixes
from skyledger.plans.audit.verification import verify_tables
from skyledger.plans.export.cells import export_warehouse
from skyledger.plans.loading.airports import put_attribute
from skyledger.plans.loading.deliveries import load_delivery, update_from_delivery
from skyledger.plans.loading.flights import fold_flights, trial_load_flight_files
from skyledger.plans.loading.reconcile import reconcile_files
from skyledger.plans.loading.resumable import ResumableFlightLoad
from skyledger.plans.loading.routes import fold_routes
from skyledger.plans.lookups import keyed
from skyledger.plans.lookups.past import find_airport_as_of
from skyledger.plans.lookups.preview import PREVIEW_SPECS, count_table, preview_table
from skyledger.session import build_session
from skyledger.sources.airport_csv import read_fixes
from skyledger.sources.flight_csv import flight_field_count, find_invalid_integers
from skyledger.sources.line_index import LineIndex
from skyledger.sources.lines import (
    find_field_count_mismatches,
    read_files,
    read_file_heads,
    search_lines,
)
from skyledger.sources.quoted_csv import quoted_field_count
from skyledger.sources.quoting import Quoting
from skyledger.sources.source_files import UNCLASSIFIED, SourceFolder
from skyledger.sources.text_files import list_files
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.departures import fold_departure_windows
from skyledger.streaming.duty_periods import fold_duty_periods
from skyledger.streaming.loads import append_flight_files, fold_airport_cells
from skyledger.streaming.runner import run_until_caught_up

_Command = Callable[[SparkSession, Namespace], DataFrame | None]

_ARGUMENTS = {
    "source": {"help": "folder of CSV files"},
    "warehouse": {"help": "folder of the stored tables"},
    "target": {"help": "new folder to write to"},
    "data_dir": {"help": "folder of the input tables, each as <name>.parquet"},
    "name": {"help": "name of the query, as listed in the README"},
    "code": {"help": "airport code"},
    "attributes": {"nargs": "*", "help": "attributes to show (default: all)"},
    "attribute": {"help": "attribute to write"},
    "value": {"nargs": "?", "help": "its new value (default: none, which clears it)"},
    "loaded": {
        "nargs": "+",
        "metavar": "file",
        "help": "paths of loaded flight files below their source folder",
    },
    "period": {"help": "YYYYMM or YYYYMMDD"},
    "origin": {"help": "code of the departure airport"},
    "dest": {"help": "code of the arrival airport"},
    "kind": {"choices": ["airports", "flights"], "help": "which files to check"},
    "file": {"help": "path of one file below the source folder"},
    "numbers": {"nargs": "+", "type": int, "help": "line numbers; the header is 1"},
    "pattern": {"help": "regular expression"},
    "table": {"choices": list(PREVIEW_SPECS), "help": "which stored table"},
    "--files": {
        "default": "*",
        "help": "consider only the files whose names match this glob pattern",
    },
    "--replace": {
        "action": "store_true",
        "help": "replace the flights even if they are more than a trial",
    },
    "--keys": {
        "type": int,
        "default": 3,
        "help": "row keys to show (default: %(default)s)",
    },
    "--fixes": {"help": "CSV file of hand repairs to airport lines"},
    "--buckets": {
        "type": int,
        "help": "hash partitions of the airports and routes (default: by their size)",
    },
    "--quoting": {
        "choices": [quoting.value for quoting in Quoting],
        "default": Quoting.NONE.value,
        "help": "whether flight fields may be quoted, and quoted values may also hold line breaks",
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "time from which the value holds (default: now, in UTC)",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "show the values that held at this time, one in each row",
    },
    "--index": {
        "help": "folder that the command index wrote; saves counting the file's lines"
    },
    "--differences": {
        "action": "store_true",
        "help": "show the rows that differ instead of their numbers",
    },
    "--records": {
        "type": int,
        "default": 10_000,
        "help": "records per file (default: %(default)s)",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show or write its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        result = args.command(spark or build_session(args.cores), args)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)


def _get_source_folder(
    spark: SparkSession, args: Namespace, skip_files: Collection[str] = ()
) -> SourceFolder:
    files = SourceFolder(
        spark, args.source, args.files, skip_files, Quoting(args.quoting)
    )
    for name in files.names(UNCLASSIFIED):
        print(
            f"No loader claims {name}: its header is of no known kind, or its name hides it",
            file=sys.stderr,
        )
    return files


def _run_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load airports, flights, routes and any reference tables, then reconcile row counts with the source files."""
    warehouse = Warehouse(spark, args.warehouse, args.buckets)
    load_delivery(
        _get_source_folder(spark, args).require("airports", "flights"),
        read_fixes(spark, args.fixes),
        warehouse,
    )
    return warehouse.table("reconciliation").read()


def _run_reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile warehouse row counts with the source files, without loading."""
    files = _get_source_folder(spark, args)
    return reconcile_files(
        files.lines("airports"),
        files.lines("flights"),
        Warehouse(spark, args.warehouse),
    )


def _run_verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the warehouse with the source files and count missing, extra and mismatched rows."""
    files = _get_source_folder(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    report = verify_tables(
        files.lines("airports"),
        read_fixes(spark, args.fixes),
        files.lines("flights"),
        warehouse,
    )
    return (
        warehouse.table("differences").read().orderBy("table_name", "key")
        if args.differences
        else report
    )


def _run_fixes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preview each manual fix to the airport files, and list the lines that still need fixing."""
    lines = _get_source_folder(spark, args).require("airports").lines("airports")
    return audit_fixes(lines, read_fixes(spark, args.fixes)).orderBy(
        "file_name", "line_no"
    )


def _run_trial(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a trial load on the first records of each flight file."""
    file_names = _get_source_folder(spark, args).require("flights").names("flights")
    head_lines = read_file_heads(
        spark, args.source, file_names, args.records + 1, Quoting(args.quoting)
    )
    return trial_load_flight_files(
        head_lines, args.records, Warehouse(spark, args.warehouse), args.replace
    ).read()


def _run_resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load new files into flights and routes, resuming any interrupted run."""
    warehouse = Warehouse(spark, args.warehouse)
    files = _get_source_folder(
        spark, args, ResumableFlightLoad(warehouse).finished_files()
    )
    return update_from_delivery(files, read_fixes(spark, args.fixes), warehouse)


def _run_withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back previously loaded flight files from the flights and routes tables."""
    flight_load = ResumableFlightLoad(Warehouse(spark, args.warehouse))
    flight_load.withdraw(args.loaded)
    return flight_load.report()


def _put(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set one airport attribute and show the updated record."""
    warehouse = Warehouse(spark, args.warehouse)
    put_attribute(warehouse, args.code, args.attribute, args.value, args.at)
    return keyed.find_airport(warehouse.table("airports"), args.code)


def _run_fold(spark: SparkSession, args: Namespace) -> None:
    """Compact streaming and small-batch appends into their tables to speed up reads."""
    for compact in (
        fold_flights,
        fold_routes,
        fold_airport_cells,
        fold_departure_windows,
        fold_duty_periods,
    ):
        compact(Warehouse(spark, args.warehouse, args.buckets))


def _run_pickup(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Append records from flight files that have landed since the last run, and list all other files."""
    warehouse = Warehouse(spark, args.warehouse)
    run_until_caught_up(
        append_flight_files(args.source, warehouse, args.files, Quoting(args.quoting))
    )
    other_files_table = warehouse.table("landed_other_files")
    return other_files_table.read() if other_files_table.exists() else None


def _count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the row keys and rows in a warehouse table."""
    return count_table(Warehouse(spark, args.warehouse), args.table)


def _run_preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the rows for the first row keys of a warehouse table."""
    return preview_table(
        Warehouse(spark, args.warehouse), args.table, args.keys
    ).orderBy("key_pos", "row_pos")


def _run_airport(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up an airport."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.as_of:
        return find_airport_as_of(
            warehouse, args.code, args.as_of, args.attributes
        ).orderBy("attribute_name")
    return keyed.find_airport(warehouse.table("airports"), args.code, args.attributes)


def _flights(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the flights for a day or a month."""
    find_flights = (
        keyed.flights_in_month
        if len(args.period) == len("YYYYMM")
        else keyed.flights_on_day
    )
    return find_flights(Warehouse(spark, args.warehouse).table("flights"), args.period)


def _run_route(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up a route's carriers, most frequent first, with names and models if the reference tables are loaded."""
    return keyed.find_route_details(
        Warehouse(spark, args.warehouse), args.origin, args.dest
    )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the three tables as sorted cells for a wide-column store."""
    export_warehouse(Warehouse(spark, args.warehouse), args.target)


def _run_malformed(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the lines whose field count does not match the file header."""
    lines = _get_source_folder(spark, args).require(args.kind).lines(args.kind)
    field_count = (
        quoted_field_count() if args.kind == "airports" else flight_field_count(lines)
    )
    return find_field_count_mismatches(lines, field_count).orderBy(
        "file_name", "line_no"
    )


def _run_unreadable(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the invalid integers in the flight files that would be loaded as null."""
    lines = _get_source_folder(spark, args).require("flights").lines("flights")
    return find_invalid_integers(lines).orderBy("file_name", "line_no", "column_name")


def _run_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show lines from a file by line number."""
    if args.index:
        index = LineIndex.load(spark, args.index, args.source)
    else:
        index = LineIndex.build(spark, args.source, [args.file])
    return index.fetch(args.file, args.numbers).orderBy("line_no")


def _index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the lines in each file and save a small index for fast lookups by line number."""
    index = LineIndex.build(
        spark, args.source, list_files(spark, args.source, args.files)
    )
    index.save(args.target)
    return index.files().orderBy("file_name")


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the lines that match a pattern."""
    matches_df = search_lines(
        read_files(spark, args.source, list_files(spark, args.source, args.files)),
        args.pattern,
    )
    return matches_df.withColumnRenamed("position", "line_no").orderBy(
        "file_name", "line_no"
    )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(
            f"Unknown query {args.name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[args.name](spark, args.data_dir)


_COMMANDS: dict[str, tuple[_Command, list[str]]] = {
    "load": (
        _run_load,
        ["source", "warehouse", "--files", "--quoting", "--fixes", "--buckets"],
    ),
    "trial": (
        _run_trial,
        ["source", "warehouse", "--files", "--quoting", "--records", "--replace"],
    ),
    "resume": (_run_resume, ["source", "warehouse", "--files", "--quoting", "--fixes"]),
    "withdraw": (_run_withdraw, ["warehouse", "loaded"]),
    "put": (_put, ["warehouse", "code", "attribute", "value", "--at"]),
    "pickup": (_run_pickup, ["source", "warehouse", "--files", "--quoting"]),
    "fold": (_run_fold, ["warehouse", "--buckets"]),
    "reconcile": (_run_reconcile, ["source", "warehouse", "--files", "--quoting"]),
    "verify": (
        _run_verify,
        ["source", "warehouse", "--files", "--quoting", "--fixes", "--differences"],
    ),
    "count": (_count, ["warehouse", "table"]),
    "preview": (_run_preview, ["warehouse", "table", "--keys"]),
    "airport": (_run_airport, ["warehouse", "code", "attributes", "--as-of"]),
    "flights": (_flights, ["warehouse", "period"]),
    "route": (_run_route, ["warehouse", "origin", "dest"]),
    "export": (_run_export, ["warehouse", "target"]),
    "malformed": (_run_malformed, ["source", "kind", "--files", "--quoting"]),
    "unreadable": (_run_unreadable, ["source", "--files", "--quoting"]),
    "fixes": (_run_fixes, ["source", "--files", "--quoting", "--fixes"]),
    "index": (_index, ["source", "target", "--files"]),
    "lines": (_run_lines, ["source", "file", "numbers", "--index"]),
    "search": (_search, ["source", "pattern", "--files"]),
    "query": (_run_query, ["name", "data_dir"]),
}


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    common.add_argument(
        "--rows", type=int, default=50, help="rows to show (default: %(default)s)"
    )
    common.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )

    parser = ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
