"""Basic validation rules for raw flight records."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import is_valid_hhmm, has_invalid_date
from skyledger.operators.concurrency import run_concurrently
from skyledger.plans.records import all_not_null
from skyledger.schemas import INTRADAY_FLIGHT_KEY
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

_TIME_COLUMNS = ["dep_time", "arr_time", "sched_dep_time"]
_CODE_COLUMNS = ["carrier", "origin", "dest", "tail_num"]


def violation_conditions() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a record violates the rule.

    A null result is not a violation: a missing time, code or measure does not count as an invalid value.
    """
    return {
        "missing_key": ~all_not_null(*INTRADAY_FLIGHT_KEY),
        "bad_date": has_invalid_date(),
        "bad_clock": reduce(
            or_, (~is_valid_hhmm(time_col) for time_col in _TIME_COLUMNS)
        ),
        "bad_code": reduce(
            or_,
            (~F.col(code_col).rlike(r"\A[A-Z0-9]+\z") for code_col in _CODE_COLUMNS),
        ),
        "bad_measure": F.expr("air_time <= 0 OR distance <= 0"),
    }


def with_violation_reasons(legs: DataFrame) -> DataFrame:
    """Add ``reasons``, the names of the rules that each record violates."""
    rule_names = F.concat_ws(
        ",",
        *(
            F.when(condition, name)
            for name, condition in violation_conditions().items()
        ),
    )
    return legs.withColumn("reasons", F.array_remove(F.split(rule_names, ","), ""))


def validate_and_split_records(legs: DataFrame, warehouse: Warehouse) -> Table:
    """Write valid records to ``sound_records`` and invalid records, with their reasons, to ``faulty_records``.

    Return the ``faulty_records`` table.
    """
    valid_table = warehouse.table("sound_records")
    invalid_table = warehouse.table("faulty_records")
    is_invalid = reduce(or_, violation_conditions().values()).eqNullSafe(True)
    run_concurrently(
        warehouse.spark,
        lambda: valid_table.replace(legs.filter(~is_invalid)),
        lambda: invalid_table.replace(
            with_violation_reasons(legs.filter(is_invalid)).hint("rebalance")
        ),
    )
    return invalid_table
