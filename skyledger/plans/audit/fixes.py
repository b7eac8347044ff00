"""Validate manual fixes against the airport files before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.versions import get_latest_records
from skyledger.plans.loading.airports import LINE_KEY, line_rejection_reason
from skyledger.sources.airport_csv import parse_airport_lines

_FIX_STATUS_SQL = """CASE
    WHEN is_faulty IS NULL THEN 'no_line'
    WHEN fix_id IS NULL THEN 'unrepaired'
    WHEN coalesce(fixed_iata, '') = '' THEN 'bad_fix'
    WHEN is_faulty THEN 'repaired'
    ELSE 'overridden' END"""


def audit_fixes(lines: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return one row per line that has or needs a fix, with its fix count and latest fix.

    A fix's status is ``no_line`` (no matching line), ``bad_fix`` (no IATA code), ``repaired`` (replaces an invalid
    line) or ``overridden`` (replaces a valid one). An override with ``changes_code`` suggests that line numbers have
    shifted since the fix was written. A load rejects exactly the ``bad_fix`` and ``unrepaired`` lines.
    """
    validated = parse_airport_lines(lines).select(
        *LINE_KEY, "iata", line_rejection_reason().isNotNull().alias("is_faulty")
    )
    fix_codes = fixes.selectExpr(*LINE_KEY, "fix_id", "iata AS fixed_iata")
    latest_fixes = get_latest_records(
        fix_codes, LINE_KEY, ["fix_id"], n_fixes=F.count("*")
    )
    audited = (
        validated.join(latest_fixes, LINE_KEY, "full")
        .filter("is_faulty OR n_fixes > 0")
        .withColumn("status", F.expr(_FIX_STATUS_SQL))
    )
    return audited.selectExpr(
        *LINE_KEY,
        "status",
        "zeroifnull(n_fixes) AS n_fixes",
        "fix_id",
        "IF(status = 'overridden', fixed_iata <> iata, NULL) AS changes_code",
    )
