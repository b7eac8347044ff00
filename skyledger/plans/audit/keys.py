"""Uniqueness checks for candidate keys on the raw records. Comparisons are null-safe, and dates are not validated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.keys import route_key
from skyledger.operators.projections import create_literal_df
from skyledger.operators.snapshots import spill
from skyledger.operators.windows import (
    SplitWindow,
    last_non_null,
    lead_row,
    lag_row,
    row_number,
)
from skyledger.plans.records import count_route_records


def find_duplicate_keys(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of ``keys`` shared by multiple records, whether consecutive or not."""
    key_stats = records.groupBy(*keys).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("n_records"),
    )
    return key_stats.filter("n_records > 1").select(
        "first_seq", "last_seq", *keys, "n_records"
    )


def find_consecutive_key_runs(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return runs of consecutive records, ordered by ``seq``, that have the same ``keys``."""
    keyed = records.select("seq", F.struct(*keys).alias("key"))
    window = SplitWindow(keyed, [], ["seq"])
    numbered = window.apply(
        keyed, place=row_number(), before=lag_row("key"), after=lead_row("key")
    )
    boundaries = numbered.selectExpr(
        "seq",
        "key",
        "place",
        "NOT before.key <=> key AS opens",
        "NOT after.key <=> key AS closes",
    )
    boundaries = spill(boundaries.filter("opens OR closes")).rows
    with_run_start = window.apply(
        boundaries, start=last_non_null(F.expr("IF(opens, struct(seq, place), NULL)"))
    )
    return with_run_start.filter("closes").selectExpr(
        "start.seq AS first_seq",
        "seq AS last_seq",
        "key.*",
        "place - start.place + 1 AS run_length",
    )


def compare_candidate_keys(
    records: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per candidate key with the number of records it would overwrite, using a single scan."""
    columns = list(
        dict.fromkeys(column for key in candidates.values() for column in key)
    )
    # Spark's grouping ID has one bit per column, set where the grouping set leaves that column out.
    grouping_ids = [
        int("".join("0" if column in key else "1" for column in columns), 2)
        for key in candidates.values()
    ]
    grouping_sets = list(dict(zip(grouping_ids, candidates.values())).values())
    key_counts = records.groupingSets(grouping_sets, *columns).agg(
        F.grouping_id().alias("id"), F.count("*").alias("n")
    )
    totals = key_counts.groupBy("id").agg(
        F.count("*").alias("n_keys"),
        F.count_if(F.col("n") > 1).alias("n_repeated_keys"),
        F.sum(F.col("n") - 1).alias("n_lost_records"),
        F.max("n").alias("max_records"),
    )
    id_map = F.map_from_arrays(F.lit(list(candidates)), F.lit(grouping_ids))
    names = create_literal_df(records.sparkSession, "candidate", candidates).withColumn(
        "id", id_map[F.col("candidate")]
    )
    return (
        names.join(totals, "id", "left")
        .drop("id")
        .fillna(0)
        .withColumn("is_unique", F.col("n_lost_records") == 0)
    )


def find_route_key_collisions(legs: DataFrame) -> DataFrame:
    """Return routes whose concatenated codes produce the same key, such as AB to CDE and ABC to DE."""
    keyed = count_route_records(legs).select("origin", "dest", route_key(), "n_records")
    # A key's length bounds the number of ways to split it, so these window partitions are tiny.
    n_pairs = F.count("*").over(Window.partitionBy("route_key")).cast("int")
    return keyed.withColumn("n_pairs", n_pairs).filter("n_pairs > 1")
