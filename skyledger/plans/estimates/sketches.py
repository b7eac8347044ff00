"""Estimates from mergeable sketches, whose size does not grow with the number of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.records import all_not_null, filter_valid_keys
from skyledger.schemas import RAW_FLIGHT_KEY, ROUTE_KEY

# 2 ** 14 registers give a standard error of 0.8 percent.
_HYPERLOGLOG_BITS = 14
# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_counts(legs: DataFrame) -> DataFrame:
    """Estimate distinct flights, routes and aircraft per month. The grand total row has an empty ``date_prefix``.

    Only sketches are shuffled, and the overall estimates come from merging the monthly sketches.
    """
    key_hashes = {
        "flights": F.xxhash64(*RAW_FLIGHT_KEY),
        "routes": F.xxhash64(*ROUTE_KEY),
        "aircraft": F.when(F.col("tail_num").isNotNull(), F.xxhash64("tail_num")),
    }
    sketches = [
        F.hll_sketch_agg(key_hash, _HYPERLOGLOG_BITS).alias(name)
        for name, key_hash in key_hashes.items()
    ]
    monthly_sketches = (
        filter_valid_keys(legs).groupBy("ym").agg(F.count("*").alias("n"), *sketches)
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in key_hashes
    ]
    rollup = monthly_sketches.rollup("ym").agg(
        F.sum("n").alias("n_records"), *estimates
    )
    return rollup.selectExpr(
        "coalesce(CAST(ym AS STRING), '') AS date_prefix", "* EXCEPT (ym)"
    )


def estimate_delay_quantiles(
    legs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate departure delay percentiles per airport. Each is an observed value, not an interpolation."""
    quantiles = F.percentile_approx(
        "dep_delay",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    by_origin = legs.filter(all_not_null("origin", "dep_delay")).groupBy("origin")
    return by_origin.agg(
        F.count("*").alias("n_delays"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )
