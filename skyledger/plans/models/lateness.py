"""Late arrival prediction from features known before departure.

This is a naive Bayes model: each factor adjusts the prior log-odds by the late rate observed at its level. It trains
in one pass, whereas logistic regression would need dozens for almost the same accuracy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import Snapshot, snapshot
from skyledger.plans.records import LATE_THRESHOLD_MINUTES

_FACTORS = {
    "carrier": "carrier",
    "origin": "origin",
    "hour": "sched_dep_time DIV 100",
    "month": "month",
    "weekday": "weekday(flight_date)",
}
# Pseudocount added to each factor level to shrink rare levels towards the overall late rate.
_PRIOR_FLIGHTS = 200


def is_late() -> Column:
    """Return whether a flight arrived late, or null if its delay is unknown."""
    return F.col("arr_delay") >= LATE_THRESHOLD_MINUTES


@dataclass(frozen=True)
class LatenessModel:
    """The overall late rate, with total and late flight counts for each factor level."""

    late_share: float
    counts: Snapshot

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add ``late_probability``. Unseen levels have no effect. Return no rows if the training set was empty."""
        prior_log_odds = math.log(self.late_share / (1 - self.late_share))
        smoothed_rate = (F.col("n_late") + _PRIOR_FLIGHTS * self.late_share) / (
            F.col("n") + _PRIOR_FLIGHTS
        )
        shifts = self.counts.rows.withColumn(
            "shift", F.log(smoothed_rate / (1 - smoothed_rate)) - prior_log_odds
        )
        scored = flights.filter(F.lit(self.counts.n_rows > 0)).withColumn(
            "log_odds", F.lit(prior_log_odds)
        )
        for factor, level_sql in _FACTORS.items():
            factor_shifts = self.counts.part(
                shifts.filter(F.col("factor") == factor).select("level", "shift")
            )
            joined = lookup_join(
                scored.withColumn("level", F.expr(f"STRING({level_sql})")),
                factor_shifts,
                ["level"],
            )
            scored = joined.selectExpr(
                *flights.columns, "log_odds + coalesce(shift, 0) AS log_odds"
            )
        return scored.selectExpr(
            *flights.columns, "1 / (1 + exp(-log_odds)) AS late_probability"
        )


def fit_lateness(flights: DataFrame) -> LatenessModel:
    """Fit the model on flights with a non-null arrival delay."""
    factor_cols = [
        F.expr(f"STRING({level_sql}) AS {factor}")
        for factor, level_sql in _FACTORS.items()
    ]
    labelled = flights.filter("arr_delay IS NOT NULL").select(
        is_late().alias("is_late"), *factor_cols
    )
    groups = labelled.unpivot("is_late", list(_FACTORS), "factor", "level").groupBy(
        "factor", "level"
    )
    # Laplace smoothing keeps the log-odds finite when all flights have the same label.
    late_share = F.expr("(coalesce(sum(n_late), 0) + 1) / (coalesce(sum(n), 0) + 2)")
    counts = snapshot(
        groups.agg(F.count("*").alias("n"), F.count_if("is_late").alias("n_late")),
        late_share=late_share,
    )
    return LatenessModel(counts.metrics["late_share"], counts)
