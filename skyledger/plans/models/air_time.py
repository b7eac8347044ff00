"""Air time prediction using route medians, with a linear regression on distance for unseen routes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import Snapshot, snapshot
from skyledger.schemas import ROUTE_KEY

_MEDIAN_ACCURACY = 200
# Some routes report kilometres. Refit once per threshold, excluding routes whose relative error exceeds it.
_TRIM_THRESHOLDS = (0.3, 0.15)


@dataclass(frozen=True)
class AirTimeModel:
    """Per-route median air times, their overall median, and the coefficients of a regression on distance."""

    routes: Snapshot
    typical: float | None
    intercept: float | None
    per_mile: float | None

    def predict(
        self, flights: DataFrame, *, like: DataFrame | None = None
    ) -> DataFrame:
        """Add ``predicted_air_time`` (at least one minute). Return no rows if the training set was empty."""
        medians = self.routes.part(self.routes.rows.select(*ROUTE_KEY, "minutes"))
        linear_estimate = F.when(
            F.col("distance") > 0,
            _predict_linear("distance", self.intercept, self.per_mile),
        )
        minutes = F.greatest(
            F.coalesce("minutes", linear_estimate, F.lit(self.typical)), F.lit(1.0)
        )
        predictions = lookup_join(flights, medians, ROUTE_KEY, like=like).withColumn(
            "predicted_air_time", minutes
        )
        return predictions.drop("minutes").filter(F.lit(self.routes.n_rows > 0))


def fit_air_time(flights: DataFrame) -> AirTimeModel:
    """Fit the model in one scan of the flights with a positive air time. The regression uses route medians."""
    medians = (
        flights.filter("air_time > 0")
        .groupBy(*ROUTE_KEY)
        .agg(
            F.percentile_approx("air_time", 0.5, _MEDIAN_ACCURACY)
            .cast("double")
            .alias("minutes"),
            F.percentile_approx(
                F.expr("IF(distance > 0, distance, NULL)"), 0.5, _MEDIAN_ACCURACY
            ).alias("miles"),
        )
    )
    routes = snapshot(
        medians, typical=F.percentile_approx("minutes", 0.5), line=_least_squares()
    )
    coefficients: Row = routes.metrics["line"]
    for threshold in _TRIM_THRESHOLDS:
        is_inlier = F.abs(
            F.col("minutes") - _predict_linear("miles", *coefficients)
        ) <= threshold * F.col("minutes")
        refitted = routes.rows.filter(is_inlier).agg(_least_squares()).first()[0]
        if refitted.per_mile is not None:
            coefficients = refitted
    return AirTimeModel(routes, routes.metrics["typical"], *coefficients)


def _least_squares() -> Column:
    return F.expr(
        "struct(regr_intercept(minutes, miles) AS intercept, regr_slope(minutes, miles) AS per_mile)"
    )


def _predict_linear(
    distance_col: str, intercept: float | None, per_mile: float | None
) -> Column:
    return F.col(distance_col).cast("double") * per_mile + intercept
