"""Per-carrier least-squares regression of arrival delay, showing which carriers make up time in the air.

Notation: ``a`` is departure delay, ``b`` is distance and ``y`` is arrival delay. Two-letter columns are covariances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import snapshot

_FIT_COLUMNS = ["carrier", "n_flights", "intercept", "per_delay_minute", "per_mile"]

# Features whose squared correlation is this close to 1 are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12
# Below this fraction of unexplained variance, the closed-form RMSE loses too much precision.
_RESIDUAL_VARIANCE_TOLERANCE = 1e-5


def fit_arrival_delays(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Regress ``arr_delay`` on ``dep_delay`` and ``distance`` per carrier, returning the coefficients and ``rmse``.

    The coefficients are derived from means and covariances computed in one aggregation. Results are null when there
    is no unique solution, e.g. when all of a carrier's flights have the same distance. Only near-perfect fits, which
    a single extreme outlier can cause, need a second pass to compute the RMSE.
    """
    samples = flights.selectExpr(
        "carrier", "dep_delay AS a", "distance AS b", "arr_delay AS y"
    ).dropna()
    moments = samples.groupBy("carrier").agg(
        F.count("*").alias("n_flights"),
        *(F.avg(name).alias(f"mean_{name}") for name in "aby"),
        *(
            F.covar_pop(*pair).alias(pair)
            for pair in ("aa", "ab", "bb", "ay", "by", "yy")
        ),
    )
    needs_rmse = F.expr("intercept IS NOT NULL AND rmse IS NULL")
    fits = snapshot(
        _solve_normal_equations(moments.filter(F.col("n_flights") >= min_flights)),
        n_lacking=F.count_if(needs_rmse),
    )
    if not fits.metrics["n_lacking"]:
        return fits.rows
    samples_with_fit = lookup_join(
        samples, fits.part(fits.rows.filter(needs_rmse)), ["carrier"], "inner"
    )
    rmse = F.expr(
        "sqrt(avg(pow(y - intercept - per_delay_minute * a - per_mile * b, 2))) AS rmse"
    )
    return fits.rows.filter(~needs_rmse).unionByName(
        samples_with_fit.groupBy(*_FIT_COLUMNS).agg(rmse)
    )


def _solve_normal_equations(moments: DataFrame) -> DataFrame:
    solved = moments.selectExpr(
        "*",
        f"IF(aa * bb - ab * ab > {_COLLINEARITY_TOLERANCE} * aa * bb, aa * bb - ab * ab, NULL) AS determinant",
        "(bb * ay - ab * by) / determinant AS per_delay_minute",
        "(aa * by - ab * ay) / determinant AS per_mile",
        "mean_y - per_delay_minute * mean_a - per_mile * mean_b AS intercept",
        "yy - per_delay_minute * ay - per_mile * by AS unexplained",
    )
    return solved.selectExpr(
        *_FIT_COLUMNS,
        f"IF(unexplained > {_RESIDUAL_VARIANCE_TOLERANCE} * yy, sqrt(unexplained), NULL) AS rmse",
    )
