"""Daily departure forecasts per airport, using a smoothed level and multiplicative weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.snapshots import snapshot

_HALF_LIFE_DAYS = 21
# Pseudocount added to each weekday to smooth the seasonality of small airports.
_PRIOR_FLIGHTS = 50


def forecast_departures(flights: DataFrame, first_day: date, n_days: int) -> DataFrame:
    """Return ``forecast_flights`` for ``n_days`` starting at ``first_day``, for each origin with earlier flights.

    The level is an exponentially weighted mean of daily counts; days without flights count as zero.
    """
    if n_days < 1:
        raise ValueError(f"A forecast needs at least one day, not {n_days}")
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    age_days = F.date_diff(F.lit(first_day), "flight_date")
    weekday_counts = [
        F.count_if(F.weekday("flight_date") == weekday) + _PRIOR_FLIGHTS
        for weekday in range(7)
    ]
    history = flights.filter(F.col("flight_date") < first_day).groupBy("origin")
    origin_stats = snapshot(
        history.agg(
            F.sum(decay ** (age_days - 1)).alias("recent"),
            F.array(
                *(n * 7 / (F.count("*") + 7 * _PRIOR_FLIGHTS) for n in weekday_counts)
            ).alias("pattern"),
            F.max(age_days).alias("oldest"),
        ),
        n_days=F.max("oldest"),
    )
    total_weight = (1 - decay ** (origin_stats.metrics["n_days"] or 1)) / (1 - decay)

    forecast_dates = F.sequence(
        F.lit(first_day), F.lit(first_day + timedelta(n_days - 1))
    )
    forecast = (
        F.col("recent") / total_weight * F.col("pattern")[F.weekday("flight_date")]
    )
    origin_dates = origin_stats.rows.withColumn(
        "flight_date", F.explode(forecast_dates)
    )
    return origin_dates.select(
        "origin", "flight_date", forecast.alias("forecast_flights")
    )


def backtest_departures(flights: DataFrame, first_day: date, n_days: int) -> DataFrame:
    """Join the output of ``forecast_departures`` with ``actual_flights`` for the same days."""
    holdout = flights.filter(
        F.col("flight_date").between(first_day, first_day + timedelta(n_days - 1))
    )
    actuals = holdout.groupBy("origin", "flight_date").agg(F.count("*").alias("n"))
    return (
        forecast_departures(flights, first_day, n_days)
        .join(actuals, ["origin", "flight_date"], "left")
        .selectExpr(
            "origin",
            "date_format(flight_date, 'yyyyMMdd') AS day_key",
            "coalesce(n, 0) AS actual_flights",
            "forecast_flights",
        )
    )
