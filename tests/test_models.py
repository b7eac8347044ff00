"""Tests comparing the models with exact solutions, and with naive baselines on held-out flights."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from skyledger.plans.models import queries
from skyledger.plans.models.air_time import fit_air_time
from skyledger.plans.models.arrival_delay import fit_arrival_delays
from skyledger.plans.models.demand import forecast_departures
from skyledger.plans.models.lateness import fit_lateness
from skyledger.plans.models.route_kinds import cluster_routes
from skyledger.plans.records import filter_valid_dates
from skyledger.sources.datasets import read_legs
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_df,
    make_legs,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def flights(sample_dir):
    return (
        pd.DataFrame(run_sql_definition("flights", sample_dir))
        .set_index("seq")
        .sort_index()
    )


def area_under_curve(labels, scores):
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def test_air_time_model_outperforms_median_baseline(spark, sample_dir, flights):
    predictions = (
        queries.air_time_model(spark, sample_dir).toPandas().sort_values("seq")
    )
    assert list(predictions.seq) == list(flights.query("year == 2008").index)
    labelled = predictions.query("air_time > 0")
    median = flights.query("year == 2007 and air_time > 0").air_time.median()
    assert (labelled.predicted_air_time - labelled.air_time).abs().median() <= (
        median - labelled.air_time
    ).abs().median() / 8


def test_unseen_route_is_predicted_from_distance_despite_mixed_units(spark):
    legs_in_miles = [
        {"dest": f"M{miles}", "distance": miles, "air_time": 20 + miles // 10}
        for miles in range(100, 2100, 100)
    ]
    model = fit_air_time(
        make_legs(
            spark, *legs_in_miles, {"dest": "KM", "distance": 2400, "air_time": 170}
        )
    )
    test_df = make_legs(
        spark,
        {"dest": "NEW", "distance": 750},
        {"dest": "KM"},
        {"dest": "NEW", "distance": None},
    )
    predictions = collect_sorted_rows(
        model.predict(test_df), "seq", "predicted_air_time"
    )
    assert_same_rows(predictions, [(1, 95.0), (2, 170.0), (3, 130.0)])


def test_lateness_model_outperforms_carrier_late_rate_baseline(
    spark, sample_dir, flights
):
    predictions = (
        queries.late_arrival_risk(spark, sample_dir)
        .toPandas()
        .set_index("seq")
        .sort_index()
    )
    assert list(predictions.index) == list(flights.query("year == 2008").index)
    labelled = flights.dropna(subset="arr_delay").eval("late = arr_delay >= 15")
    test_df = labelled.query("year == 2008").join(predictions)
    baseline = test_df.carrier.map(
        labelled.query("year == 2007").groupby("carrier").late.mean()
    ).fillna(test_df.late.mean())
    assert list(test_df.is_late) == list(test_df.late)
    assert (
        area_under_curve(test_df.late, test_df.late_probability)
        > area_under_curve(test_df.late, baseline) + 0.02
    )
    assert ((test_df.late_probability - test_df.late) ** 2).mean() < (
        (baseline - test_df.late) ** 2
    ).mean()


def test_predictions_stay_in_range_on_edge_cases(spark, awkward_dir):
    expected = sorted(
        flight["seq"]
        for flight in run_sql_definition("flights", awkward_dir)
        if flight["year"] == 2008
    )
    air_times = collect_sorted_rows(queries.air_time_model(spark, awkward_dir))
    risks = collect_sorted_rows(queries.late_arrival_risk(spark, awkward_dir))
    assert [row[0] for row in air_times] == [row[0] for row in risks] == expected
    assert all(0 < row[2] < np.inf for row in air_times) and all(
        0 < row[2] < 1 for row in risks
    )
    assert all(
        0 <= row[3] < np.inf
        for row in queries.daily_flights_forecast(spark, awkward_dir).collect()
    )


@pytest.mark.parametrize("fit", [fit_air_time, fit_lateness])
def test_model_predicts_with_one_training_row_and_returns_empty_with_none(spark, fit):
    single_flight_df = filter_valid_dates(make_legs(spark, {}))
    assert fit(single_flight_df).predict(single_flight_df).dropna().count() == 1
    assert (
        fit(filter_valid_dates(make_legs(spark, {"air_time": 0, "arr_delay": None})))
        .predict(single_flight_df)
        .count()
        == 0
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_arrival_delay_fits_match_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_df = pd.DataFrame(run_sql_definition("flights", data_dir)).dropna(
        subset=["dep_delay", "distance", "arr_delay"]
    )
    expected = {}
    for carrier, carrier_df in valid_df.groupby("carrier"):
        if len(carrier_df) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(carrier_df)), carrier_df.dep_delay, carrier_df.distance]
            )
            scale = np.abs(design_matrix).max(axis=0)
            weights, rss, *_ = np.linalg.lstsq(
                design_matrix / scale, carrier_df.arr_delay
            )
            expected[carrier] = pytest.approx(
                (len(carrier_df), *weights / scale, np.sqrt(rss[0] / len(carrier_df))),
                rel=1e-8,
            )
    assert {
        row[0]: row[1:]
        for row in queries.arrival_delay_model(spark, data_dir).collect()
    } == expected


def test_fit_is_null_for_collinear_features_and_exact_for_noiseless_data(spark):
    rows = [
        *(("one distance", n, 300, n % 7) for n in range(40)),
        *(("in step", n, 3 * n + 1000, n % 7) for n in range(40)),
        *(("exact", n, n * n, 5 + 2 * n - n * n) for n in range(30)),
        *(("too few", n, n * n, n) for n in range(29)),
    ]
    fits = fit_arrival_delays(
        make_df(
            spark, "carrier string, dep_delay int, distance int, arr_delay int", rows
        )
    )
    expected = [
        ("one distance", 40, *[None] * 4),
        ("in step", 40, *[None] * 4),
        ("exact", 30, 5.0, 2.0, -1.0, 0.0),
    ]
    assert_same_rows(fits.collect(), expected)


def test_rmse_is_numerically_stable_with_extreme_outlier(spark):
    points = np.array(
        [*((n, 100 + n * n, n + n % 7) for n in range(40)), (2 * 10**9, 300, 2 * 10**9)]
    )
    design_matrix = np.column_stack([np.ones(len(points)), points[:, :2]])
    rss = np.linalg.lstsq(design_matrix / design_matrix.max(axis=0), points[:, 2])[1][0]
    rows = [(*point, "WX") for point in points.tolist()]
    fit = fit_arrival_delays(
        make_df(
            spark, "dep_delay int, distance int, arr_delay int, carrier string", rows
        )
    ).first()
    assert fit.rmse == pytest.approx(np.sqrt(rss / len(points)), rel=1e-6)


def test_route_clusters_are_compact_and_numbered_by_traffic(spark, sample_dir):
    routes = queries.route_clusters(spark, sample_dir).toPandas()
    features = routes[["avg_air_time", "avg_arr_delay"]].assign(
        traffic=np.log(routes.n_flights)
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(routes.cluster_id).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.traffic.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == routes.cluster_id).mean() >= 0.97
    assert (
        squared_distances[routes.index, routes.cluster_id].sum()
        <= 0.5 * (scaled_features.values**2).sum()
    )


def test_clustering_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(RuntimeError, match="did not converge"):
        cluster_routes(read_legs(spark, sample_dir), 5, max_iterations=1)


def test_routes_with_identical_features_share_a_cluster(spark):
    legs = make_legs(spark, {}, {"dest": "CCC"}, {"dest": "DDD", "air_time": None})
    assert collect_sorted_rows(cluster_routes(legs, 5)) == [
        ("AAA", "BBB", 1, 50.0, 0.0, 0),
        ("AAA", "CCC", 1, 50.0, 0.0, 0),
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir, flights):
    forecast = queries.daily_flights_forecast(spark, sample_dir).toPandas()
    counts = flights.groupby(["origin", "day_key"]).size().to_dict()
    last_week_day_keys = [
        f"200803{25 + (int(day_key[6:]) - 1) % 7}" for day_key in forecast.day_key
    ]
    baseline = [counts.get(key, 0) for key in zip(forecast.origin, last_week_day_keys)]
    assert len(forecast) == 30 * flights.query("day_key < '20080401'").origin.nunique()
    assert list(forecast.actual_flights) == [
        counts.get(key, 0) for key in zip(forecast.origin, forecast.day_key)
    ]
    errors = forecast.forecast_flights - forecast.actual_flights
    assert (errors**2).mean() < 0.8 * ((baseline - forecast.actual_flights) ** 2).mean()


def test_forecast_is_constant_for_constant_history_and_ignores_future_data(spark):
    start_date = date(2008, 4, 1)
    history = [
        ("AAA", start_date - timedelta(days_ago)) for days_ago in range(1, 15)
    ] * 3
    future_rows = [("AAA", start_date), ("NEW", start_date)] * 50
    forecast = forecast_departures(
        make_df(spark, "origin string, flight_date date", history + future_rows),
        start_date,
        2,
    )
    assert_same_rows(
        forecast.collect(), [("AAA", start_date, 3.0), ("AAA", date(2008, 4, 2), 3.0)]
    )
