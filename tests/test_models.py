"""Tests for the models: exact comparison where the fit is unique, holdout evaluation otherwise."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, col, count, dayofmonth, expr, lit, when

from meterlake.models import (
    anomalies,
    demand,
    duration,
    queries,
    tariff,
    tipping,
    zone_types,
)
from meterlake.models.holdout import split_train_test
from meterlake.operators.cleaning import clean_trips
from meterlake.schemas import DROPOFF_COL, PICKUP_COL, ROUTE_COLUMNS
from meterlake.sources.tables import read_table
from tests.builders import create_source_df, trip
from tests.compare import assert_rows_equal, select, to_tuples

LATEST_FILE_FILTER = "file_year * 12 + file_month = (SELECT max(file_year * 12 + file_month) FROM raw_files)"
PLAUSIBLE_TRIP_FILTER = (
    "trip_distance <= 100 AND trip_duration_minutes BETWEEN 1 AND 180"
)


def test_tariffs_match_least_squares_fit(spark, data_dir):
    months = select(
        data_dir,
        f"""SELECT pickup_year, pickup_month,
            list([1, trip_distance, trip_duration_minutes, fare_amount])
        FROM clean_trips WHERE rate_code = 1 AND fare_amount > 0 AND fare_amount <= 500
            AND {PLAUSIBLE_TRIP_FILTER} GROUP BY ALL HAVING count(*) >= 10""",
    )
    expected = []
    for year, month, rows in months:
        features = np.array(rows)[:, :3]
        fares = np.array(rows)[:, 3]
        coefficients = np.linalg.lstsq(features, fares)[0]
        rmse = math.sqrt(np.mean((features @ coefficients - fares) ** 2))
        expected.append((year, month, len(rows), *coefficients.tolist(), rmse))
    assert_rows_equal(queries.fare_regression(spark, data_dir), expected)


def test_tariff_is_null_when_features_are_collinear(spark):
    same_distance = [
        trip("2024-01-05", 60 * n, trip_distance=0.1, fare_amount=n)
        for n in range(1, 31)
    ]
    same_speed = [
        trip("2024-02-05", 60 * n, trip_distance=0.3 * n + 1) for n in range(1, 31)
    ]
    small_sample = [
        trip("2024-03-05", 60 * n, trip_distance=n * n) for n in range(1, 10)
    ]
    trips_df = clean_trips(
        create_source_df(spark, *same_distance, *same_speed, *small_sample)
    )
    assert_rows_equal(
        tariff.monthly_tariffs(trips_df),
        [(2024, m, 30, None, None, None, None) for m in (1, 2)],
    )


def test_duration_model_halves_median_baseline_mae(spark, medium_dir, tmp_path):
    train, test = split_train_test(read_table(spark, medium_dir, "raw_trips"))
    predictions_df, metrics = duration.evaluate(
        train.trips, test.trips, str(tmp_path / "model")
    )
    actual, predicted = np.array([row[-2:] for row in to_tuples(predictions_df)]).T
    ((median,),) = select(
        medium_dir,
        f"""SELECT median(trip_duration_minutes)
        FROM clean_trips WHERE {PLAUSIBLE_TRIP_FILTER} AND NOT {LATEST_FILE_FILTER}""",
    )
    assert metrics["model_mae"] == pytest.approx(np.abs(actual - predicted).mean())
    assert metrics["baseline_mae"] == pytest.approx(np.abs(actual - median).mean())
    assert metrics["model_mae"] <= metrics["baseline_mae"] / 2


def test_predicts_one_positive_duration_per_plausible_trip(spark, odd_dir):
    rows = to_tuples(queries.trip_duration_model(spark, odd_dir))
    expected = select(
        odd_dir,
        f"""SELECT pickup, pulocationid, dolocationid, trip_distance, trip_duration_minutes
        FROM clean_trips WHERE {PLAUSIBLE_TRIP_FILTER} AND {LATEST_FILE_FILTER}""",
    )
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert all(1 <= row[-1] <= 180 for row in rows)
    assert len({row[:4] for row in rows}) == len({(*row[:4], row[-1]) for row in rows})


def test_tipping_model_ranks_tipped_trips_above_untipped(spark, medium_dir):
    train, test = split_train_test(read_table(spark, medium_dir, "raw_trips"))
    zones_df = read_table(spark, medium_dir, "zones")
    predictions_df, metrics = tipping.evaluate(train.trips, test.trips, zones_df)
    tipped, probability = np.array([row[-2:] for row in to_tuples(predictions_df)]).T
    concordance = np.sign(
        np.subtract.outer(probability[tipped == 1], probability[tipped == 0])
    )
    assert metrics["auc"] == pytest.approx((concordance.mean() + 1) / 2)
    assert metrics["auc"] >= 0.7


def test_predicts_one_tip_probability_per_card_trip(spark, odd_dir):
    rows = to_tuples(queries.tip_propensity_model(spark, odd_dir))
    expected = select(
        odd_dir,
        f"""SELECT vendorid, pickup, pulocationid, dolocationid, trip_distance, tip_amount > 0
        FROM clean_trips WHERE payment_type = 1 AND isfinite(tip_amount) AND {LATEST_FILE_FILTER}""",
    )
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert all(0 <= row[-1] <= 1 for row in rows)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_outperforms_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train, test = split_train_test(read_table(spark, data_dir, "raw_trips"))
    forecast_df, metrics = demand.evaluate(
        train, test, read_table(spark, data_dir, "zones")
    )
    baseline = dict(
        select(
            data_dir,
            f"""SELECT district, count(*) / (
                SELECT sum(24 * day(last_day(make_date(file_year, file_month, 1))))
                FROM raw_files WHERE NOT {LATEST_FILE_FILTER}
            ) FROM clean_trips JOIN zones ON locationid = pulocationid
            WHERE NOT {LATEST_FILE_FILTER} GROUP BY district""",
        )
    )
    rows = to_tuples(forecast_df)
    assert metrics["model_sse"] == pytest.approx(
        sum((row[2] - row[3]) ** 2 for row in rows)
    )
    assert metrics["baseline_sse"] == pytest.approx(
        sum((r[2] - baseline[r[0]]) ** 2 for r in rows)
    )
    assert metrics["model_sse"] < metrics["baseline_sse"]


def test_forecast_covers_every_hour_without_data_leakage(spark, odd_dir):
    forecast_df = queries.hourly_demand_forecast(spark, odd_dir)
    actual_counts = select(
        odd_dir,
        f"""SELECT district, date_trunc('hour', pickup), count(*)
        FROM clean_trips JOIN zones ON locationid = pulocationid
        WHERE district IS NOT NULL AND {LATEST_FILE_FILTER} GROUP BY ALL""",
    )
    assert (
        forecast_df.filter("predicted_trips >= 0").count()
        == forecast_df.count()
        == 5 * 31 * 24
    )
    assert_rows_equal(
        forecast_df.filter("actual_trips > 0").drop("predicted_trips"), actual_counts
    )
    train, test = split_train_test(read_table(spark, odd_dir, "raw_trips"))
    empty_test = test._replace(trips=test.trips.limit(0))
    train_only_forecast_df = demand.evaluate(
        train, empty_test, read_table(spark, odd_dir, "zones")
    ).predictions
    assert_rows_equal(
        train_only_forecast_df.drop("actual_trips"), forecast_df.drop("actual_trips")
    )


@pytest.fixture
def flooded(spark, medium_dir):
    """Return (train, test, zones), where a third of the training rows duplicate one outlier."""
    raw_df = read_table(spark, medium_dir, "raw_trips")
    ((zone,),) = select(medium_dir, "SELECT mode(pulocationid) FROM clean_trips")
    outlier = trip(
        seconds=9000, vendorid=2, pulocationid=zone, dolocationid=zone, tip_amount=0.0
    )
    train, test = split_train_test(
        raw_df.unionByName(create_source_df(spark, *[outlier] * 15_000))
    )
    return train, test, read_table(spark, medium_dir, "zones")


def test_forecast_is_robust_to_duplicates(flooded):
    metrics = demand.evaluate(*flooded).metrics
    assert metrics["model_sse"] < metrics["baseline_sse"]


def test_tipping_model_is_robust_to_duplicates(flooded):
    train, test, zones_df = flooded
    assert tipping.evaluate(train.trips, test.trips, zones_df).metrics["auc"] >= 0.7


def test_duration_model_is_robust_to_duplicates(spark, medium_dir, flooded, tmp_path):
    original_train, test = split_train_test(read_table(spark, medium_dir, "raw_trips"))
    original_mae, mae_with_duplicates = (
        duration.evaluate(train.trips, test.trips, str(tmp_path / name)).metrics[
            "model_mae"
        ]
        for name, train in (("usual", original_train), ("flooded", flooded[0]))
    )
    assert mae_with_duplicates <= original_mae * 1.05


def test_models_predict_first_month_without_training_data(spark, odd_dir, tmp_path):
    empty_train, test = split_train_test(create_source_df(spark, trip()))
    zones_df = read_table(spark, odd_dir, "zones")
    duration_result = duration.evaluate(
        empty_train.trips, test.trips, str(tmp_path / "model")
    )
    assert 1 <= duration_result.predictions.first().predicted_minutes <= 180
    tipping_result = tipping.evaluate(empty_train.trips, test.trips, zones_df)
    assert tipping_result.predictions.first().tip_probability == pytest.approx(0.5)


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir):
    counts = defaultdict(lambda: np.zeros(24))
    for zone, hour in select(
        data_dir, "SELECT pulocationid, pickup_hour FROM clean_trips"
    ):
        counts[zone][hour] += 1
    zones = sorted(
        zone for zone in counts if zone is not None and counts[zone].sum() >= 20
    )
    rows = sorted(to_tuples(queries.zone_profile_clusters(spark, data_dir)))
    assert [row[:3] for row in rows] == [
        (z, counts[z].sum(), counts[z].argmax()) for z in zones
    ]

    labels = np.array([row[3] for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    profiles = np.array([counts[zone] / counts[zone].sum() for zone in zones])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(zones)), labels]
    assert np.allclose(assigned_distances, [row[4] for row in rows]) and np.allclose(
        assigned_distances, distances.min(axis=1)
    )


@pytest.mark.parametrize("hours", [[], [8, 8], [8, 9, 8, 10]])
def test_cluster_count_is_capped_by_distinct_profiles(spark, hours):
    rows = [
        trip(f"2024-02-05 {hour:02}:00", pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    clusters_df = zone_types.cluster_zones(
        clean_trips(create_source_df(spark, *rows * 20))
    )
    assert_rows_equal(
        clusters_df,
        [(zone, 20, hour, hour - 8, 0.0) for zone, hour in enumerate(hours)],
    )


def test_injected_anomalies_are_flagged_with_expected_signal(spark, medium_dir):
    raw_df = read_table(spark, medium_dir, "raw_trips")
    is_held_out = dayofmonth(PICKUP_COL) == 15
    model = anomalies.fit_anomaly_model(clean_trips(raw_df.filter(~is_held_out)))
    normal_df = (
        clean_trips(raw_df.filter(is_held_out))
        .filter("rate_code = 1")
        .select(*raw_df.columns)
    )
    fare = col("fare_amount")
    total = col("total_amount")
    overrides_by_signal = {
        "fare": {"fare_amount": fare * 3, "total_amount": total + fare * 2},
        "total": {"total_amount": total + 15},
        "tip": {
            "tip_amount": col("tip_amount") + fare * 4,
            "total_amount": total + fare * 4,
        },
        "clock": {
            name: col(name) - expr("INTERVAL 728 DAYS")
            for name in (PICKUP_COL, DROPOFF_COL)
        },
        "pace": {DROPOFF_COL: col(PICKUP_COL) + expr("INTERVAL 2 SECONDS")},
        "passengers": {"passenger_count": lit(40.0)},
    }

    def compute_flag_rate(df, condition):
        return anomalies.score(model, df).agg(avg(condition.cast("int"))).first()[0]

    assert compute_flag_rate(normal_df, col("is_anomaly")) < 0.05
    for signal, overrides in overrides_by_signal.items():
        is_detected = col("is_anomaly") & (col("main_signal") == signal)
        assert (
            compute_flag_rate(normal_df.withColumns(overrides), is_detected) > 0.9
        ), signal


@pytest.mark.parametrize("route", ["rare", "unseen"])
def test_distance_outliers_are_flagged_for_any_route_and_rate_code(
    spark, medium_dir, route
):
    raw_df = read_table(spark, medium_dir, "raw_trips")
    is_rare = count("*").over(Window.partitionBy(*ROUTE_COLUMNS)) < 8
    should_corrupt = is_rare & (
        (col("rate_code") != 1) | (dayofmonth(PICKUP_COL) == 15)
    )
    corrupted_df = raw_df.withColumn(
        "trip_distance", when(should_corrupt, 900.0).otherwise(raw_df.trip_distance)
    )
    model = anomalies.fit_anomaly_model(clean_trips(corrupted_df))
    outliers_df = (
        clean_trips(corrupted_df).filter("trip_distance = 900").select(*raw_df.columns)
    )
    if route == "unseen":
        outliers_df = outliers_df.withColumns(dict.fromkeys(ROUTE_COLUMNS, lit(10**6)))
    for rate in (1, 2, 5):
        scores_df = anomalies.score(model, outliers_df.filter(f"rate_code = {rate}"))
        assert scores_df.agg(avg(col("is_anomaly").cast("int"))).first()[0] > 0.9, rate


def test_trip_without_matching_group_is_scored_against_global_baseline(spark):
    normal_trips = [trip(pulocationid=zone, rate_code=5.0) for zone in range(20)]
    model = anomalies.fit_anomaly_model(
        clean_trips(create_source_df(spark, *normal_trips))
    )
    outlier = trip(
        seconds=754 * 40, trip_distance=100.0, pulocationid=99, rate_code=5.0
    )
    scored_row = anomalies.score(model, create_source_df(spark, outlier)).first()
    assert (scored_row.is_anomaly, scored_row.main_signal) == (True, "distance")


def test_every_record_has_finite_anomaly_score(spark, odd_dir):
    scores = [
        row.anomaly_score
        for row in queries.trip_anomaly_scores(spark, odd_dir).collect()
    ]
    assert len(scores) == read_table(spark, odd_dir, "raw_trips").count()
    assert all(0 <= score < math.inf for score in scores)
