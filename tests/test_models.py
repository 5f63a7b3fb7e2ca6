"""Tests that models beat their baselines on held-out trips, avoid target leakage, and handle edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, bronze, collect_sorted_rows, make_trip
from tripmart.models import queries
from tripmart.models.anomalies import score_anomalies
from tripmart.models.metrics import evaluate_classification
from tripmart.models.predictors import DurationPredictor, FarePredictor, TipPredictor
from tripmart.models.zones import cluster_zones, build_hourly_profiles
from tripmart.plans.mart import Mart
from tripmart.plans.silver import trip_copies
from tripmart.schemas import TRIP_KEY

pytestmark = pytest.mark.slow

MOVING_TRIP_FILTER = (
    "trip_distance > 0 AND trip_duration_min > 0 AND trip_duration_min <= 180"
)


@pytest.mark.parametrize(
    ("predictor", "most_error"), [(FarePredictor(), 0.35), (DurationPredictor(), 0.6)]
)
def test_regressors_beat_training_mean_baseline(
    spark, sample_dir, tmp_path, predictor, most_error
):
    trips_df = Mart(spark, sample_dir).lean_valid_trips
    actual, predicted = np.array(
        collect_sorted_rows(
            predictor.train_and_score(trips_df, str(tmp_path)).drop(*TRIP_KEY)
        )
    ).T
    training_mean = (
        predictor.usable(trips_df)
        .filter("trip_date < '2019-05-01'")
        .agg(F.avg(predictor.target))
        .first()[0]
    )
    mae = np.abs(actual - predicted).mean()
    baseline_mae = np.abs(actual - training_mean).mean()
    assert mae <= most_error * baseline_mae
    assert tuple(spark.read.parquet(f"{tmp_path}/metrics").first()) == pytest.approx(
        (len(actual), mae, baseline_mae)
    )


def test_tip_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, sample_dir, tmp_path
):
    predictions_df = TipPredictor().train_and_score(
        Mart(spark, sample_dir).lean_valid_trips, str(tmp_path)
    )
    labels, probabilities = np.array(
        collect_sorted_rows(predictions_df.drop(*TRIP_KEY))
    ).T
    auc = (
        np.sign(
            np.subtract.outer(probabilities[labels == 1], probabilities[labels == 0])
        ).mean()
        + 1
    ) / 2
    assert auc >= 0.75
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.07)
    assert spark.read.parquet(
        f"{tmp_path}/metrics"
    ).first().area_under_roc == pytest.approx(auc)


def test_fare_predictions_have_no_target_leakage(spark, tmp_path):
    training_trips = [
        make_trip(trip_distance=float(miles), fare_amount=3.0 + 2 * miles)
        for miles in range(1, 9)
    ]
    holdout_trips = [
        make_trip("2019-05-01 00:00:00", trip_distance=4.0, fare_amount=fare)
        for fare in (1.0, 900.0)
    ]
    predictions_df = FarePredictor().train_and_score(
        trip_copies(bronze(spark, *training_trips, *holdout_trips)), str(tmp_path)
    )
    assert [row.predicted_fare for row in predictions_df.collect()] == pytest.approx(
        [11.0, 11.0], abs=0.01
    )


@pytest.mark.parametrize(
    "predictor", [FarePredictor(), DurationPredictor(), TipPredictor()], ids=type
)
def test_predictors_handle_empty_and_single_row_training_sets(
    spark, tmp_path, predictor
):
    holdout_trip = make_trip("2019-05-02 08:00:00")
    assert predictor.train_and_score(
        trip_copies(bronze(spark, holdout_trip)), str(tmp_path)
    ).isEmpty()
    predictions_df = predictor.train_and_score(
        trip_copies(bronze(spark, make_trip(), holdout_trip)), str(tmp_path)
    )
    ((*_, actual, predicted),) = collect_sorted_rows(predictions_df)
    assert predicted == pytest.approx(float(actual), abs=0.01)


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast_df = queries.zone_demand_forecast(spark, sample_dir)
    actual, naive, predicted = np.array(
        collect_sorted_rows(
            forecast_df, "actual_trips", "naive_trips", "forecast_trips"
        )
    ).T
    assert (predicted >= 0).all()
    assert ((actual - predicted) ** 2).sum() <= 0.9 * ((actual - naive) ** 2).sum()


def test_zone_clustering_converges_and_reduces_within_cluster_variance(
    spark, sample_dir
):
    _, _, cluster_ids, distances = map(
        np.array,
        zip(*collect_sorted_rows(queries.zone_profile_clusters(spark, sample_dir))),
    )
    profiles = np.array(
        [
            shares
            for *_, shares in collect_sorted_rows(
                build_hourly_profiles(Mart(spark, sample_dir).valid_trips, 20)
            )
        ]
    )
    centroids = np.array(
        [
            profiles[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in (1, 2, 3, 4)
        ]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4]
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(cluster_ids)), cluster_ids - 1]
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_cluster_count_does_not_exceed_distinct_profile_count(spark):
    hour_by_location = {1: "22", 2: "08", 3: "22", None: "12"}
    trips = [
        make_trip(f"2019-01-01 {hour}:00:00", pickup_location_id=location)
        for location, hour in hour_by_location.items()
    ]
    clusters_df = cluster_zones(
        trip_copies(
            bronze(
                spark, *trips * 20, make_trip(None, pickup_location_id=1), make_trip()
            )
        )
    )
    assert_same_rows(
        collect_sorted_rows(clusters_df),
        [(1, 20, 1, 0.0), (2, 20, 2, 0.0), (3, 20, 1, 0.0)],
    )


def test_injected_anomalies_are_flagged_with_expected_signal(spark, sample_dir):
    # Each synthetic trip is normal except for the signal named by its key.
    trips_by_signal = {
        "fare": make_trip(fare_amount=95.0, total_amount=96.0),
        "duration": make_trip(minutes=900),
        "tip": make_trip(tip_amount=40.0, total_amount=49.0),
        "total": make_trip(total_amount=900.0),
    }
    injected_df = bronze(
        spark,
        *(
            {**row, "vendor_id": -index}
            for index, row in enumerate(trips_by_signal.values(), 1)
        ),
    )
    scores_df = score_anomalies(
        Mart(spark, sample_dir).valid_trips.unionByName(trip_copies(injected_df))
    )
    flagged_rows = collect_sorted_rows(
        scores_df.filter("vendor_id < 0 AND is_anomaly"), "vendor_id", "main_signal"
    )
    assert [signal for _, signal in reversed(flagged_rows)] == list(trips_by_signal)
    assert scores_df.selectExpr("avg(int(is_anomaly))").first()[0] < 0.03


def test_every_valid_trip_gets_a_finite_anomaly_score(spark, awkward_dir):
    scores_df = queries.trip_anomaly_scores(spark, awkward_dir)
    assert collect_sorted_rows(scores_df, *TRIP_KEY) == collect_sorted_rows(
        Mart(spark, awkward_dir).valid_trips, *TRIP_KEY
    )
    assert all(
        0 <= score < np.inf
        for (score,) in collect_sorted_rows(scores_df, "anomaly_score")
    )


def test_tip_predictor_learns_separate_weight_per_payment_type(spark, tmp_path):
    pickup_times = ("2019-01-10 08:00:00", "2019-05-10 08:00:00")
    trips = [
        make_trip(
            pickup_time, payment_type=payment_type, tip_amount=float(payment_type % 2)
        )
        for pickup_time in pickup_times
        for payment_type in range(80)
    ]
    TipPredictor().train_and_score(trip_copies(bronze(spark, *trips)), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/metrics").first().area_under_roc == 1


def test_auc_distinguishes_nearly_equal_probabilities(spark):
    predictions_df = spark.range(1000).selectExpr(
        "id >= 500 AS tipped", "0.5D + id * 1e-12 AS chance"
    )
    assert (
        evaluate_classification(predictions_df, "tipped", "chance")
        .first()
        .area_under_roc
        == 1
    )


def test_anomaly_scoring_is_unclipped_and_handles_sparse_routes_and_nan(spark):
    # Each synthetic trip has a unique route.
    overrides = [
        {"tip_amount": 1e5},
        {"tip_amount": 1e7},
        {"tip_amount": np.nan},
        {"trip_distance": 150.0},
    ]
    trips = [
        make_trip(vendor_id=n, dropoff_location_id=n, **override)
        for n, override in enumerate(overrides + [{}] * 200)
    ]
    trips[3]["dropoff_datetime"] = None
    scores = [
        row[-3:]
        for row in collect_sorted_rows(
            score_anomalies(trip_copies(bronze(spark, *trips)))
        )
    ]
    assert 1000 < scores[0][0] < scores[1][0] / 50
    assert scores[2] == (pytest.approx(0, abs=1), "tip", True)
    assert scores[3][1:] == ("distance_on_thin_route", True)
