"""Detect trips with inconsistent distance, duration, route or amounts, and identify the main signal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.bands import first_matching_label
from tripmart.functions.money import is_finite
from tripmart.models.predictors import DurationPredictor, FarePredictor, Predictor
from tripmart.operators.joins import join_lookup
from tripmart.operators.quantiles import quantile, build_ranked_histogram
from tripmart.parallel import run_parallel
from tripmart.plans.rules import PLAUSIBLE_TRIP_CONDITION
from tripmart.schemas import ROUTE_KEY, TRIP_KEY, TRIP_MEASURES_SCHEMA
from tripmart.sources.scratch import stage

# Deviations of a trip from its expected values. Like a logarithm, asinh turns ratios into
# differences, but it is also defined for the zero and negative values found in anomalous trips.
ANOMALY_SIGNALS = {
    "fare": "asinh(fare_amount) - asinh(expected_fare)",
    "duration": "asinh(trip_duration_min) - asinh(expected_minutes)",
    "distance": "asinh(trip_distance) - asinh(route_distance)",
    "distance_on_thin_route": "if(route_distance IS NULL, asinh(trip_distance), NULL)",
    "tip": "tip_amount / (abs(fare_amount) + 1)",
    "total": "asinh(total_amount - fare_amount - tip_amount - coalesce(extra, 0) - coalesce(tolls_amount, 0))",
}

_MIN_ROUTE_TRIPS = 5
_MIN_SPREAD = 0.05
# The 2.5th and 97.5th percentiles of a normal distribution lie this many standard deviations apart.
_STDDEVS_IN_95_PCT_RANGE = 3.92


def score_anomalies(trips: DataFrame, threshold: float = 8) -> DataFrame:
    """Return each trip's ``anomaly_score`` and ``main_signal``, flagging scores above ``threshold``.

    Expected fares, durations and route distances are estimated from the input trips. Each signal is
    converted to a robust z-score around its median, and the anomaly score is their Euclidean norm.
    Null signals contribute zero. A NaN or infinite signal also contributes zero, but flags the trip
    as an anomaly and becomes its main signal. On routes with too few trips to estimate a median
    distance, the distance is compared with the pooled distances of all such routes.
    """
    input_cols = (
        "rate_code_id",
        "trip_date",
        "pickup_hour",
        "trip_duration_min",
        *TRIP_MEASURES_SCHEMA.names,
    )
    trips = stage(trips.select(*TRIP_KEY, *input_cols))
    predicted_fare, predicted_minutes, route_distances = run_parallel(
        trips.sparkSession,
        lambda: _fit_and_predict(FarePredictor(), trips),
        lambda: _fit_and_predict(DurationPredictor(), trips),
        lambda: stage(_median_route_distances(trips)),
    )
    expected_cols = {
        "expected_fare": F.when(F.expr(PLAUSIBLE_TRIP_CONDITION), predicted_fare),
        "expected_minutes": F.when(F.expr("trip_distance >= 0"), predicted_minutes),
    }
    signals = (
        join_lookup(trips, route_distances, ROUTE_KEY)
        .withColumns(expected_cols)
        .selectExpr(
            *TRIP_KEY,
            *(f"{signal} AS {name}" for name, signal in ANOMALY_SIGNALS.items()),
        )
    )
    non_finite_signal = first_matching_label(
        {name: f"abs({name}) >= double('inf')" for name in ANOMALY_SIGNALS}
    )
    signal_structs = ", ".join(
        f"struct({name} AS size, '{name}' AS name)" for name in ANOMALY_SIGNALS
    )
    return (
        signals.withColumns({"broken": non_finite_signal, **_robust_z_scores(signals)})
        .withColumn("anomaly_score", reduce(F.hypot, ANOMALY_SIGNALS))
        .selectExpr(
            *TRIP_KEY,
            "anomaly_score",
            f"coalesce(broken, if(anomaly_score > 0, greatest({signal_structs}).name, NULL)) AS main_signal",
            f"broken IS NOT NULL OR anomaly_score > {threshold} AS is_anomaly",
        )
    )


def _fit_and_predict(predictor: Predictor, trips: DataFrame) -> Column:
    train_df = predictor.usable(trips)
    return (
        F.lit(None).cast("double")
        if train_df.isEmpty()
        else predictor.predict(predictor.fit(train_df))
    )


def _median_route_distances(trips: DataFrame) -> DataFrame:
    """Return the median distance of each route with at least ``_MIN_ROUTE_TRIPS`` positive distances."""
    return (
        build_ranked_histogram(
            trips.filter("trip_distance > 0"),
            ROUTE_KEY,
            "rint(trip_distance * 10) / 10",
        )
        .filter(f"value_count >= {_MIN_ROUTE_TRIPS}")
        .groupBy(*ROUTE_KEY)
        .agg(quantile(0.5).alias("route_distance"))
    )


def _robust_z_scores(signals: DataFrame) -> dict[str, Column]:
    """Return each signal's absolute z-score around the median, scaled using its central 95% range."""
    percentiles_df = signals.agg(
        *(
            F.percentile_approx(
                F.when(is_finite(name), F.col(name)), [0.025, 0.5, 0.975], 1000
            )
            for name in ANOMALY_SIGNALS
        )
    )
    z_scores = {}
    for name, percentiles in zip(ANOMALY_SIGNALS, percentiles_df.first()):
        low, median, high = percentiles or (0, 0, 0)
        robust_stddev = max((high - low) / _STDDEVS_IN_95_PCT_RANGE, _MIN_SPREAD)
        z_scores[name] = F.when(
            is_finite(name), F.abs(F.col(name) - median) / robust_stddev
        ).otherwise(0.0)
    return z_scores
