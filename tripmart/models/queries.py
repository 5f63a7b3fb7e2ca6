"""Train each model on the valid trips from a directory of bronze tables, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.anomalies import score_anomalies
from tripmart.models.demand import forecast_demand
from tripmart.models.predictors import DurationPredictor, FarePredictor, TipPredictor
from tripmart.models.zones import cluster_zones
from tripmart.plans.mart import Mart
from tripmart.sources.scratch import new_scratch_path


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted fares for trips after the training period."""
    return FarePredictor().train_and_score(
        Mart(spark, data_dir).lean_valid_trips, new_scratch_path(spark, "fare_model")
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual durations and those predicted at pickup, in minutes, for trips after the training period."""
    trips = Mart(spark, data_dir).lean_valid_trips
    return DurationPredictor().train_and_score(
        trips, new_scratch_path(spark, "duration_model")
    )


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``tipped`` label and predicted tip probability for trips after the training period."""
    return TipPredictor().train_and_score(
        Mart(spark, data_dir).lean_valid_trips, new_scratch_path(spark, "tip_model")
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily trips per pickup location for May 2019, using January to April as history."""
    return forecast_demand(Mart(spark, data_dir).lean_valid_trips)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations into four groups by their hourly pickup distribution."""
    return cluster_zones(Mart(spark, data_dir).lean_valid_trips)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and main signal for each published trip."""
    return score_anomalies(Mart(spark, data_dir).lean_valid_trips)
