"""Predict trip fare, duration and tip probability, using a time-based train/test split."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import is_finite
from tripmart.models.linear import LinearModel, Term, build_categorical_term
from tripmart.models.metrics import evaluate_regression, evaluate_classification
from tripmart.plans.rules import PLAUSIBLE_TRIP_CONDITION
from tripmart.schemas import TRIP_KEY
from tripmart.sources.scratch import stage
from tripmart.sources.tables import Table

log = logging.getLogger(__name__)

TRAIN_CUTOFF_DATE = date(2019, 5, 1)


class Predictor(ABC):
    """Base class for predicting ``target`` from ``inputs`` and the trip key, output as ``prediction``."""

    target: str
    prediction: str
    inputs: tuple[str, ...]

    @abstractmethod
    def usable(self, trips: DataFrame) -> DataFrame:
        """Return the trips with a valid, non-null target."""

    @abstractmethod
    def fit(self, train_df: DataFrame) -> LinearModel:
        """Fit a model on a non-empty DataFrame of usable trips."""

    @abstractmethod
    def predict(self, model: LinearModel) -> Column:
        """Return the prediction column, which is finite and non-null even for null or unseen IDs."""

    def evaluate(self, predictions: DataFrame, train_df: DataFrame) -> DataFrame:
        """Return a single row of evaluation metrics for ``predictions``."""
        return evaluate_regression(
            predictions,
            self.target,
            self.prediction,
            train_df.agg(F.avg(self.target)).first()[0],
        )

    def train_and_score(
        self, trips: DataFrame, output_dir: str, cutoff_date: date = TRAIN_CUTOFF_DATE
    ) -> DataFrame:
        """Train on trips before ``cutoff_date``, then score the rest with the saved and reloaded model.

        Writes the model to ``output_dir/model`` and its test metrics to ``output_dir/metrics``.
        If the training set is empty, nothing is saved or scored.
        """
        spark = trips.sparkSession
        usable_trips = stage(
            self.usable(trips).select(*TRIP_KEY, "trip_date", self.target, *self.inputs)
        )
        train_df = usable_trips.filter(f"trip_date < DATE '{cutoff_date}'")
        if train_df.isEmpty():
            return train_df.select(
                *TRIP_KEY,
                self.target,
                F.lit(None).cast("double").alias(self.prediction),
            )

        self.fit(train_df).save(spark, f"{output_dir}/model")
        prediction_expr = self.predict(
            LinearModel.load(spark, f"{output_dir}/model")
        ).alias(self.prediction)
        test_df = usable_trips.filter(
            f"trip_date >= DATE '{cutoff_date}' OR trip_date IS NULL"
        )
        predictions = test_df.select(*TRIP_KEY, self.target, prediction_expr)

        metrics_df = self.evaluate(predictions, train_df)
        metrics_table = Table(spark, f"{output_dir}/metrics", metrics_df.schema)
        metrics_table.overwrite(metrics_df)
        log.info(
            "%s on held-out trips: %s",
            self.prediction,
            metrics_table.read().first().asDict(),
        )
        return predictions


class FarePredictor(Predictor):
    """Predict the fare from a base fare, a per-mile rate and a per-minute rate for each rate code."""

    target = "fare_amount"
    prediction = "predicted_fare"
    inputs = ("trip_distance", "trip_duration_min", "rate_code_id")

    def usable(self, trips: DataFrame) -> DataFrame:
        return trips.filter(is_finite("fare_amount")).filter(
            f"fare_amount > 0 AND {PLAUSIBLE_TRIP_CONDITION}"
        )

    def fit(self, train_df: DataFrame) -> LinearModel:
        """Minimize relative error, so that inflated fares have little influence on the fit."""
        rate_code_term = build_categorical_term(train_df, "rate_code_id")
        base_terms = [Term("trip_distance"), Term("trip_duration_min")]
        per_rate_terms = [
            rate_code_term,
            *(rate_code_term._replace(value=term.value) for term in base_terms),
        ]
        capped_fare = "least(fare_amount, 1e6)"
        return LinearModel.fit(
            train_df,
            capped_fare,
            base_terms + per_rate_terms,
            row_weight=f"pow(greatest({capped_fare}, 10), -2)",
        )

    def predict(self, model: LinearModel) -> Column:
        return F.greatest(model.score(), F.lit(0.0))


class DurationPredictor(Predictor):
    """Predict duration as a power of distance, scaled by hour-of-day and weekend traffic effects."""

    target = "trip_duration_min"
    prediction = "predicted_minutes"
    inputs = ("trip_distance", "pickup_hour")

    def usable(self, trips: DataFrame) -> DataFrame:
        return trips.filter(PLAUSIBLE_TRIP_CONDITION)

    def fit(self, train_df: DataFrame) -> LinearModel:
        """Fit log duration, which approximates the median and therefore suits an absolute error metric."""
        terms = [
            Term("ln(trip_distance + 0.1)"),
            Term("ln(trip_distance + 1)"),
            Term("1", level="pickup_hour + 1", levels=25),
            Term("int(weekday(trip_date) >= 5)", level="pickup_hour div 6", levels=4),
        ]
        return LinearModel.fit(train_df, "ln(trip_duration_min)", terms)

    def predict(self, model: LinearModel) -> Column:
        return F.least(F.greatest(F.exp(model.score()), F.lit(0.01)), F.lit(180.0))


class TipPredictor(Predictor):
    """Predict the probability of a tip from the payment type and rate code."""

    target = "tipped"
    prediction = "tip_probability"
    inputs = ("payment_type", "rate_code_id")

    def usable(self, trips: DataFrame) -> DataFrame:
        usable_trips = trips.dropna(subset=["trip_date"]).filter(
            is_finite("tip_amount")
        )
        return usable_trips.withColumn("tipped", F.expr("tip_amount > 0"))

    def fit(self, train_df: DataFrame) -> LinearModel:
        """Fit the share of tipped trips per feature combination, to avoid rescanning trips each iteration."""
        aggregations = (
            F.expr("avg(int(tipped)) AS share"),
            F.expr("count(*) AS trips"),
        )
        grouped_df = stage(train_df.groupBy(*self.inputs).agg(*aggregations))
        terms = [build_categorical_term(grouped_df, column) for column in self.inputs]
        return LinearModel.fit(
            grouped_df, "share", terms, family="binomial", row_weight="trips"
        )

    def predict(self, model: LinearModel) -> Column:
        return 1 / (1 + F.exp(-model.score()))

    def evaluate(self, predictions: DataFrame, train_df: DataFrame) -> DataFrame:
        return evaluate_classification(predictions, self.target, self.prediction)
