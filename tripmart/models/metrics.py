"""Evaluation metrics for regression and classification models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.keys import with_running_sum


def evaluate_regression(
    predictions: DataFrame, label_col: str, prediction_col: str, baseline: float
) -> DataFrame:
    """Return the mean absolute error of the predictions and of a constant ``baseline``."""
    return predictions.selectExpr(
        "count(*) AS scored_rows",
        f"avg(abs({label_col} - {prediction_col})) AS mean_absolute_error",
        f"avg(abs({label_col} - double('{baseline}'))) AS baseline_error",
    )


def evaluate_classification(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return the ROC AUC, with ties counted as half, and the predicted and actual positive rates."""
    label_counts = predictions.groupBy(F.col(probability_col).alias("probability")).agg(
        F.expr(f"double(count_if({label_col})) AS hits"),
        F.expr(f"double(count_if(NOT {label_col})) AS misses"),
    )
    return with_running_sum(
        label_counts, ["probability"], "misses", "misses_so_far"
    ).selectExpr(
        "bigint(coalesce(sum(hits + misses), 0)) AS scored_rows",
        "try_divide(sum(hits * (misses_so_far - misses / 2)), sum(hits) * sum(misses)) AS area_under_roc",
        "sum(probability * (hits + misses)) / sum(hits + misses) AS predicted_share",
        "sum(hits) / sum(hits + misses) AS actual_share",
    )
