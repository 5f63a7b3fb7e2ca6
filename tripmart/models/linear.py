"""Generalized linear models whose terms are SQL expressions.

MLlib fits them in a few passes, each of which shuffles only a small matrix. A fitted model is a
small, human-readable table of terms and weights, and scoring uses a single generated expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tripmart.schemas import DOUBLE, TEXT, build_schema
from tripmart.sources.records import from_records
from tripmart.sources.tables import Table

_WEIGHTS_SCHEMA = build_schema(value=TEXT, level=TEXT, weights=ArrayType(DOUBLE))

# Just enough L2 regularization to stabilize collinear terms.
_RIDGE_PENALTY = 1e-4


class Term(NamedTuple):
    """A SQL expression ``value`` with one weight per zero-based ``level``. Nulls are treated as 0."""

    value: str
    level: str = "0"
    levels: int = 1

    def features(self) -> str:
        """Return SQL for a feature array with the value at its level's index and zeros elsewhere."""
        level_sql = f"coalesce(int({self.level}), 0)"
        value_sql = f"array(coalesce(double({self.value}), 0))"
        return f"concat(array_repeat(0D, {level_sql}), {value_sql}, array_repeat(0D, {self.levels - 1} - {level_sql}))"


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with one weight per term and level."""

    weights: Mapping[Term, Sequence[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        terms: Sequence[Term],
        family: str = "gaussian",
        row_weight: str = "1",
    ) -> LinearModel:
        """Fit the SQL expression ``target`` on a non-empty ``df``; ``binomial`` models score in log-odds."""
        train_df = df.select(
            array_to_vector(
                F.expr(f"concat({', '.join(term.features() for term in terms)})")
            ).alias("features"),
            F.expr(f"double({target}) AS label"),
            F.expr(f"double({row_weight}) AS weight"),
        )
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=1e-3, weightCol="weight"
        ).fit(train_df)
        coefficients = iter(model.coefficients.toArray().tolist())
        return cls(
            {
                Term("1"): [model.intercept],
                **{term: list(islice(coefficients, term.levels)) for term in terms},
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load the model saved at ``path``."""
        records = Table(spark, path, _WEIGHTS_SCHEMA).read().collect()
        return cls(
            {
                Term(value, level, len(weights)): weights
                for value, level, weights in records
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table at ``path``."""
        records = (
            (term.value, term.level, weights) for term, weights in self.weights.items()
        )
        Table(spark, path, _WEIGHTS_SCHEMA).overwrite(
            from_records(spark, records, _WEIGHTS_SCHEMA).coalesce(1)
        )

    def score(self) -> Column:
        """Return the weighted sum of the terms, which is never null."""

        def build_term_sql(term: Term) -> str:
            weights_sql = ", ".join(f"{weight}D" for weight in self.weights[term])
            return f"coalesce(({term.value}) * get(array({weights_sql}), coalesce(int({term.level}), 0)), 0)"

        return F.expr(" + ".join(map(build_term_sql, self.weights)))


def build_categorical_term(df: DataFrame, column: str) -> Term:
    """Build a one-hot term for a low-cardinality ID ``column``, with level 0 for null and unseen IDs."""
    ids = [
        str(code) for (code,) in sorted(df.select(column).dropna().distinct().collect())
    ]
    return Term(
        "1",
        f"array_position(CAST(array({', '.join(ids)}) AS ARRAY<BIGINT>), {column})",
        len(ids) + 1,
    )
