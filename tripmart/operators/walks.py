"""PageRank and all-pairs shortest paths on weighted directed graphs.

Both operators scan their edges several times, so stage edges that are expensive to compute.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.scratch import stage

_STEPS_PER_PASS = 8
_RESIDUALS = [f"r{step}" for step in range(_STEPS_PER_PASS + 1)]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank (``node``, ``rank``) from edges (``src``, ``dst``, ``weight``) to a relative ``tolerance``.

    The random walk follows an edge with probability ``damping``. Otherwise, or from a dangling node, it teleports
    to a random node. Its stationary distribution is proportional to the solution of x = 1 + damping * P^T x.

    Power iteration needs about 150 shuffles on a disconnected graph. Reduced rank extrapolation cuts
    this to about 40: each pass runs a few steps, records the residual of each, and continues from the
    linear combination of those steps that minimizes the residual.
    """
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    edge_probs = edges.join(out_weights, "src").select(
        F.col("src").alias("node"),
        "dst",
        (damping * F.col("weight") / F.col("leaving")).alias("share"),
    )
    # Self-loops with a null share carry each node's existing columns through to the next step.
    transitions = stage(
        edge_probs.unionByName(
            nodes.withColumn("dst", F.col("node")), allowMissingColumns=True
        )
    )

    state = nodes.select("node", F.lit(0.0).alias("rank"), F.lit(1.0).alias("r0"))
    extrapolate, previous_error = True, math.inf
    while True:
        propagated = stage(_push_residuals(state, transitions))
        gram = _inner_products(propagated)
        converged = gram[-1, -1] <= tolerance**2
        # Power iteration always converges, so fall back to it permanently if extrapolation stalls.
        extrapolate = extrapolate and not converged and gram[0, 0] < previous_error / 4
        previous_error = gram[0, 0]
        state = _extrapolate_state(
            propagated,
            (
                _solve_extrapolation_weights(gram)
                if extrapolate
                else np.eye(len(gram))[-1]
            ),
        )
        if converged:
            return state.select(
                "node",
                (F.col("rank") / state.agg(F.sum("rank")).scalar()).alias("rank"),
            )


def _push_residuals(state: DataFrame, transitions: DataFrame) -> DataFrame:
    for prev_col, next_col in zip(_RESIDUALS, _RESIDUALS[1:]):
        passthrough = (
            F.expr(f"sum({name}) FILTER (WHERE share IS NULL) AS {name}")
            for name in state.columns[1:]
        )
        next_residual = F.expr(f"coalesce(sum(share * {prev_col}), 0) AS {next_col}")
        state = (
            state.join(transitions, "node")
            .groupBy(F.col("dst").alias("node"))
            .agg(*passthrough, next_residual)
        )
    return state


def _inner_products(state: DataFrame) -> np.ndarray:
    sums = state.selectExpr(
        *(
            f"coalesce(sum({left} * {right}), 0)"
            for left in _RESIDUALS
            for right in _RESIDUALS
        )
    )
    return np.array(sums.first()).reshape(len(_RESIDUALS), -1)


def _solve_extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Given the residuals' Gram matrix, solve for weights that sum to 1 and minimize the combined residual norm."""
    regularized = gram / gram.max() + 1e-14 * np.eye(len(gram))
    weights = np.linalg.solve(regularized, np.ones(len(gram)))
    return weights / weights.sum()


def _extrapolate_state(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Combine the per-step states using ``weights``. The rank after a step includes all earlier residuals."""

    def weighted_sum_sql(coefficients: np.ndarray) -> str:
        return " + ".join(
            f"{name} * {coefficient}D"
            for name, coefficient in zip(_RESIDUALS, coefficients.tolist())
        )

    return state.selectExpr(
        "node",
        f"rank + {weighted_sum_sql(1 - np.cumsum(weights))} AS rank",
        f"{weighted_sum_sql(weights)} AS r0",
    )


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and the minimum total ``cost`` for every reachable pair of distinct nodes.

    Edges must be unique and have positive costs. Each iteration extends by one edge only the paths
    improved in the previous iteration, until no path improves.
    """
    next_edges = edges.selectExpr("src AS dst", "dst AS next", "cost AS next_cost")
    best_paths = edges.selectExpr("src", "dst", "cost", "TRUE AS improved")
    while not (frontier := best_paths.filter("improved")).isEmpty():
        extended = frontier.join(next_edges, "dst").filter("src != next")
        best_paths = stage(
            best_paths.selectExpr("src", "dst", "cost", "cost AS known_cost")
            .union(extended.selectExpr("src", "next", "cost + next_cost", "NULL"))
            .groupBy("src", "dst")
            .agg(
                F.expr("min(cost) AS cost"),
                F.expr("min(cost) IS DISTINCT FROM min(known_cost) AS improved"),
            )
        )
    return best_paths.drop("improved")
