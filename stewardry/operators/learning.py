"""Shared helpers for the ML jobs: the holdout split and reproducible training."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

# One id in this many is held out of training, so that a model can be evaluated on unseen rows.
HOLD_OUT_EVERY = 5

SEED = 20250601

_ROWS_PER_PARTITION = 500_000

# Keeps the normal equations solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-6


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the holdout set, which is scored but not trained on."""
    return col(id_column) % HOLD_OUT_EVERY == 0


def repartition_deterministically(
    rows: DataFrame, unique_key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort training rows so that their layout depends only on the data.

    MLlib seeds its sampling per partition, so the same rows read from different files would give a different model.
    """
    num_partitions = max(4, ceil(row_count / _ROWS_PER_PARTITION))
    return rows.repartition(num_partitions, *unique_key).sortWithinPartitions(
        *unique_key
    )


class LinearModel(NamedTuple):
    """A least-squares fit from one aggregate, so that a ``groupBy`` can fit a model per group in a single pass."""

    intercept: float
    weights: dict[str, float]

    @staticmethod
    def moments(features: Sequence[str], target: str) -> Column:
        """Aggregate the sums of products that ``solve`` needs. The columns must be finite and non-null."""
        terms = ["1D", *(f"double({name})" for name in (*features, target))]
        sums = (
            f"coalesce(sum({a} * {b}), 0)"
            for a, b in combinations_with_replacement(terms, 2)
        )
        return expr(f"array({', '.join(sums)})")

    @classmethod
    def solve(
        cls, features: Sequence[str], moments: Sequence[float], prior_rows: float = 0
    ) -> "LinearModel":
        """Fit a model from the moments, shrinking predictions towards 0 as if ``prior_rows`` more rows had target 0."""
        row_count = max(moments[0], 1)
        products = np.zeros((len(features) + 2,) * 2)
        products[np.triu_indices_from(products)] = np.divide(moments, row_count)
        products += np.triu(products, 1).T
        means = products[0, 1:]
        covariances = products[1:, 1:] - np.outer(means, means)
        ridge = np.diag(
            _RIDGE_PENALTY + prior_rows / row_count * covariances.diagonal()[:-1]
        )
        weights, *_ = np.linalg.lstsq(
            covariances[:-1, :-1] + ridge, covariances[:-1, -1]
        )
        shrunk_mean = means[-1] * row_count / (row_count + prior_rows)
        # Round away floating-point noise that depends on summation order.
        intercept, *weights = np.round(
            [shrunk_mean - weights @ means[:-1], *weights], 5
        ).tolist()
        return cls(intercept, dict(zip(features, weights)))

    def prediction(self) -> Column:
        return sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
