"""Least squares over tables of any size, from one aggregate."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONSTANT = "constant"


def _complete(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def fit_least_squares(df: DataFrame, target: str, inputs: list[str]) -> dict[str, float] | None:
    """The constant and the weight of each input that fit ``target`` best, over all rows without a
    null among them; None if there is no such row.

    Means and covariances are all that the fit needs, so Spark reads the table once and the
    driver gets a few numbers. Where inputs depend on each other, many weights fit equally well; the
    smallest (for inputs of equal spread) are returned, and fitted values are the same for all.
    An input that never changes has weight 0.
    """
    values = df.filter(_complete([target, *inputs])).select(*[F.col(c).cast("double").alias(c) for c in [target, *inputs]])
    names = [target, *inputs]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    row = values.agg(F.count(F.lit(1)), *[F.avg(c) for c in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    if not row[0]:
        return None
    means, spread = np.array(row[1:1 + len(names)]), np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, row[1 + len(names):]):
        spread[i, j] = spread[j, i] = value
    scale = np.sqrt(np.maximum(spread.diagonal(), 0))
    scale[scale <= 1e-12 * np.abs(means)] = np.inf
    correlation = spread / np.outer(scale, scale)
    weights = np.linalg.pinv(correlation[1:, 1:], rcond=1e-10, hermitian=True) @ (spread[1:, 0] / scale[1:]) / scale[1:]
    return {CONSTANT: float(means[0] - weights @ means[1:])} | dict(zip(inputs, weights.tolist()))


def fitted(weights: dict[str, float] | None, target: str) -> Column:
    """The fitted value of a row; null where the target or an input is null."""
    if weights is None:
        return F.lit(None).cast("double")
    inputs = [c for c in weights if c != CONSTANT]
    total = reduce(lambda a, b: a + b, [F.col(c).cast("double") * F.lit(weights[c]) for c in inputs], F.lit(weights[CONSTANT]))
    return F.when(_complete([target, *inputs]), total)
