"""Single-pass least squares regression on categorical features and a few numeric ones."""

import itertools
import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    median,
    rint,
    try_element_at,
)

from feedsieve.operators.crosstabs import Cell, compute_crosstab_totals
from feedsieve.storage import materialize

# Values are quantized to multiples of this power of two. Their products then sum exactly, so the
# result does not depend on task completion order.
_RESOLUTION = 2.0**-8
# Weighted as 0.1 rows: enough for a unique solution, with negligible bias for frequent levels.
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model: the intercept ``base`` plus one term in ``effects`` per feature."""

    base: float
    effects: Mapping[str, Column]

    def predict(self, without: str | None = None) -> Column:
        """Return the prediction column, optionally excluding the effect named ``without``."""
        terms = (effect for name, effect in self.effects.items() if name != without)
        return reduce(operator.add, terms, lit(self.base))


def fit_additive(
    df: DataFrame,
    target: Column,
    factors: Mapping[str, Column],
    covariates: Mapping[str, Column],
) -> AdditiveModel | None:
    """Fit a linear model with one effect per factor level and one slope per covariate.

    Spark aggregates the normal equations, whose size grows with the number of levels rather than
    rows. Unseen levels get a zero effect. Returns None for an empty DataFrame.

    Args:
        factors: non-null string columns, each with a fixed set of values. If the cardinality
            grows with the data, see :func:`fit_median_effects`.
        covariates: finite numeric columns of moderate magnitude. The same applies to the target.
    """
    quantized = [
        rint(x / _RESOLUTION) * _RESOLUTION
        for x in (lit(1), *covariates.values(), target)
    ]
    numeric_cols = [f"_number{index}" for index in range(len(quantized))]
    training_df = df.select(*factors.values(), *quantized).toDF(*factors, *numeric_cols)
    products = [
        col(a) * col(b)
        for a, b in itertools.combinations_with_replacement(numeric_cols, 2)
    ]
    totals = compute_crosstab_totals(training_df, list(factors), products)
    if not totals:
        return None

    levels = sorted(cell[0] for cell in totals if len(cell) == 1)
    coefficients = _solve_normal_equations(totals, levels, len(quantized))
    intercept, *slopes = coefficients[len(levels) :]
    effects = {
        name: covariates[name] * slope for name, slope in zip(covariates, slopes)
    }
    for name, factor in factors.items():
        level_effects = {
            value: effect
            for (factor_name, value), effect in zip(levels, coefficients)
            if factor_name == name
        }
        effect_map = from_json(lit(json.dumps(level_effects)), "map<string,double>")
        effects[name] = coalesce(try_element_at(effect_map, factor), lit(0.0))
    return AdditiveModel(intercept, effects)


def fit_median_effects(df: DataFrame, key: str, residual: Column) -> DataFrame:
    """Estimate the ``effect`` of each ``key`` as its median residual, which is robust to outliers.

    Residuals are quantized to keep the aggregation state small regardless of a key's row count.
    """
    quantized = rint(residual / _RESOLUTION) * _RESOLUTION
    return materialize(
        df.groupBy(key).agg(median(quantized).alias("effect")), "effects"
    ).frame


def _solve_normal_equations(
    totals: Mapping[Cell, Sequence[float]],
    levels: Sequence[tuple[str, str]],
    num_numeric: int,
) -> list[float]:
    """Return the level coefficients, the intercept and the slopes, in that order."""
    level_to_index = {level: index for index, level in enumerate(levels)}
    intercept_index = len(levels)
    gram = np.zeros((intercept_index + num_numeric, intercept_index + num_numeric))
    for cell, sums in totals.items():
        indices = sorted(level_to_index[level] for level in cell)
        if not indices:
            gram[intercept_index:, intercept_index:][
                np.triu_indices(num_numeric)
            ] = sums
        else:
            gram[indices[0], indices[-1]] = sums[0]
        if len(indices) == 1:
            gram[indices[0], intercept_index:] = sums[:num_numeric]
    gram += np.triu(gram, 1).T + _RIDGE_PENALTY * np.eye(len(gram))
    gram[intercept_index, intercept_index] -= _RIDGE_PENALTY
    # The last row and column correspond to the target.
    return np.linalg.solve(gram[:-1, :-1], gram[:-1, -1]).tolist()
