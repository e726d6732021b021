"""Compute marginal and pairwise totals over categorical columns, for fitting small models."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Zero, one or two ``(column, value)`` pairs, in column order.
Cell = tuple[tuple[str, str], ...]


def compute_crosstab_totals(
    df: DataFrame, columns: Sequence[str], measures: Sequence[Column]
) -> dict[Cell, Sequence[float]]:
    """Sum the measures overall, grouped by each column, and grouped by each pair of columns.

    The input is scanned once and pre-aggregated by all columns. The totals are collected to the
    driver, so each column must be non-null and have a fixed set of values, such as buckets.
    """
    aliases = [f"_amount{index}" for index in range(len(measures))]
    grouping_sets = [
        list(s) for size in range(3) for s in itertools.combinations(columns, size)
    ]
    totals = (
        df.groupBy(*columns)
        .agg(*(F.sum(measure).alias(name) for measure, name in zip(measures, aliases)))
        .groupingSets(grouping_sets, *columns)
        .agg(*map(F.sum, aliases))
        .collect()
    )
    return {
        tuple(pair for pair in zip(columns, row) if pair[1] is not None): row[
            len(columns) :
        ]
        for row in totals
    }
