"""Score how unlikely each row's combination of categorical values is."""

import itertools
import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    lit,
    log2,
    rint,
    struct,
    when,
)

from feedsieve.operators.lookup import join_lookup
from feedsieve.session import run_concurrently
from feedsieve.storage import MaterializedResult, materialize

#: A dependency tree entry: ``(parent, feature)``, or ``(feature,)`` for the root.
Branch = tuple[str, ...]


def with_surprisal(df: DataFrame, features: Sequence[str], id_col: str) -> DataFrame:
    """Add ``surprise`` (in bits, to two decimals) and ``reason`` (the most anomalous feature).

    The model is the best-fitting tree of pairwise dependencies (Chow and Liu, 1968), so a value
    can be common overall but unlikely given another. Counts stay in distributed tables and are
    joined, so features may have any cardinality. Only aggregates per feature and feature pair are
    collected to the driver.

    Args:
        features: two or more non-null string columns.
    """
    counts = df.groupBy(*features).agg(count("*").alias("_rows"))
    combinations, _, metrics = materialize(counts, "combinations", total=F.sum("_rows"))
    total_rows = metrics["total"] or 1
    tree = _build_dependency_tree(combinations, features)
    tables = run_concurrently(
        df.sparkSession, lambda b: _bits(combinations, b, total_rows), tree
    )

    score_cols, reasons = [], []
    for branch, table in zip(tree, tables):
        score_col = f"_bits_{branch[-1]}"
        mean_surprisal = round((table.measures["bits"] or 0) / total_rows, 6)
        scores = table.frame.select(*branch, col("_bits").alias(score_col))
        df = join_lookup(df, scores, branch, spread_by=id_col)
        labels = (concat_ws(" ", lit(name), name) for name in reversed(branch))
        reasons.append(
            struct(
                col(score_col) - mean_surprisal,
                concat_ws(" with ", *labels).alias("text"),
            )
        )
        score_cols.append(score_col)
    surprisal = rint(reduce(operator.add, map(col, score_cols)) * 100) / 100
    scored = df.withColumns(
        {"surprise": surprisal, "reason": greatest(*reasons)["text"]}
    )
    return scored.drop(*score_cols)


def _bits(
    combinations: DataFrame, branch: Branch, total_rows: int
) -> MaterializedResult:
    """Compute the surprisal of each value of a feature, conditional on its parent, if any."""
    counts = combinations.groupBy(*branch).agg(F.sum("_rows").alias("_rows"))
    parent_cols = branch[:-1]
    if parent_cols:
        marginals = combinations.groupBy(*parent_cols).agg(
            F.sum("_rows").alias("_among")
        )
        counts = join_lookup(counts, marginals, parent_cols, spread_by=branch[-1])
    surprisal = log2((col("_among") if parent_cols else total_rows) / col("_rows"))
    weighted_sum = F.sum(col("_rows") * col("_bits"))
    return materialize(counts.withColumn("_bits", surprisal), "bits", bits=weighted_sum)


def _build_dependency_tree(
    combinations: DataFrame, features: Sequence[str]
) -> list[Branch]:
    """Build a maximum spanning tree on mutual information, penalized by contingency table size.

    Without the penalty, a high-cardinality feature would appear to explain all others by chance.
    """
    grouping_sets = [
        list(subset)
        for size in (1, 2)
        for subset in itertools.combinations(features, size)
    ]
    names = array_compact(array(*(when(isnotnull(name), name) for name in features)))
    row_count = col("_rows")
    aggregates = (
        combinations.groupingSets(grouping_sets, *features)
        .agg(F.sum(row_count).alias("_rows"))
        .groupBy(names.alias("_names"))
        .agg(F.round(F.sum(row_count * log2(row_count)), 3), count("*"))
    )
    stats = {
        frozenset(subset): (bits, num_cells)
        for subset, bits, num_cells in aggregates.collect()
    }

    def score_edge(edge: Branch) -> float:
        joint, num_cells = stats.get(frozenset(edge), (0, 0))
        marginal = sum(stats.get(frozenset([feature]), (0, 0))[0] for feature in edge)
        return joint - marginal - num_cells / math.log(2)

    tree: dict[str, Branch] = {features[0]: (features[0],)}
    while len(tree) < len(features):
        frontier = [
            (parent, child)
            for parent in tree
            for child in features
            if child not in tree
        ]
        branch = max(frontier, key=score_edge)
        tree[branch[-1]] = branch
    return list(tree.values())
