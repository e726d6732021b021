"""Prefix sums over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_prefix_sums(
    df: DataFrame,
    value_cols: Sequence[str],
    partition_cols: Sequence[str],
    order_by: Sequence[Column | str],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add each group's exclusive prefix sum ``<value>_before`` and total ``<value>_total``.

    ``partition_cols[0]`` is the group key, and each further column subpartitions the previous one.
    Rows in a group are sorted by those columns and then by ``order_by``. Only rows in the same leaf
    partition need to share a task; partition totals are summed recursively, one level up. Partition
    columns must not be null. Sums keep the data type of their value column.

    Args:
        outline: a cheaper-to-read DataFrame with the partition and value columns of the same rows.
            If given, partition totals come from it, so ``df`` is evaluated only once.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix_sums = {
        name: F.sum(name).over(running_window) - col(name) for name in value_cols
    }
    if len(partition_cols) == 1:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {name: F.sum(name).over(full_window) for name in value_cols}
    else:
        sums = (
            F.sum(name).cast(df.schema[name].dataType).alias(name)
            for name in value_cols
        )
        subtotals = (
            (df if outline is None else outline).groupBy(*partition_cols).agg(*sums)
        )
        subtotals = with_prefix_sums(
            subtotals, value_cols, partition_cols[:-1], partition_cols[-1:]
        ).drop(*value_cols)
        df = df.join(subtotals, list(partition_cols))
        prefix_sums = {
            name: col(f"{name}_before") + prefix_sums[name] for name in value_cols
        }
        totals = {name: col(f"{name}_total") for name in value_cols}
    return df.withColumns(
        {
            f"{name}_{suffix}": sums[name].cast(df.schema[name].dataType)
            for suffix, sums in (("before", prefix_sums), ("total", totals))
            for name in value_cols
        }
    )
