"""Compute a Misra-Gries summary of frequent items, using only Spark built-ins.

Summaries are mergeable (Agarwal et al., 2012): sum the counters, subtract the (k + 1)-th largest
count from each, and keep the at most k that remain positive. A single row is also a summary, so the
same step first summarizes blocks of adjacent rows and then merges them in a tree aggregation. Rows
are partitioned by position rather than by item, so hot keys cause no skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    nth_value,
    pmod,
    xxhash64,
)

from feedsieve.llm.rows import integer_divide

_FAN_IN = 32


def misra_gries(
    df: DataFrame, item: Column, num_rows: int, num_counters: int
) -> DataFrame:
    """Summarize ``num_rows`` input rows as at most ``num_counters`` rows of ``item`` and ``count``.

    Counts are never overestimated, and are underestimated by at most
    ``num_rows / (num_counters + 1)``, so every item more frequent than that is included.
    """
    block_rows = num_counters * _FAN_IN
    block_id = integer_divide(monotonically_increasing_id(), block_rows)
    singletons = df.select(
        block_id.alias("summary"), item.alias("item"), lit(1).alias("count")
    )
    summaries = _merge_summaries(singletons, num_counters)
    num_summaries = num_rows // block_rows + 1
    while True:
        num_summaries = -(-num_summaries // _FAN_IN)
        parent_id = pmod(xxhash64("summary"), lit(num_summaries))
        summaries = _merge_summaries(
            summaries.withColumn("summary", parent_id), num_counters
        )
        if num_summaries == 1:
            return summaries.drop("summary")


def _merge_summaries(entries: DataFrame, num_counters: int) -> DataFrame:
    totals = (
        entries.repartition("summary")
        .groupBy("summary", "item")
        .agg(F.sum("count").alias("n"))
    )
    count_window = (
        Window.partitionBy("summary")
        .orderBy(desc("n"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = coalesce(nth_value("n", num_counters + 1).over(count_window), lit(0))
    decremented = totals.select(
        "summary", "item", (col("n") - decrement).alias("count")
    )
    return decremented.filter(col("count") > 0)
