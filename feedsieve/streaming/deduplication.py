"""Deduplicate an at-least-once stream so that each message is emitted exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, regardless of how far apart duplicates arrive.

    There is no watermark, so late rows are never dropped and seen keys stay in state. Streaming
    deduplication has no map-side aggregation, so a message resent millions of times would be
    shuffled to a single task. To avoid that skew, the first stage deduplicates by key and input
    partition, and the second deduplicates the remaining rows by key alone.
    """
    return (
        stream_df.withColumn("_reader", spark_partition_id())
        .dropDuplicates([key, "_reader"])
        .drop("_reader")
        .dropDuplicates([key])
    )
