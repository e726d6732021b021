"""Lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from feedsieve.operators.sizing import fits_broadcast
from feedsieve.operators.summary import create_small_dataframe

ROWS_PER_SALT_BUCKET = 250_000
_SAMPLES_PER_SALT_BUCKET = 100
_MAX_SALTED_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per join key.

    If ``lookup_df`` is within the session's broadcast threshold, it is broadcast and ``df`` is not
    shuffled. If only ``df`` is within it, ``lookup_df`` is first filtered with a semi join.
    Otherwise a shuffle join is used, with hot keys salted.

    Args:
        spread_by: a column that varies within a join key, such as a row id. The salt is its hash
            rather than a random number, so task retries assign each row to the same bucket.
        rows_per_lane: the target number of rows per salt bucket for a single key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, "left")
    if fits_broadcast(df):
        filtered_lookup_df = lookup_df.join(
            broadcast(df.select(*join_keys).distinct()), join_keys, "left_semi"
        )
        return df.join(filtered_lookup_df, join_keys, "left")

    key_hash = xxhash64(*join_keys)
    bucket_counts = _estimate_salt_buckets(df, key_hash, rows_per_lane)
    if bucket_counts is None:
        return df.join(lookup_df, join_keys, "left")
    num_buckets = coalesce("_lanes", lit(1))
    row_salt = pmod(xxhash64(spread_by), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_df, replicated_lookup_df = (
        side.join(broadcast(bucket_counts), key_hash == col("_key_hash"), "left")
        .withColumn("_lane", salt)
        .drop("_key_hash", "_lanes")
        for side, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_lane"], "left").drop(
        "_lane"
    )


def _estimate_salt_buckets(
    df: DataFrame, key_hash: Column, rows_per_lane: int
) -> DataFrame | None:
    """Return hot key hashes with their salt bucket counts (``_lanes``), or None if there are none.

    The counts are estimated from a sample and collected so both sides of the join see the same
    values. Unlisted keys use bucket 0, so the estimate affects only load balance, not the result.
    """
    samples_per_bucket = min(_SAMPLES_PER_SALT_BUCKET, rows_per_lane)
    hot_keys = (
        df.select(key_hash.alias("_key_hash"))
        .sample(samples_per_bucket / rows_per_lane, seed=0)
        .groupBy("_key_hash")
        .agg(ceil(count("*") / samples_per_bucket).alias("_lanes"))
        .filter(col("_lanes") > 1)
        .orderBy(desc("_lanes"))
        .take(_MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return None
    return create_small_dataframe(
        df.sparkSession, hot_keys, "_key_hash bigint, _lanes bigint"
    )
